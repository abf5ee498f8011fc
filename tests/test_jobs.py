"""Tests for the batch jobs: stored outputs, recovery from interruptions and idempotency."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridmargin import cli
from gridmargin.functions.times import timestamp_literal
from gridmargin.jobs.assessments import (
    ASSESSMENTS,
    Criteria,
    InputSources,
    run_all_assessments,
    run_assessment,
)
from gridmargin.jobs.backfill import ScoreHistory
from gridmargin.jobs.current_prices import PriceStore
from gridmargin.jobs.loading import load_with_extra_columns
from gridmargin.jobs.registry import build_registry
from gridmargin.jobs.restatements import ReportArchive
from gridmargin.jobs.revisions import ConstraintStore, ScoreStore
from gridmargin.jobs.validation import validate_constraints, validate_prices
from gridmargin.plans import grid, upkeep
from gridmargin.plans.sql import load_statements
from gridmargin.plans.tables import Tables
from gridmargin.rules import Interconnector
from gridmargin.schema import MissingColumnsError
from gridmargin.sources.constraints import read_constraints
from gridmargin.sources.delimited import TextFiles
from gridmargin.sources.links import LINK_FORMAT
from gridmargin.sources.prices import PRICE_FORMAT, read_prices
from gridmargin.storage.results import ResultFolder
from tests.builders import create_df, hour
from tests.comparison import assert_same_rows, run_sql, select, collect_tuples
from tests.deliveries import write_deliveries, write_lines
from tests.stops import stopped_before

SQL_STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def deliveries(small_data, tmp_path_factory):
    return write_deliveries(small_data, tmp_path_factory.mktemp("deliveries"))


@pytest.fixture(scope="module")
def tables(spark, awkward_data):
    return Tables(spark, awkward_data)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def command(spark, monkeypatch, output):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([*args, "--output", output])


def test_interrupted_run_from_raw_files_resumes_on_rerun(
    spark, small_data, deliveries, output, command
):
    args = [
        "assess",
        "--constraints",
        deliveries.constraints,
        "--prices",
        deliveries.prices,
    ]
    args += ["--link-exports", deliveries.link_exports]
    with stopped_before("scores/assess_unconverged"):
        command(*args)
    results = ResultFolder(spark, output)
    assert not results.has("scores/assess_unconverged")
    assert not results.has("rates")
    completed_files = results.read("converged_mtus").inputFiles()

    assert command(*args) == command(*args) == 0
    assert results.read("converged_mtus").inputFiles() == completed_files
    assert_same_rows(
        results.read("rates"),
        run_sql(small_data, SQL_STATEMENTS["full_assessment_run"]),
    )
    assert results.read("bands").count() == len(ASSESSMENTS) * 2 * 4

    sources = {
        "constraints": "fb_domain",
        "link_exports": "link_domain",
        "prices": "spot_prices",
    }
    assert collect_tuples(
        results.read("inputs").filter("is_total"), "source_table", "n_rows"
    ) == [
        (source, pq.read_metadata(f"{small_data}/{table}.parquet").num_rows)
        for source, table in sources.items()
    ]
    assert command(*args, "--threshold", "0.6") == 2


def test_rerun_raises_when_input_files_change(spark, deliveries, tmp_path, output):
    domain_table = pq.read_table(f"{deliveries.constraints}/first.parquet")
    args = (
        spark,
        "assess_weighted_share",
        InputSources(constraints=str(tmp_path)),
        output,
    )
    pq.write_table(domain_table, tmp_path / "first.parquet")
    run_assessment(*args)
    pq.write_table(domain_table, tmp_path / "second.parquet")
    with pytest.raises(ValueError, match="input files"):
        run_assessment(*args)


def test_writes_nothing_when_input_validation_fails(
    spark, deliveries, tmp_path, output, new_scratch
):
    with pytest.raises(FileNotFoundError):
        run_all_assessments(
            spark, replace(deliveries, link_exports=str(tmp_path)), output
        )

    domain_table = pq.read_table(f"{deliveries.constraints}/first.parquet")
    pq.write_table(
        domain_table.drop_columns(["ram", "nonRedundant"]), tmp_path / "domain.parquet"
    )
    (tmp_path / "prices.csv").write_text("DateTime(UTC)\tMapCode\n")
    invalid_sources = replace(
        deliveries, constraints=str(tmp_path), prices=str(tmp_path)
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        run_all_assessments(spark, invalid_sources, output)
    assert exc_info.value.missing == {
        "constraints": ["ram", "non_redundant"],
        "prices": ["price"],
    }
    assert not Path(output).exists()
    assert not new_scratch()


def test_assessment_applies_operator_zones_and_threshold(spark, tables, output):
    report_df = run_assessment(
        spark,
        "assess_worst_constraint",
        InputSources(constraints=tables.path("fb_domain")),
        output,
        Criteria(operator="TSO_SE", zones="SE4, NO2", threshold=0.85),
    )
    expected = select(
        tables.folder,
        "SELECT zone AS bidding_zone, t AS date_time_utc, min(ratio) AS score FROM identified "
        "WHERE tso = 'TSO_SE' AND zone IN ('SE4', 'NO2') AND ratio IS NOT NULL GROUP BY ALL",
    )
    assert_same_rows(
        ResultFolder(spark, output).read("scores").drop("worst_cnec"), expected
    )
    n_compliant = sum(row["score"] >= 0.85 for row in expected)
    assert report_df.agg(F.sum("n_compliant_mtus")).first()[0] == n_compliant


def test_assessment_supports_custom_interconnector(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "Datetime_UTC,criticalBranch_name,fMax,ram,fRef,NO2,NO2_HUB\n"
        "2025-01-01 00:00,NO2_EXPORT,1400,0,1000,0,0\n"
        "2025-01-01 00:00,Line NO2,1000,500,0,0.5,0.25\n"
    )
    link = Interconnector(
        "NO2_EXPORT", zone_ptdf="no2", hub_ptdf="no2_hub", zones=["NO2"]
    )
    report_df = run_assessment(
        spark,
        "assess_link_with_mncc",
        InputSources(link_exports=str(tmp_path / "export.csv")),
        criteria=Criteria(zones="NO2", link=link),
    )
    assert collect_tuples(report_df, "bidding_zone", "n_mtus", "pct_compliant") == [
        ("NO2", 1, 100)
    ]


@pytest.mark.parametrize(
    ("name", "lines", "result", "query"),
    [
        ("assess-exports", "link_file_lines", "report", "assess_link_files"),
        ("converged", "spot_file_lines", "converged_mtus", "converged_mtus_from_files"),
        (
            "exchange-limits",
            "link_file_lines",
            "exchange_limits",
            "hub_exchange_limits",
        ),
    ],
)
def test_commands_on_text_folders(
    spark, tables, tmp_path, command, name, lines, result, query
):
    input_dir = write_lines(tables.path(lines), tmp_path / "delivery")
    group_args = ["--groups", tables.path("zone_groups")] if name == "converged" else []
    assert command(name, input_dir, *group_args) == 0
    stored_df = ResultFolder(spark, tmp_path / "output").read(result)
    stored_df = stored_df.withColumnRenamed("file_name", "file_path").drop("n_members")
    assert_same_rows(stored_df, run_sql(tables.folder, SQL_STATEMENTS[query]))


def test_query_command_stores_and_prints_result(
    spark, small_data, output, command, capsys
):
    assert cli.main(["list"]) == 0
    assert "compliance_as_published: " in capsys.readouterr().out
    assert command("query", "compliance_as_published", small_data) == 0
    assert "n_overturned" in capsys.readouterr().out
    assert ResultFolder(spark, output).has("compliance_as_published")


def test_each_constraint_row_is_accepted_or_quarantined_exactly_once(
    spark, tables, output
):
    quarantine_df = validate_constraints(tables.constraints, output)
    stored_df = (
        ResultFolder(spark, output)
        .read("accepted")
        .union(quarantine_df.drop("reasons"))
    )
    assert stored_df.count() == tables.constraints.count()
    assert tables.constraints.exceptAll(stored_df).isEmpty()


def test_discarded_and_retained_prices_reconcile_with_input(tables):
    discarded_df = validate_prices(tables.delivered_prices).drop(
        "reason", "kept_row_id"
    )
    assert_same_rows(
        discarded_df, tables.delivered_prices.join(tables.prices, "row_id", "left_anti")
    )


def test_revision_merge_is_order_independent_and_idempotent(spark, tables, output):
    revisions_df = tables.read("domain_revisions")
    is_newer = F.col("revision_id") > 1000
    store = ConstraintStore(spark, output)
    store.add_published(tables.constraints)
    store.apply(revisions_df.filter(is_newer))
    rows_before = collect_tuples(store.current())

    with stopped_before("constraints/versions"):
        store.apply(revisions_df.filter(~is_newer))
    store = ConstraintStore(spark, output)
    assert collect_tuples(store.current()) == rows_before

    store.apply(revisions_df.filter(~is_newer))
    store.apply(revisions_df.filter(is_newer))
    store.add_published(tables.constraints)
    assert_same_rows(
        store.current(),
        run_sql(tables.folder, SQL_STATEMENTS["merge_domain_revisions"]),
    )
    rejected_sql = "SELECT revision_id FROM domain_revisions EXCEPT SELECT revision_id FROM revisions"
    assert_same_rows(
        store.quarantine.read().select("revision_id"),
        select(tables.folder, rejected_sql),
    )


def test_stores_ingest_directly_from_file_readers(
    spark, small_data, deliveries, tmp_path
):
    tables = Tables(spark, small_data)
    constraint_store = ConstraintStore(spark, str(tmp_path / "constraints"))
    constraint_store.add_published(read_constraints(spark, deliveries.constraints))
    constraint_store.apply(tables.read("domain_revisions"))
    assert_same_rows(
        constraint_store.current(),
        run_sql(small_data, SQL_STATEMENTS["merge_domain_revisions"]),
    )

    price_store = PriceStore(spark, str(tmp_path / "prices"))
    price_store.apply_new_files(read_prices(spark, deliveries.prices))
    assert len(list(Path(price_store.prices.path, "versions").glob("*.json"))) == 2
    # Empty fields in text files are read as null, so an empty zone code cannot be represented.
    expected_sql = (
        "SELECT zone AS bidding_zone, t AS date_time_utc, price "
        "FROM current_prices WHERE zone <> ''"
    )
    stored_df = price_store.prices.read().select(
        "bidding_zone", "date_time_utc", "price"
    )
    assert_same_rows(stored_df, select(small_data, expected_sql))


def test_incremental_rescoring_matches_full_recomputation(spark, tables, output):
    store = ScoreStore(spark, output)
    store.score_published(tables.constraints)
    store.rescore(tables.constraints, tables.read("domain_revisions"))
    store.score_published(tables.constraints)
    expected = select(
        tables.folder,
        "SELECT zone AS bidding_zone, t AS date_time_utc, min((ram + aac) / fmax) AS score "
        "FROM revised WHERE cnec_type = 'BRANCH' AND fmax <> 0 "
        "AND isfinite(ram) AND isfinite(aac) AND isfinite(fmax) GROUP BY ALL",
    )
    assert_same_rows(store.scores.read(), expected)


def test_interrupted_price_upsert_resumes_without_loss_or_duplicates(
    spark, tables, output
):
    raw_prices_df = tables.delivered_prices
    PriceStore(spark, output).apply(raw_prices_df.filter("file_name LIKE '%b.csv'"))
    with stopped_before("applied_files"):
        PriceStore(spark, output).apply_new_files(raw_prices_df)
    store = PriceStore(spark, output)
    store.apply_new_files(raw_prices_df, n_deliveries=1)

    assert_same_rows(
        store.prices.read().drop("sequence_no"),
        run_sql(tables.folder, SQL_STATEMENTS["upsert_spot_prices"]),
    )
    rejected_sql = "SELECT row_id FROM quotes EXCEPT SELECT row_id FROM usable_quotes"
    assert_same_rows(
        store.quarantine.read().select("row_id"), select(tables.folder, rejected_sql)
    )
    assert collect_tuples(
        store.applied_files.read(), "file_name", "n_rows"
    ) == collect_tuples(raw_prices_df.groupBy("file_name").count())


def test_backfill_resumes_and_reprocesses_individual_months(spark, tables, output):
    constraints_df = tables.constraints
    october = date(2025, 10, 1)
    assert ScoreHistory(spark, output).backfill(constraints_df, october, october) == [
        "2025-10-01"
    ]
    with stopped_before("4.json"):
        ScoreHistory(spark, output).backfill(constraints_df)

    history = ScoreHistory(spark, output)
    assert history.backfill(constraints_df) == ["2025-12-01", "2026-01-01"]
    assert history.backfill(constraints_df) == []
    expected = run_sql(tables.folder, SQL_STATEMENTS["backfill_monthly_scores"])
    assert_same_rows(history.summary(), expected)

    september_files = history.scores.read(["2025-09-01"]).inputFiles()
    history.backfill(constraints_df.filter("false"), october, october, redo=True)
    assert_same_rows(
        history.summary(), [row for row in expected if row["month_start"] != october]
    )
    history.backfill(constraints_df, october, october, redo=True)
    assert_same_rows(history.summary(), expected)
    assert history.scores.read(["2025-09-01"]).inputFiles() == september_files


def test_multi_month_backfill_scans_source_once(spark, tables, output):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = tables.constraints.mapInArrow(count_rows, tables.constraints.schema)
    assert len(ScoreHistory(spark, output).backfill(source_df)) == 4
    assert rows_read.value == tables.constraints.count()


def test_rescoring_returns_same_changes_after_interruption_and_rerun(
    spark, tables, output
):
    expected = run_sql(tables.folder, SQL_STATEMENTS["rescore_after_revisions"])
    with stopped_before("/scores/versions/000000000002"):
        upkeep.rescore_after_revisions(spark, tables.folder, output)
    for _ in range(2):
        assert_same_rows(
            upkeep.rescore_after_revisions(spark, tables.folder, output), expected
        )


@pytest.mark.parametrize("cut_off", [datetime(2025, 10, 1), datetime(2030, 1, 1)])
def test_as_of_report_matches_data_available_at_cutoff(
    spark, small_data, tmp_path, cut_off
):
    tables = Tables(spark, small_data)
    constraints_df = tables.constraints
    revisions_df = tables.read("domain_revisions")
    first_run_rows = collect_tuples(
        ReportArchive(spark, str(tmp_path)).restate(constraints_df, revisions_df)
    )
    assert (
        collect_tuples(
            ReportArchive(spark, str(tmp_path)).restate(constraints_df, revisions_df)
        )
        == first_run_rows
    )

    def filter_before_cutoff(df, arrival_col: str):
        return df.filter(
            F.coalesce(arrival_col, "date_time_utc") < timestamp_literal(cut_off)
        )

    store = ConstraintStore(spark, str(tmp_path))
    history = ScoreHistory(spark, str(tmp_path))
    store.add_published(filter_before_cutoff(constraints_df, "published_at"))
    store.apply(filter_before_cutoff(revisions_df, "issued_at"))
    assert history.backfill(
        store.current().withColumnRenamed("bidding_zone", "bidding_zone_from")
    )
    report_cols = ("bidding_zone", "month_start", "n_mtus", "n_compliant_mtus")
    as_of_df = ReportArchive(spark, str(tmp_path)).as_of(cut_off).filter("n_mtus > 0")
    assert collect_tuples(as_of_df, *report_cols) == collect_tuples(
        history.summary(), *report_cols
    )


def test_registry_maps_every_spelling(spark, tables, output):
    registry_df = grid.constraint_registry(spark, tables.folder, output)
    spelling_counts_df = (
        ResultFolder(spark, output).read("spellings").groupBy("name_key").count()
    )
    assert collect_tuples(spelling_counts_df) == collect_tuples(
        registry_df, "name_key", "n_spellings"
    )


def test_registry_excludes_only_blank_names_and_exported_forecasts(spark, output):
    blank_names = [None, "", " _/\xa0"]
    constraints_df = create_df(
        spark,
        "cnec_name string, bidding_zone_from string, tso string, date_time_utc timestamp",
        [
            *[("L1_DK2", "DE", "A", hour(1))] * 2,
            *[("l1 dk2", zone, None, hour(2)) for zone in ("DK1", " DK1", "DK1\t")],
            ("DK1_GB_EXP", None, None, None),
            *[(name, "DK1", "A", hour(0)) for name in blank_names],
        ],
    )
    branch_names = [
        "L1 DK2",
        "L1 DK2",
        "L1_DK2",
        "DK1_GB_EXP",
        "\xa0DK1_GB_EXP ",
        *blank_names,
    ]
    exports_df = create_df(
        spark, "critical_branch_name string", [(name,) for name in branch_names]
    )
    assert collect_tuples(build_registry(constraints_df, exports_df, output)) == [
        ("dk1 gb exp", "DK1_GB_EXP", 1, None, None, None, None, 1, 0, 0, 0),
        ("l1 dk2", "L1_DK2", 3, "DK1", "A", hour(1), hour(2), 5, 3, 1, 2),
    ]
    spellings_df = ResultFolder(spark, output).read("spellings")
    assert dict(collect_tuples(spellings_df)).keys() == {
        "DK1_GB_EXP",
        "L1 DK2",
        "L1_DK2",
        "l1 dk2",
    }


def test_loads_extra_columns_from_files_on_disk(spark, tables, tmp_path, output):
    formats = {"spot_file_lines": PRICE_FORMAT, "link_file_lines": LINK_FORMAT}
    sources = [
        TextFiles.from_path(
            spark, write_lines(tables.path(name), tmp_path / name), text_format
        )
        for name, text_format in formats.items()
    ]
    price_extras_df, export_extras_df = load_with_extra_columns(*sources, output)
    expected_sql = f"SELECT * EXCLUDE (source_table) FROM ({SQL_STATEMENTS['load_further_columns']})"
    assert_same_rows(
        price_extras_df.union(export_extras_df), run_sql(tables.folder, expected_sql)
    )
    assert "Currency" in ResultFolder(spark, output).read("prices/prices").columns


@pytest.fixture
def swedish_deliveries(tmp_path) -> list[str]:
    """Write two non-compliant hours (the first converged) with day-first times; return CLI args."""
    times = ["31.01.2025 00:00", "31.01.2025 01:00"]
    base_row = {
        "biddingZoneFrom": "SE4",
        "cnecName": "A",
        "tso": "TSO_SE",
        "cnecType": "BRANCH",
    }
    base_row |= {"fmax": 10, "ram": 1, "aac": 0, "shadowPrice": 1, "nonRedundant": True}
    rows = [base_row | {"dateTimeUtc": time} for time in times]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "constraints.parquet")
    (tmp_path / "prices.csv").write_text(
        "DateTime(UTC)\tMapCode\tPrice[Currency/MWh]\tCurrency\n"
        f"{times[0]}\tSE4\t5\tEUR\n{times[0]}\tSE3\t5\tEUR\n{times[1]}\tSE4\t5\tEUR\n"
    )
    (tmp_path / "export.csv").write_text(
        "Datetime_UTC,criticalBranch_name,fMax,ram,fRef,DK1,DK1_VL\n"
        f"{times[0]},DK1_GB_EXP,1,0,1,0,0\n{times[0]},Line DK1,10,1,0,0,0\n"
    )
    groups = {
        "assessed_zone": ["SE4", "SE4", "DK1"],
        "member_zone": ["SE3", "SE4", "DK1"],
    }
    pq.write_table(pa.table(groups), tmp_path / "groups.parquet")
    return [
        *(
            "assess",
            "--operator=TSO_SE",
            "--zones=SE4,DK1",
            "--time-layout=DD.MM.YYYY hh:mm",
        ),
        f"--constraints={tmp_path}/constraints.parquet",
        f"--prices={tmp_path}/prices.csv",
        f"--link-exports={tmp_path}/export.csv",
    ]


def test_assess_command_accepts_price_groups_and_time_layouts(
    spark, swedish_deliveries, tmp_path, command, output
):
    assert command(*swedish_deliveries, f"--groups={tmp_path}/groups.parquet") == 0
    mtu_counts = dict(
        collect_tuples(
            ResultFolder(spark, output).read("rates"), "assessment", "n_mtus"
        )
    )
    single_mtu_assessments = (
        "assess_unconverged",
        "assess_link_with_mncc",
        "assess_link_without_mncc",
    )
    assert mtu_counts == dict.fromkeys(ASSESSMENTS, 2) | dict.fromkeys(
        single_mtu_assessments, 1
    )


def test_warns_when_zone_has_no_price_group(swedish_deliveries, command):
    with pytest.warns(UserWarning, match="no price group for SE4"):
        assert command(*swedish_deliveries, "--only=assess_unconverged") == 0


@pytest.mark.usefixtures("swedish_deliveries")
def test_load_command_accepts_reader_options(spark, tmp_path, command, output):
    options = ["--further-columns", "--time-layout=DD.MM.YYYY hh:mm"]
    assert command("load", "prices", f"{tmp_path}/prices.csv", *options) == 0
    loaded_df = ResultFolder(spark, output).read("prices")
    assert collect_tuples(loaded_df, "date_time_utc", "Currency")[0] == (
        datetime(2025, 1, 31),
        "EUR",
    )
