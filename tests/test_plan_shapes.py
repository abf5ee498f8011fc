"""Tests for the physical plan properties that determine whether the queries scale."""

import re

import pytest

from gridmargin.jobs import registry
from gridmargin.operators import reports, scoring
from gridmargin.operators.link import build_weighted_pairs
from gridmargin.operators.margins import credit_non_binding, compute_scoped_margins
from gridmargin.operators.prices import diagnose_time_parsing
from gridmargin.plans.catalog import QUERIES
from gridmargin.plans.tables import Tables
from gridmargin.sources.links import LINK_FORMAT, read_link_exports
from gridmargin.storage.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def tables(spark, small_data):
    return Tables(spark, small_data)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_main_assessment_prunes_columns_and_pushes_down_filters(tables, plan_of):
    worst_df = scoring.worst_constraint(
        compute_scoped_margins(tables.constraints), "DK1,DK2"
    )
    plan = plan_of(worst_df)
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert "EqualTo(tso,TSO_DK)" in pushed_filters
    assert "EqualTo(cnec_type,BRANCH)" in pushed_filters
    assert not re.search(r"ReadSchema: .*(shadow_price|substation|file_name)", plan)
    # Keeping the name requires a per-task sort, but only the partial aggregates are shuffled.
    assert count_shuffles(plan) == plan.count("Location: ") == 1
    assert plan.index("partial_min_by") < plan.index("hashpartitioning")
    assert "Sort" not in plan_of(
        reports.compute_compliance_rate(worst_df, score="ratio")
    )


def test_scoring_and_reports_trigger_no_spark_jobs(spark, tables):
    constraints_df = tables.constraints
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    margins_df = credit_non_binding(compute_scoped_margins(constraints_df))
    for method in (scoring.compliant_share, scoring.weighted_share):
        reports.compute_compliance_rate(method(margins_df))
        reports.compute_band_distribution(method(margins_df))
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_spot_prices", 1),
        ("reconcile_link_with_domain", 1),
        ("rolling_compliance", 2),
        ("threshold_sweep", 3),
        ("noncompliance_episodes", 3),
        ("limiting_constraint_ranking", 4),
    ],
)
def test_query_scans_each_table_once_without_python_udfs(
    spark, small_data, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, small_data))
    scan_locations = re.findall(r"Location: (.*)", plan)
    assert len(scan_locations) == len(set(scan_locations))
    assert count_shuffles(plan) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_filters_do_not_repeat_text_parsing(tables, plan_of):
    filters = re.findall(r"Condition : (.*)", plan_of(tables.converged))
    assert not any("RLIKE" in condition for condition in filters)


def test_downstream_filters_do_not_reparse_csv_files(spark, tmp_path, plan_of):
    (tmp_path / "export.csv").write_text(",".join(LINK_FORMAT.columns.values()))
    pairs_df = build_weighted_pairs(read_link_exports(spark, str(tmp_path)))
    filters = re.findall(
        r"Condition : (.*)", plan_of(pairs_df.filter("ratio_without_mncc < 0.7"))
    )
    assert not any("RLIKE" in condition for condition in filters)


def test_registry_parses_names_only_after_aggregation(tables, plan_of, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(registry, "materialize", materialize_spy)
    registry.build_registry(tables.constraints, tables.link_exports)
    (count_plan,) = plans
    filters = re.findall(r"Condition : (.*)", count_plan)
    assert not any(re.search("regexp|lower|trim", condition) for condition in filters)
    assert count_plan.count("Location: ") == 2


def test_parsing_multiple_time_layouts_stays_within_jit_limit(tables, capsys):
    layouts = [
        "DD.MM.YYYY hh:mm:ss",
        "MM/DD/YYYY hh:mm",
        "DD/MM/YYYY hh:mm",
        "YYYYMMDDhhmm",
    ]
    diagnose_time_parsing(tables.delivered_prices, layouts).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods with more than 8000 bytes of bytecode.
    assert max(map(int, method_sizes)) <= 8000


def test_top_five_ranking_applies_partial_limit_before_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(QUERIES["shadow_price_ranking"](spark, small_data))
    assert re.search(r"row_number\(\), 6, Partial", plan)
