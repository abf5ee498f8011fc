"""Tests for streaming jobs with multiple micro-batches, out-of-order data and crash recovery."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gridmargin.jobs.loading import load_constraints
from gridmargin.plans import streams
from gridmargin.plans.sql import load_statements
from gridmargin.streaming.binding import BindingEpisodes
from gridmargin.streaming.convergence import PriceConvergence, UnconvergedScores
from gridmargin.streaming.feeds import constraint_feed
from gridmargin.streaming.scores import DailyCompliance, MtuScores
from tests.builders import create_df, hour
from tests.comparison import assert_same_rows, run_sql, select, collect_tuples
from tests.deliveries import write_deliveries
from tests.stops import stopped_before

FEEDS = ("fb_domain", "spot_prices", "link_domain")
N_DELIVERIES = 3

CONSTRAINTS = (
    "date_time_utc timestamp, bidding_zone_from string, cnec_name string, cnec_type string, "
    "fmax double, ram double, aac double, shadow_price double, non_redundant boolean"
)
PRICES = "row_id long, date_time_utc string, map_code string, price string"


def write_landing_batch(data_dir: str, landing_dir: Path, batch_index: int) -> None:
    """Write a random third of each feed's rows to a new file in the landing directory."""
    for feed in FEEDS:
        table = pq.read_table(f"{data_dir}/{feed}.parquet")
        indices = random.Random(0).sample(range(len(table)), len(table))
        feed_dir = landing_dir / f"{feed}.parquet"
        feed_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(indices[batch_index::N_DELIVERIES]),
            feed_dir / f"{batch_index}.parquet",
        )


@pytest.fixture
def run_with_crash(spark, awkward_data, tmp_path):
    """Return a function that runs a query after each delivery.

    The second run crashes after committing its state but before committing its result.
    """

    def run_query(query):
        landing_dir = tmp_path / "landing"
        output_dir = str(tmp_path / "output")
        write_landing_batch(awkward_data, landing_dir, 0)
        (landing_dir / "zone_groups.parquet").symlink_to(
            f"{awkward_data}/zone_groups.parquet"
        )
        query(spark, str(landing_dir), output_dir)
        write_landing_batch(awkward_data, landing_dir, 1)
        with stopped_before("result/versions"):
            query(spark, str(landing_dir), output_dir)
        write_landing_batch(awkward_data, landing_dir, 2)
        query(spark, str(landing_dir), output_dir)

        # Delete the commit log entry so Spark replays the last batch, which is already written.
        for commit_file in Path(output_dir, "checkpoint", "commits").glob("*2*"):
            commit_file.unlink()
        return query(spark, str(landing_dir), output_dir)

    return run_query


def make_binding_constraints_df(spark, *hours):
    rows = [
        (hour(offset), "DK1", "A", "BRANCH", 1000, 500, 0, 1, True) for offset in hours
    ]
    return create_df(spark, CONSTRAINTS, rows)


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_mtu_scores,
        streams.stream_binding_episodes,
        streams.stream_price_convergence,
        streams.stream_unconverged_scores,
        streams.stream_link_margin,
    ],
)
def test_final_streaming_result_matches_batch_result(
    awkward_data, run_with_crash, query
):
    assert_same_rows(
        run_with_crash(query), run_sql(awkward_data, load_statements()[query.__name__])
    )


def test_daily_compliance_quarantines_late_rows_exactly_once(
    spark, awkward_data, tmp_path, run_with_crash
):
    report_df = run_with_crash(streams.stream_daily_compliance)
    assert_same_rows(
        report_df, run_sql(awkward_data, load_statements()["stream_daily_compliance"])
    )
    late_sql = (
        "SELECT row_id FROM sound WHERE published_at >= t::DATE + INTERVAL 72 HOUR"
    )
    quarantined_df = DailyCompliance(spark, str(tmp_path / "output")).too_late()
    assert_same_rows(quarantined_df.select("row_id"), select(awkward_data, late_sql))


def test_each_breach_emits_one_alert_matching_a_source_row(
    awkward_data, run_with_crash
):
    alerts = collect_tuples(run_with_crash(streams.stream_breach_alerts))
    rows = select(
        awkward_data,
        "SELECT zone, cnec_name, t, row_id, ratio, shadow_price FROM sound "
        "WHERE binds AND ratio < 0.7",
    )
    breaches = {tuple(row.values()) for row in rows}
    assert set(alerts) <= breaches
    assert [alert[:3] for alert in alerts] == sorted(
        {breach[:3] for breach in breaches}
    )


def test_single_run_processes_backlog_in_multiple_micro_batches(
    spark, awkward_data, tmp_path
):
    for batch_index in range(N_DELIVERIES):
        write_landing_batch(awkward_data, tmp_path, batch_index)
    job = MtuScores(spark)
    query = job.start(
        constraint_feed(spark, f"{tmp_path}/fb_domain.parquet", files_per_batch=1)
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == N_DELIVERIES - 1
    assert_same_rows(
        job.result(), run_sql(awkward_data, load_statements()["stream_mtu_scores"])
    )


def test_running_job_ingests_new_files_regardless_of_mtime(
    spark, awkward_data, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = DailyCompliance(spark)
    query = job.start(
        constraint_feed(spark, str(landing_dir)), every="100 milliseconds"
    )
    try:
        for batch_index in range(N_DELIVERIES):
            write_landing_batch(awkward_data, tmp_path, batch_index)
            file = tmp_path / "fb_domain.parquet" / f"{batch_index}.parquet"
            mtime = time.time() - batch_index * 90 * 86_400
            os.utime(file, (mtime, mtime))
            (landing_dir / file.name).hardlink_to(file)
            # The first call may return based on a directory listing that predates the file.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result(),
        run_sql(awkward_data, load_statements()["stream_daily_compliance"]),
    )


def test_column_name_variants_are_resolved_per_file(spark, awkward_data, tmp_path):
    for batch_index in range(N_DELIVERIES):
        write_landing_batch(awkward_data, tmp_path, batch_index)
    path = tmp_path / "fb_domain.parquet" / "1.parquet"
    pq.write_table(
        pq.read_table(path).rename_columns({"date_time_utc": "dateTimeUtc"}), path
    )
    expected = run_sql(awkward_data, load_statements()["stream_mtu_scores"])
    assert_same_rows(streams.stream_mtu_scores(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("query", "feed", "column"),
    [
        (streams.stream_breach_alerts, "fb_domain", "shadow_price"),
        (streams.stream_daily_compliance, "fb_domain", "published_at"),
        (streams.stream_unconverged_scores, "fb_domain", "non_redundant"),
        (streams.stream_price_convergence, "spot_prices", "map_code"),
        (streams.stream_link_margin, "link_domain", "fref"),
    ],
)
def test_missing_required_column_reports_file_and_commits_nothing(
    spark, awkward_data, tmp_path, query, feed, column
):
    for batch_index in range(2):
        write_landing_batch(awkward_data, tmp_path, batch_index)
    (tmp_path / "zone_groups.parquet").symlink_to(f"{awkward_data}/zone_groups.parquet")
    path = tmp_path / f"{feed}.parquet" / "1.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(StreamingQueryException, match=f"/1.parquet: {column}"):
        query(spark, str(tmp_path), str(tmp_path / "output"))
    assert not list(tmp_path.glob("output/*/versions"))


def test_rejects_hidden_files_and_files_missing_row_id(spark, awkward_data, tmp_path):
    write_landing_batch(awkward_data, tmp_path, 0)
    landing_dir = tmp_path / "fb_domain.parquet"
    job = DailyCompliance(spark)
    job.catch_up(constraint_feed(spark, landing_dir))
    table = pq.read_table(landing_dir / "0.parquet")
    pq.write_table(table.drop_columns("row_id"), landing_dir / "unnumbered.parquet")
    with pytest.raises(StreamingQueryException, match="row_id of .*unnumbered.parquet"):
        job.catch_up(constraint_feed(spark, landing_dir))
    pq.write_table(table, landing_dir / "_hidden.parquet")
    with pytest.raises(ValueError, match="_hidden.parquet"):
        job.catch_up(constraint_feed(spark, landing_dir))


def test_loaded_table_can_be_streamed(spark, small_data, tmp_path):
    load_constraints(
        spark, write_deliveries(small_data, tmp_path).constraints, tmp_path / "loaded"
    )
    scores_df = MtuScores(spark).catch_up(
        constraint_feed(spark, tmp_path / "loaded" / "constraints")
    )
    assert_same_rows(
        scores_df, run_sql(small_data, load_statements()["stream_mtu_scores"])
    )


def corrupt_other_buckets(job, *zones: str) -> dict[Path, bytes]:
    """Corrupt data files outside the given zones' buckets and return their original contents."""
    zones_df = create_df(job.spark, "code string", [(zone,) for zone in zones])
    buckets = {
        row[0]
        for row in zones_df.select(F.pmod(F.xxhash64("code"), job.n_buckets)).collect()
    }
    paths = Path(job.folder).glob("*/data/*/period=*/*.parquet")
    backups = {
        p: p.read_bytes()
        for p in paths
        if int(p.parent.name.split("_")[1]) not in buckets
    }
    assert backups
    for path in backups:
        path.write_text("spoilt on purpose")
    return backups


@pytest.mark.parametrize(
    "kind", [MtuScores, BindingEpisodes, PriceConvergence, UnconvergedScores]
)
def test_single_zone_batch_does_not_read_or_rewrite_unrelated_buckets(spark, kind):
    zones = ["DK1", "DK2", *"ABCDEFGH"]

    def make_batch(codes: list[str], offset: int) -> dict:
        constraints_df = make_binding_constraints_df(spark, offset).withColumn(
            "row_id", F.lit(offset)
        )
        feeds = {
            "constraints": constraints_df.withColumn(
                "bidding_zone_from", F.explode(F.lit(codes))
            ),
            "prices": create_df(
                spark,
                PRICES,
                [(offset, str(hour(offset)), code, "1") for code in codes],
            ),
        }
        return {feed_name: feeds[feed_name] for feed_name in kind.NEEDS}

    groups_df = create_df(
        spark, "assessed_zone string, member_zone string", [("DK1", "DK2"), ("A", "B")]
    )
    job = kind(spark, groups_df) if "prices" in kind.NEEDS else kind(spark)
    job.process(0, **make_batch(zones, 0))
    rows_before = collect_tuples(job.result())
    files_before = set(job.result().inputFiles())
    backups = corrupt_other_buckets(job, "DK1", "DK2")
    job.process(1, **make_batch(["DK1"], 1))
    for path, content in backups.items():
        path.write_bytes(content)
    assert {row[0] for row in set(collect_tuples(job.result())) ^ set(rows_before)} == {
        "DK1"
    }
    assert len(files_before - set(job.result().inputFiles())) <= 1


def test_late_row_does_not_rewrite_later_episodes(spark):
    job = BindingEpisodes(spark)
    job.process(0, make_binding_constraints_df(spark, 24 * 30, 24 * 60))
    files_before = set(job.result().inputFiles())
    job.process(1, make_binding_constraints_df(spark, 0))
    assert files_before < set(job.result().inputFiles())


def test_late_row_merges_episodes_across_week_boundary(spark):
    monday = 5 * 24
    job = BindingEpisodes(spark)
    job.process(
        0, make_binding_constraints_df(spark, monday - 2, monday + 2, monday + 9)
    )
    assert job.result().count() == 3
    job.process(1, make_binding_constraints_df(spark, monday, monday + 2))
    assert collect_tuples(job.result(), "first_mtu", "last_mtu", "n_mtus") == [
        (hour(monday - 2), hour(monday + 2), 3),
        (hour(monday + 9), hour(monday + 9), 1),
    ]


@pytest.mark.usefixtures("size_limits")
def test_score_is_retracted_and_restored_as_prices_arrive(spark):
    group_rows = [("DK1", "DK1"), ("DK1", "DK2")]
    job = UnconvergedScores(
        spark, create_df(spark, "assessed_zone string, member_zone string", group_rows)
    )
    timestamp = str(hour(0))
    steps = [
        ([0], (5, timestamp, "DK1", "40"), 1),
        ([], (6, timestamp, "DK2", "40"), 0),
        ([], (1, timestamp, "DK2", "9"), 1),
    ]
    for batch_id, (hours, price_row, expected_count) in enumerate(steps):
        job.process(
            batch_id,
            make_binding_constraints_df(spark, *hours),
            create_df(spark, PRICES, [price_row]),
        )
        assert job.result().count() == expected_count
