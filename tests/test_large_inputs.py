"""Tests that large-input code paths match small-input results and bound per-task memory use."""

import re
from functools import partial

import pytest

from gridmargin.operators import skew, spreading
from gridmargin.plans.catalog import QUERIES
from gridmargin.plans.tables import Tables
from gridmargin.schema import ZONE_MTU_KEY
from tests.builders import create_df, hour
from tests.comparison import assert_same_rows, collect_tuples

VERSION_SCHEMA = (
    "date_time_utc timestamp, bidding_zone_from string, cnec_name string, tso string,"
    " cnec_type string, fmax double, ram double, aac double, shadow_price double,"
    " non_redundant boolean"
)


def version_row(index: int) -> tuple:
    zone = ["DK1", " DK1", "DK2", "", None][index % 5]
    values = (100.0, 50.0 + index % 47, 0.0, float(index % 4), index % 7 == 0)
    return (
        hour(index % 22 * 8.25),
        zone,
        f"line {index % 3}",
        "TSO_DK",
        "BRANCH",
        *values,
    )


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tables")
    tables = {
        "fb_domain": (
            f"row_id long, file_name string, published_at timestamp, {VERSION_SCHEMA}",
            [(i, "a.parquet", hour(i % 90), *version_row(i)) for i in range(500)],
        ),
        "domain_revisions": (
            f"revision_id long, issued_at timestamp, change_type string, {VERSION_SCHEMA}",
            [
                (i, hour(9 * i), "UPSERT" if i % 4 else "DELETE", *version_row(7 * i))
                for i in range(40)
            ],
        ),
        "spot_prices": (
            "row_id long, file_name string, date_time_utc string, map_code string, price string",
            [
                (i, f"{i % 4}.csv", str(hour(i % 15 * 12)), "DK1", f"{i},5")
                for i in range(40)
            ],
        ),
    }
    for name, (schema, rows) in tables.items():
        create_df(spark, schema, rows).coalesce(1).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.fixture
def plans_if_large(spark, data, monkeypatch):
    """Return a function that captures a query's large-input plans and asserts unchanged results."""

    def capture_plans(query_name: str) -> list[str]:
        run_query = partial(QUERIES[query_name], spark, data)
        expected_df = run_query()
        monkeypatch.setattr(spreading, "FILE_BYTES_PER_TASK", 1_000)
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
        prior_executions = get_sql_executions(spark)
        assert_same_rows(run_query(), expected_df)
        new_executions = [
            execution
            for execution_id, execution in get_sql_executions(spark).items()
            if execution_id > max(prior_executions)
        ]
        return [
            re.sub(r"#\d+L?", "", execution.physicalPlanDescription())
            for execution in new_executions
        ]

    return capture_plans


def get_sql_executions(spark) -> dict:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(100)
    )
    return {
        execution.executionId(): execution
        for execution in map(executions.apply, range(executions.size()))
    }


def is_repartitioned(plans: list[str], partition_keys: str) -> bool:
    shuffle_pattern = rf"hashpartitioning\({partition_keys}, \d+\), REPARTITION_BY_NUM"
    return any(re.search(shuffle_pattern, plan) for plan in plans)


def writes_in_bounded_parts(plan: str) -> bool:
    post_shuffle_plan = plan[: plan.index("Exchange")]
    return "REBALANCE" in plan and not re.search("Union|Scan", post_shuffle_plan)


def test_partition_count_scales_with_input_size(spark, data, monkeypatch):
    monkeypatch.setattr(spreading, "FILE_BYTES_PER_TASK", 100)
    margins_df = Tables(spark, data).margins
    base_partitions, doubled_partitions = (
        spreading.repartition_by_day(df, ZONE_MTU_KEY)[0].rdd.getNumPartitions()
        for df in (margins_df, margins_df.union(margins_df))
    )
    assert base_partitions > 20 and doubled_partitions in (
        2 * base_partitions - 1,
        2 * base_partitions,
    )


@pytest.mark.parametrize(
    ("n_words", "kind", "at_most"),
    [(2**20, "long", 101), (1, "long", 1001), (2**20, "int", 1001)],
)
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, n_words, kind, at_most
):
    monkeypatch.setattr(skew, "FILTER_WORDS", n_words)
    keys = [(None,), *((i,) for i in range(1000))]
    df = create_df(spark, "key long", keys)
    lookup_df = create_df(spark, f"key {kind}", keys[::10])
    candidates_df, unmatched_df = skew.split_by_bloom_filter(df, lookup_df, ["key"])
    candidate_keys = set(collect_tuples(candidates_df))
    assert set(keys[::10]) <= candidate_keys and len(candidate_keys) <= at_most
    assert_same_rows(candidates_df.union(unmatched_df), df)


def test_merge_avoids_joining_or_sorting_target_table(spark, plans_if_large):
    plans = plans_if_large("merge_domain_revisions")
    assert is_repartitioned(plans, "bidding_zone, cnec_name, _day")
    assert not re.search("LeftAnti|LeftSemi", "".join(plans))
    write_plans = [
        plan for plan in plans if re.search(r"Arguments: \S*/constraints/data/", plan)
    ]
    assert len(write_plans) == 2 and all(map(writes_in_bounded_parts, write_plans))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_threshold_sweep_repartitions_by_zone_and_block(plans_if_large):
    assert is_repartitioned(plans_if_large("threshold_sweep"), "bidding_zone, _block")


def test_restatements_shuffle_once(plans_if_large):
    plans = plans_if_large("report_restatements")
    assert is_repartitioned(plans, "bidding_zone, _day")
    assert not re.search(r"hashpartitioning\(.*date_time_utc", "".join(plans))


def test_worst_constraint_sorts_after_shuffle(plans_if_large):
    [plan] = [
        plan for plan in plans_if_large("worst_constraint_per_mtu") if "min_by" in plan
    ]
    assert is_repartitioned([plan], "bidding_zone, _day")
    assert plan.index("hashpartitioning") < plan.index("ASC NULLS FIRST")


def test_price_upsert_avoids_join_on_merge_keys(plans_if_large):
    plans = plans_if_large("upsert_spot_prices")
    assert is_repartitioned(plans, "bidding_zone, _day")
    assert not re.search(r"Right keys .*date_time_utc", "".join(plans))


def test_large_micro_batch_is_repartitioned_before_writing_and_scoring(plans_if_large):
    plans = plans_if_large("stream_mtu_scores")
    [write_plan] = [
        plan for plan in plans if re.search(r"Arguments: \S*/margins/data/", plan)
    ]
    assert writes_in_bounded_parts(write_plan)
    assert is_repartitioned(plans, "bidding_zone, _day")


def test_scorecard_deduplicates_after_shuffle(plans_if_large):
    plans = plans_if_large("constraint_scorecard")
    plan = next(
        plan
        for plan in plans
        if is_repartitioned([plan], "bidding_zone, cnec_name, _day")
    )
    assert plan.index("hashpartitioning") < plan.index("max_by")


def test_shadow_price_ranking_deduplicates_after_shuffle(plans_if_large):
    plans = plans_if_large("shadow_price_ranking")
    plan = next(
        plan
        for plan in plans
        if is_repartitioned([plan], "bidding_zone, cnec_name, _day")
    )
    assert plan.index("hashpartitioning") < plan.index("max_by")


def test_rescoring_shuffles_only_rows_of_revised_mtus(plans_if_large, monkeypatch):
    original_join, row_counts = skew.salted_join, []

    def spy_on_join(df, *args):
        joined_df = original_join(df, *args)
        row_counts.append((df.count(), joined_df.count()))
        return joined_df

    monkeypatch.setattr(skew, "salted_join", spy_on_join)
    plans_if_large("rescore_after_revisions")
    [(n_shuffled, n_matched)] = row_counts
    assert 0 < n_matched == n_shuffled
