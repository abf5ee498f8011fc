"""Tests comparing the skew-safe primitives with simple reference implementations."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gridmargin.functions.times import HOUR
from gridmargin.operators import skew
from gridmargin.operators.components import connected_components
from gridmargin.operators.names import aggregate_with_name_count
from gridmargin.operators.picks import rank_top_items
from gridmargin.operators.quantiles import compute_exact_quantiles
from gridmargin.operators.series import (
    collapse_runs,
    merge_intervals,
    with_rolling_aggregates,
)
from tests.brute_force import find_components
from tests.builders import create_df, hour
from tests.comparison import assert_same_rows, collect_tuples


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.mark.usefixtures("size_limits")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(spark, how):
    keys = ["hot"] * 200 + [None] * 50 + [str(i) for i in range(250)]
    df = create_df(spark, "row_id long, key string", list(enumerate(keys)))
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("7", 4), ("", 5)]
    lookup_df = create_df(spark, "key string, value int", lookup_rows)
    expected_df = df.join(
        lookup_df.toDF("other", "value"), F.expr("key <=> other"), how
    ).drop("other")
    assert_same_rows(skew.lookup_join(df, lookup_df, ["key"], how), expected_df)


def test_lookup_join_spreads_hot_key_across_partitions_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(30_000).selectExpr(
        "id AS row_id", "greatest(id - 15000, 0) AS key"
    )
    joined_df = skew.lookup_join(skewed_df, session.range(15_000).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 5


def test_distinct_name_count_is_exact_for_any_timestamp(spark, chance):
    before_1970 = -56 * 366 * 24
    times = [
        hour(n)
        for n in (0, 0.25, 1, 63, 64, 65, 128, 1e-9, before_1970, before_1970 + 0.5)
    ]
    rows = [tuple(map(chance.choice, ("XY", times, "abcdefgh "))) for _ in range(300)]
    margins_df = create_df(
        spark, "zone string, date_time_utc timestamp, cnec_name string", rows
    )
    n_rows = F.count("*")
    assert_same_rows(
        aggregate_with_name_count(margins_df, ["zone"], n_rows=n_rows),
        margins_df.groupBy("zone", "date_time_utc").agg(
            F.count_distinct("cnec_name").alias("n_cnecs"), n_rows.alias("n_rows")
        ),
    )


def test_top_items_include_full_group_total(spark):
    items = [("X", "b", 5), ("X", "a", 5), ("X", "c", 9), ("X", "d", 1), ("Y", "a", 2)]
    top_df = rank_top_items(
        create_df(spark, "zone string, name string, n long", items),
        "zone",
        "name",
        "n",
        2,
    )
    assert collect_tuples(top_df, "zone", "rank", "name", "group_total") == [
        ("X", 1, "c", 20),
        ("X", 2, "a", 20),
        ("Y", 1, "a", 2),
    ]


def test_exact_quantiles_match_nearest_rank(spark, chance):
    groups = {
        "one": [0.3],
        "ties": [chance.choice([0.0, -0.0, 0.7, 0.7]) for _ in range(250)],
        "dense": [0.7 + chance.random() * 1e-9 for _ in range(333)],
        "wide": [chance.gauss(0, 1e6) for _ in range(97)] + [math.inf, -math.inf],
    }
    df = create_df(
        spark, "key string, x double", [(k, x) for k, xs in groups.items() for x in xs]
    )
    assert collect_tuples(compute_exact_quantiles(df, ["key"], "x", 100)) == sorted(
        (key, percentile, len(xs), sorted(xs)[(percentile * len(xs) + 99) // 100 - 1])
        for key, xs in groups.items()
        for percentile in range(1, 101)
    )


@pytest.mark.parametrize("max_gap_days", [None, 9])
def test_runs_are_merged_across_month_boundaries(spark, chance, max_gap_days):
    rows, expected = [], []
    for key, flip_probability in enumerate([0, 0.03, 0.2, 0.6, 1]):
        state, runs = 0, []
        for day in sorted(chance.sample(range(400), 100)):
            state = (state + (chance.random() < flip_probability)) % 2
            time, value = hour(24 * day), chance.random()
            rows.append((key, time, state, value))
            within_gap = runs and (time - runs[-1][-1][1]).days <= (
                max_gap_days or math.inf
            )
            if within_gap and runs[-1][-1][2] == state:
                runs[-1].append(rows[-1])
            else:
                runs.append([rows[-1]])
        for prev_run, run, next_run in zip(
            [None, *runs], runs, [*runs[1:], None], strict=False
        ):
            lag_lead = (prev_run and prev_run[0][2], next_run and next_run[0][1])
            min_value = min(row[3] for row in run)
            expected.append(
                (key, run[0][2], run[0][1], run[-1][1], len(run), *lag_lead, min_value)
            )

    series_df = create_df(
        spark, "key int, date_time_utc timestamp, state int, value double", rows
    )
    max_gap = max_gap_days and max_gap_days * 24 * HOUR
    collapsed_df = collapse_runs(series_df, ["key"], "state", max_gap, ["value"])
    assert collect_tuples(collapsed_df) == sorted(expected)


def test_rolling_window_excludes_lower_bound(spark, chance):
    rows = [
        ("X", hour(n / 4), chance.randrange(100))
        for n in chance.sample(range(600), 400)
    ]
    series_df = create_df(
        spark, "key string, date_time_utc timestamp, value long", rows
    )
    value = F.col("value")
    rolling_df = with_rolling_aggregates(
        series_df, ["key"], 5 * HOUR, {"total": value}, {"lowest": value}
    )

    def get_window_values(end):
        return [
            value for _, time, value in rows if end - timedelta(hours=5) < time <= end
        ]

    assert collect_tuples(rolling_df) == sorted(
        (*row, sum(get_window_values(row[1])), min(get_window_values(row[1])))
        for row in rows
    )


def test_intervals_merge_when_overlapping_or_within_max_gap(spark):
    intervals = [
        (0, 2000),
        (5, 6),
        (800, 801),
        (2002, 2003),
        (2005.25, 2005.25),
        (2005.25, 2006),
    ]
    rows = [("X", hour(start), hour(end), 1) for start, end in intervals]
    df = create_df(
        spark, "key string, first_mtu timestamp, last_mtu timestamp, n long", rows
    )
    assert collect_tuples(
        merge_intervals(df, ["key"], 2 * HOUR, [F.sum("n").alias("n")])
    ) == [
        ("X", hour(0), hour(2003), 4),
        ("X", hour(2005.25), hour(2006), 2),
    ]


@pytest.mark.usefixtures("size_limits")
def test_connected_components(spark, chance):
    nodes = [f"{chance.choice('aZØ')}{number}" for number in range(120)]
    chance.shuffle(nodes)
    graphs = {
        hour(0): list(zip(nodes[:60], nodes[1:61], strict=True)),
        hour(1): [(chance.choice(nodes), chance.choice(nodes)) for _ in range(70)],
        hour(2): [("hub", node) for node in nodes] + [("loop", "loop")],
        hour(3): [
            ("b", "a"),
            ("a", "b"),
            ("", "c"),
            ("\U0001d400", "\uffee"),
            ("x", "x"),
        ],
    }
    rows = [(time, *edge) for time, edges in graphs.items() for edge in edges]
    edges_df = create_df(spark, "time timestamp, a string, b string", rows)

    labels = defaultdict(dict)
    for time, node, component in collect_tuples(
        connected_components(edges_df, ["time"], "a", "b")
    ):
        assert node not in labels[time]
        labels[time][node] = component
    assert labels == {time: find_components(edges) for time, edges in graphs.items()}
