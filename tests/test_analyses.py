"""Brute-force checks for analyses with no SQL equivalent, and tests of large-input code paths."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from gridmargin.analyses import sketches
from gridmargin.analyses.reinforcement import build_greedy_plan
from gridmargin.plans import grid, prices, zones
from gridmargin.plans.catalog import QUERIES
from gridmargin.plans.sql import load_statements
from tests.brute_force import find_components, group_rows
from tests.builders import MARGINS_SCHEMA, create_df, hour
from tests.comparison import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    select,
    collect_tuples,
)


@pytest.fixture(params=["small_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("size_limits", ["oversized"], indirect=True)
@pytest.mark.parametrize(
    "name",
    [
        "margin_outliers",
        "link_margin",
        "exclude_converged",
        "validate_spot_rows",
        "load_spot_folder",
    ],
)
def test_large_input_code_paths_match_sql(spark, awkward_data, size_limits, name):
    assert_same_rows(
        QUERIES[name](spark, awkward_data),
        run_sql(awkward_data, load_statements()[name]),
    )


def test_greedy_plan(spark, data):
    expected = []
    margins = select(data, "SELECT zone, t, cnec_name, ratio FROM sound")
    for (zone,), rows in group_rows(margins, "zone").items():
        failures_by_mtu = [
            {row["cnec_name"] for row in mtu if row["ratio"] < 0.7}
            for mtu in group_rows(rows, "t").values()
        ]
        failure_counts = Counter(name for names in failures_by_mtu for name in names)
        selected = set()
        for step in range(1, min(5, len(failure_counts)) + 1):
            gains = {
                name: sum(names - selected == {name} for names in failures_by_mtu)
                for name in failure_counts.keys() - selected
            }
            *_, best = min(
                (-gain, -failure_counts[name], name) for name, gain in gains.items()
            )
            selected.add(best)
            rate = (
                100
                * sum(names <= selected for names in failures_by_mtu)
                / len(failures_by_mtu)
            )
            expected.append((zone, step, best, gains[best], rate))
    assert collect_tuples(grid.greedy_reinforcement_plan(spark, data)) == sorted(
        expected
    )


def test_greedy_plan_counts_mtu_that_requires_all_steps(spark):
    failures_by_hour = {0: "abc", 1: "abcd"}
    rows = [
        ("X", hour(h), name, 0.1)
        for h, names in failures_by_hour.items()
        for name in names
    ]
    rows += [("Y", hour(0), "a", 0.1), ("Z", hour(0), "a", 0.9)]
    assert collect_tuples(
        build_greedy_plan(create_df(spark, MARGINS_SCHEMA, rows), n_steps=3)
    ) == [
        ("X", 1, "a", 0, 0),
        ("X", 2, "b", 0, 0),
        ("X", 3, "c", 1, 50),
        ("Y", 1, "a", 1, 100),
    ]


def test_price_islands(spark, data):
    price_rows = select(data, "SELECT zone, t, price FROM first_prices")
    neighbours = select(
        data,
        "SELECT * FROM zone_groups WHERE assessed_zone IN (SELECT zone FROM first_prices)",
    )
    expected = []
    for (time,), rows in group_rows(price_rows, "t").items():
        zone_prices = {row["zone"]: row["price"] for row in rows}
        edges = [(zone, zone) for zone in zone_prices]
        pairs = (pair.values() for pair in neighbours)
        edges += [
            (a, b)
            for a, b in pairs
            if a in zone_prices and zone_prices[a] == zone_prices.get(b)
        ]
        sizes = Counter(find_components(edges).values())
        expected += [
            (time, island, size, zone_prices[island]) for island, size in sizes.items()
        ]
    assert collect_tuples(prices.price_islands(spark, data)) == sorted(expected)


def test_congested_corridors(spark, data):
    congested_lines = select(
        data,
        "SELECT t, zone, cnec_name, ratio, substation_from AS a, substation_to AS b FROM sound "
        "WHERE ratio < 0.7 AND a IS NOT NULL AND b IS NOT NULL",
    )
    expected = []
    for (time,), rows in group_rows(congested_lines, "t").items():
        labels = find_components((row["a"], row["b"]) for row in rows)
        for component_id, size in Counter(labels.values()).items():
            component_rows = [row for row in rows if labels[row["a"]] == component_id]
            counts = [
                len({row[name] for row in component_rows})
                for name in ("cnec_name", "zone")
            ]
            expected.append(
                (
                    time,
                    component_id,
                    size,
                    *counts,
                    min(row["ratio"] for row in component_rows),
                )
            )
    assert collect_tuples(grid.congested_corridors(spark, data)) == sorted(expected)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"], indirect=True)
def test_approx_quantiles_are_within_rank_tolerance(spark, data):
    exact = select(
        data,
        "SELECT zone, date_trunc('month', t)::DATE AS month, list(ratio ORDER BY ratio) AS ratios "
        "FROM sound GROUP BY ALL",
    )
    groups = {(row["zone"], row["month"]): row["ratios"] for row in exact}
    estimates = collect_tuples(zones.approx_margin_quantiles(spark, data))
    assert [row[:2] for row in estimates] == sorted(groups)
    for zone, month, n, min_ratio, max_ratio, *quantiles in estimates:
        ratios = groups[zone, month]
        assert (n, min_ratio, max_ratio) == (len(ratios), ratios[0], ratios[-1])
        assert all(low <= high for low, high in pairwise(quantiles))
        for probability, estimate in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            ranks = [rank for rank, ratio in enumerate(ratios, 1) if ratio == estimate]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.005 * n + 1


def test_approx_distinct_failures(spark, data):
    exact = select(
        data,
        "SELECT tso, grain, date_trunc(grain, t)::DATE AS period_start, "
        "count(*) AS n_failing_rows, count(DISTINCT cnec_name) AS approx_cnecs, "
        "count(DISTINCT (zone, t)) AS approx_zone_mtus "
        "FROM (SELECT *, unnest(['month', 'year']) AS grain FROM sound) "
        "WHERE ratio < 0.7 AND tso IS NOT NULL GROUP BY ALL ORDER BY ALL",
    )
    estimates = zones.approx_distinct_failures(spark, data).orderBy(
        "tso", "grain", "period_start"
    )
    for row in exact:
        for name in ("approx_cnecs", "approx_zone_mtus"):
            row[name] = pytest.approx(row[name], rel=0.05, abs=2)
    assert collect_dicts(estimates) == exact


def test_daily_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    margins = spark.range(400_000).selectExpr(
        "'TSO' AS tso",
        "'X' AS bidding_zone",
        "timestamp_seconds(id) AS date_time_utc",
        "string(id % 150000) AS cnec_name",
        "0.1d AS ratio",
    )
    daily_sketches = sketches.build_daily_failure_sketches(margins)
    assert daily_sketches.agg(F.max(F.length("cnec_sketch"))).first()[0] < 17_000
    for row in collect_dicts(sketches.estimate_distinct_failures(daily_sketches)):
        assert row["approx_cnecs"] == pytest.approx(150_000, rel=0.05)
        assert row["approx_zone_mtus"] == pytest.approx(400_000, rel=0.05)


def test_co_failing_constraints_match_sql_with_many_blocks_per_zone(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr("gridmargin.analyses.co_failures.BLOCK_NAMES", 2)
    expected = run_sql(awkward_data, load_statements()["co_failing_constraints"])
    assert_same_rows(QUERIES["co_failing_constraints"](spark, awkward_data), expected)
