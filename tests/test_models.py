"""Tests for the models: accuracy on held-out data and absence of temporal data leakage."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmargin.functions.times import timestamp_literal
from gridmargin.models.binding import BindingModel
from gridmargin.models.bootstrap import bootstrap_rate_intervals
from gridmargin.models.explanation import build_mtu_conditions, rank_conditions
from gridmargin.models.forecast import forecast_day_ahead
from gridmargin.models.profiles import cluster_profiles, build_daily_profiles
from gridmargin.plans import learning
from gridmargin.plans.tables import Tables
from tests.brute_force import group_rows
from tests.builders import SCORES_SCHEMA, create_df, hour
from tests.comparison import assert_same_rows, collect_dicts, select, collect_tuples
from tests.small_tables import constraint_row, forecast_row, price_row, write_tables

TRAIN_CUTOFF = datetime(2025, 10, 1)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def mean_squared_error(rows: list[dict], label_col: str, prediction_col: str) -> float:
    return np.mean([(row[prediction_col] - row[label_col]) ** 2 for row in rows])


def test_intervals_match_larger_reference_bootstrap(spark, data):
    daily_counts = select(
        data,
        "SELECT zone, count(*) AS n, count(*) FILTER (score >= 0.7) AS good "
        "FROM scores GROUP BY zone, t::DATE ORDER BY ALL",
    )
    days_by_zone = group_rows(daily_counts, "zone")
    intervals = collect_tuples(learning.bootstrap_compliance_interval(spark, data))
    assert [row[:1] for row in intervals] == sorted(days_by_zone)
    for zone, n_days, n_mtus, rate, ci_lower, ci_upper in intervals:
        mtu_counts, compliant_counts = np.array(
            [(day["n"], day["good"]) for day in days_by_zone[zone,]]
        ).T
        assert (n_days, n_mtus, rate) == (
            len(mtu_counts),
            mtu_counts.sum(),
            100 * compliant_counts.sum() / mtu_counts.sum(),
        )
        sample_indices = np.random.default_rng(0).integers(
            len(mtu_counts), size=(100_000, len(mtu_counts))
        )
        rates = (
            100
            * compliant_counts[sample_indices].sum(axis=1)
            / mtu_counts[sample_indices].sum(axis=1)
        )
        bounds = np.percentile(rates, [0.5, 5, 95, 99.5], method="inverted_cdf")
        assert bounds[0] <= ci_lower <= bounds[1]
        assert bounds[2] <= ci_upper <= bounds[3]


def test_intervals_do_not_depend_on_row_order(spark, awkward_data):
    scores_df = Tables(spark, awkward_data).scores
    assert collect_tuples(bootstrap_rate_intervals(scores_df)) == collect_tuples(
        bootstrap_rate_intervals(scores_df.repartition(5))
    )


def test_binding_predictions_outperform_base_rate(spark, medium_data):
    rows = collect_dicts(learning.predict_binding(spark, medium_data))
    [base_rate_row] = select(
        medium_data,
        f"SELECT avg(binds::INT) AS base FROM sound WHERE t < '{TRAIN_CUTOFF}'",
    )
    rows = [row | base_rate_row for row in rows]
    model_mse, baseline_mse = (
        mean_squared_error(rows, "is_binding", prediction_col)
        for prediction_col in ("p_binding", "base")
    )
    assert model_mse <= 0.95 * baseline_mse


def test_saved_binding_model_scores_all_rows_without_shadow_price(
    spark, awkward_data, tmp_path
):
    predictions_df = learning.predict_binding(spark, awkward_data, str(tmp_path))
    holdout_sql = (
        f"SELECT row_id, binds AS is_binding FROM sound WHERE t >= '{TRAIN_CUTOFF}'"
    )
    assert_same_rows(
        predictions_df.drop("p_binding"), select(awkward_data, holdout_sql)
    )

    model = BindingModel.load(spark, str(tmp_path))
    unlabeled_df = Tables(spark, awkward_data).margins.drop("shadow_price")
    reloaded_predictions_df = model.predict(
        unlabeled_df.filter(F.col("date_time_utc") >= timestamp_literal(TRAIN_CUTOFF))
    )
    assert_same_rows(
        reloaded_predictions_df.select("row_id", "p_binding"),
        predictions_df.drop("is_binding"),
    )

    unseen_predictions_df = model.predict(
        unlabeled_df.withColumn("cnec_name", F.lit("new line"))
    )
    assert all(
        0 <= p <= 1
        for (p,) in collect_tuples(
            unseen_predictions_df.union(reloaded_predictions_df), "p_binding"
        )
    )


def test_forecasts_cover_all_holdout_mtus_of_known_zones(spark, data):
    expected = select(
        data,
        "SELECT zone AS bidding_zone, t AS date_time_utc, "
        "least(greatest(score, 0), 1) AS actual_score, "
        f"avg(actual_score) FILTER (t < '{TRAIN_CUTOFF}') OVER (PARTITION BY zone) AS baseline_score "
        f"FROM scores QUALIFY t >= '{TRAIN_CUTOFF}' AND baseline_score IS NOT NULL",
    )
    forecast_df = learning.forecast_worst_margin(spark, data)
    assert_same_rows(forecast_df.drop("predicted_score"), expected)
    assert all(
        0 <= score <= 1 for (score,) in collect_tuples(forecast_df, "predicted_score")
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_outperform_zone_mean(spark, data_root, scale):
    rows = collect_dicts(learning.forecast_worst_margin(spark, str(data_root / scale)))
    errors = [
        mean_squared_error(rows, "actual_score", f"{prefix}_score")
        for prefix in ("predicted", "baseline")
    ]
    assert errors[0] < errors[1]


def test_forecast_ignores_last_24_hours(spark, medium_data):
    scores_df = Tables(spark, medium_data).scores
    time_col = F.col("date_time_utc")
    target_time = TRAIN_CUTOFF + timedelta(days=3, hours=5)
    is_available = time_col <= timestamp_literal(target_time - timedelta(hours=24))
    masked_df = scores_df.withColumn(
        "score", F.when(is_available, F.col("score")).otherwise(0.0)
    )
    original_forecast_df, masked_forecast_df = (
        forecast_day_ahead(df, TRAIN_CUTOFF)
        .filter(time_col <= timestamp_literal(target_time))
        .drop("actual_score")
        for df in (scores_df, masked_df)
    )
    assert_same_rows(original_forecast_df, masked_forecast_df)


def test_constant_series_yields_constant_forecast(spark):
    scores_df = create_df(
        spark, SCORES_SCHEMA, [("X", hour(i), 1.5) for i in (*range(100), 500)]
    )
    assert collect_tuples(forecast_day_ahead(scores_df, hour(200))) == [
        ("X", hour(500), 1, 1, 1)
    ]


def test_profiles_are_assigned_to_nearest_centroid(spark, medium_data):
    clustered_df = learning.cluster_daily_profiles(spark, medium_data)
    complete_days = select(
        medium_data,
        "SELECT zone AS bidding_zone, t::DATE AS day_utc, "
        "list(least(greatest(score, 0), 1) + 0 ORDER BY t) AS profile "
        "FROM scores WHERE t = date_trunc('hour', t) GROUP BY ALL HAVING count(*) = 24",
    )
    assert_same_rows(
        clustered_df.select("bidding_zone", "day_utc", "profile"), complete_days
    )

    rows = collect_dicts(clustered_df)
    centroids = {(row["cluster_id"], tuple(row["centre"])) for row in rows}
    assert sorted(cluster_id for cluster_id, _ in centroids) == list(range(6))
    for row in rows:
        assert row["distance"] == pytest.approx(
            math.dist(row["profile"], row["centre"])
        )
        assert all(
            row["distance"] <= math.dist(row["profile"], c) + 1e-9 for _, c in centroids
        )
    profiles = np.array([row["profile"] for row in rows])
    assert (
        sum(row["distance"] ** 2 for row in rows)
        <= 0.4 * len(rows) * profiles.var(axis=0).sum()
    )


def test_fewer_distinct_profiles_than_clusters(spark):
    rows = [("X", hour(offset), -3.0) for offset in (*range(48), 0.25, *range(49, 72))]
    clustered_df = cluster_profiles(
        build_daily_profiles(create_df(spark, SCORES_SCHEMA, rows))
    )
    assert (
        collect_tuples(clustered_df, "cluster_id", "centre", "distance")
        == [(0, [0.0] * 24, 0)] * 2
    )


def test_injected_failure_cause_ranks_first(spark):
    rng, rows = random.Random(1), []
    for i in range(24 * 40):
        is_outage = rng.random() < 0.3
        is_evening = i % 24 >= 18
        levels = (str(is_outage), str(is_evening), str(rng.randrange(50)))
        rows.append(("X", hour(i), rng.random() < (0.9 if is_outage else 0.1), *levels))
        rows.append(("Y", hour(i), is_evening, *levels))
        rows.append(("Z", hour(i), False, *levels))
    schema = (
        "bidding_zone string, date_time_utc timestamp, is_failing boolean, "
        "outage string, evening string, noise string"
    )
    ranking_df = rank_conditions(create_df(spark, schema, rows))
    result_cols = ("bidding_zone", "condition_rank", "condition", "riskiest_level")
    assert collect_tuples(ranking_df.filter("skill > 0.05"), *result_cols) == [
        ("X", 1, "outage", "True"),
        ("Y", 1, "evening", "True"),
    ]
    assert ranking_df.count() == 6


def test_conditions_cover_every_scored_mtu(spark, awkward_data):
    tables = Tables(spark, awkward_data)
    conditions_df = build_mtu_conditions(
        tables.constraints, tables.prices, tables.link_exports
    )
    expected = select(
        awkward_data,
        """
        SELECT zone AS bidding_zone, t AS date_time_utc, score < 0.7 AS is_failing,
               if(bool_or(fmax > 0 AND fmax < 0.95 * usual AND ratio = score),
                  'derated', 'fully rated') AS derating,
               if(avg(is_out) > max(usual_share), 'more than usual', 'usual or fewer') AS outage
        FROM scores JOIN (
            SELECT *, avg(fmax) FILTER (isfinite(fmax) AND fmax > 0)
                      OVER (PARTITION BY zone, cnec_name) AS usual,
                   if(fmax = 0, 1, 0) AS is_out, avg(is_out) OVER (PARTITION BY zone) AS usual_share
            FROM domain WHERE cnec_type = 'BRANCH' AND cnec_name IS NOT NULL AND t IS NOT NULL
        ) USING (zone, t) GROUP BY ALL
        """,
    )
    assert_same_rows(conditions_df.select(*expected[0]), expected)
    assert conditions_df.dropna().count() == len(expected)


@pytest.mark.parametrize("n_training", [40, 49, 50])
def test_forecast_outperforms_baseline_with_short_training_history(spark, n_training):
    rows = [("X", hour(i), 0.5 + 0.4 * math.sin(i * math.tau / 24)) for i in range(100)]
    predictions = collect_dicts(
        forecast_day_ahead(create_df(spark, SCORES_SCHEMA, rows), hour(n_training))
    )
    errors = [
        sum((row[prediction_col] - row["actual_score"]) ** 2 for row in predictions)
        for prediction_col in ("predicted_score", "baseline_score")
    ]
    assert errors[0] < errors[1] / 2


def test_derating_ranks_first_in_zone_with_hundreds_of_constraints(spark, tmp_path):
    rng, rows = random.Random(0), []
    for offset in range(96):
        # Some high-margin constraints are derated every hour, but only a derated bottleneck fails.
        high_margin_rows = [
            constraint_row(offset, str(i), 95, fmax=rng.choice([100] * 9 + [80]))
            for i in range(300)
        ]
        rows += [
            *high_margin_rows,
            (
                constraint_row(offset, "neck", 30, fmax=60)
                if rng.random() < 0.3
                else constraint_row(offset, "neck", 75)
            ),
        ]
    ranking_df = learning.explain_noncompliance(spark, write_tables(tmp_path, rows))
    [top_condition] = collect_dicts(ranking_df.filter("condition_rank = 1"))
    assert (top_condition["condition"], top_condition["riskiest_level"]) == (
        "derating",
        "derated",
    )
    assert top_condition["pct_failing_at_level"] == 100 and top_condition["skill"] > 0.8


def test_assigns_expected_level_for_each_condition(spark, tmp_path):
    saturday_night = 3 * 24 + 22
    rows = [
        constraint_row(0, "A", 70),
        constraint_row(3, "A", 70),
        constraint_row(3, "B", 0, fmax=0),
        constraint_row(saturday_night, "A", 69),
    ]
    rows += [
        price_row(0, "DK1", 10),
        price_row(1, "DK1", 50),
        price_row(3, "DK1", 90),
        forecast_row(0, 800),
        forecast_row(3, -5),
    ]
    tables = Tables(spark, write_tables(tmp_path, rows))
    conditions_df = build_mtu_conditions(
        tables.constraints, tables.prices, tables.link_exports
    )
    assert [row[2:] for row in collect_tuples(conditions_df)] == [
        (
            False,
            "fully rated",
            "usual or fewer",
            "00-04",
            "weekday",
            "low",
            "strong export",
        ),
        (False, "fully rated", "more than usual", "04-08", "weekday", "high", "import"),
        (
            True,
            "fully rated",
            "usual or fewer",
            "20-24",
            "weekend",
            "unknown",
            "unknown",
        ),
    ]
