"""Day-ahead forecast of each zone's worst-constraint margin."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.functions.numbers import clamp, sum_if
from gridmargin.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    add_microseconds,
    utc_hour_of_day,
)
from gridmargin.operators.series import with_rolling_aggregates
from gridmargin.operators.skew import lookup_join
from gridmargin.schema import TIME_COL, ZONE_COL, ZONE_MTU_KEY
from gridmargin.storage.scratch import materialize

_FEATURES = (
    "hour_effect",
    "day_before",
    "hours_before",
    "days_before",
    "same_time_last_week",
)

# Pseudo-count, in days, that shrinks each hour-of-day effect toward zero.
_HOUR_PRIOR_WEIGHT = 10.0

# Ridge penalty as zero-effect pseudo-observations: a fraction of the MTUs plus a fixed count.
_RIDGE_RELATIVE_PENALTY = 0.05
_RIDGE_PRIOR_MTUS = 1.0


def forecast_day_ahead(scores: DataFrame, train_before: datetime) -> DataFrame:
    """Forecast scores from `train_before` onward, clamped to [0, 1], for zones with training data.

    The baseline is a zone's mean training score. A single ridge regression, shared by all zones,
    predicts the deviation from the baseline using the zone's hour-of-day effect and its
    deviations lagged by at least 24 hours. Missing features are treated as zero.
    """
    is_training = F.col(TIME_COL) < timestamp_literal(train_before)
    clamped = materialize(
        scores.select(*ZONE_MTU_KEY, clamp("score").alias("actual_score"))
    )
    features = materialize(_with_lag_features(_with_baseline(clamped, is_training)))
    predicted_deviation = _fit_ridge(features.filter(is_training))
    return features.filter(~is_training).select(
        *ZONE_MTU_KEY,
        "actual_score",
        "baseline_score",
        clamp(F.col("baseline_score") + predicted_deviation).alias("predicted_score"),
    )


def _with_baseline(scores: DataFrame, is_training: Column) -> DataFrame:
    """Add the zone's `baseline_score`, the `deviation` from it, and the `hour_effect`."""
    with_hour = scores.withColumn("hour", utc_hour_of_day(TIME_COL))
    hourly_stats = with_hour.groupBy(ZONE_COL, "hour").agg(
        F.count_if(is_training).alias("n"),
        sum_if(is_training, "actual_score").alias("total"),
    )
    zone_window = Window.partitionBy(ZONE_COL)
    baseline = F.try_divide(
        F.sum("total").over(zone_window), F.sum("n").over(zone_window)
    )
    baselines = hourly_stats.withColumn("baseline_score", baseline).filter(
        F.isnotnull("baseline_score")
    )

    # Exclude each training row from its own hour effect (leave-one-out) to avoid target leakage.
    deviation = F.col("actual_score") - F.col("baseline_score")
    training_flag = is_training.cast("int")
    leave_one_out_sum = (
        F.col("total")
        - F.col("n") * F.col("baseline_score")
        - training_flag * deviation
    )
    return lookup_join(
        with_hour, materialize(baselines), [ZONE_COL, "hour"], spread_by=TIME_COL
    ).select(
        *scores.columns,
        "baseline_score",
        deviation.alias("deviation"),
        (leave_one_out_sum / (F.col("n") - training_flag + _HOUR_PRIOR_WEIGHT)).alias(
            "hour_effect"
        ),
    )


def _with_lag_features(df: DataFrame) -> DataFrame:
    """Add features known a day before each MTU by exploding each row over the next seven days."""
    for name, duration in (("hours_before", 6 * HOUR), ("days_before", 3 * DAY)):
        sums = {"n": F.lit(1), "total": F.col("deviation")}
        df = with_rolling_aggregates(df, [ZONE_COL], duration, sums, minimums={})
        df = df.withColumn(name, F.col("total") / F.col("n"))

    lag_days = F.col("age")
    deviation = F.col("deviation")
    unlagged_cols = ("actual_score", "baseline_score", "deviation", "hour_effect")
    return (
        df.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy(ZONE_COL, add_microseconds(TIME_COL, lag_days * DAY).alias(TIME_COL))
        .agg(
            *[
                F.max(F.when(lag_days == 0, F.col(name))).alias(name)
                for name in unlagged_cols
            ],
            sum_if(lag_days == 1, deviation).alias("day_before"),
            sum_if(lag_days == 1, "hours_before").alias("hours_before"),
            sum_if(lag_days == 1, "days_before").alias("days_before"),
            sum_if(lag_days >= 1, deviation / 7).alias("same_time_last_week"),
        )
        .filter(F.isnotnull("actual_score"))
    )


def _fit_ridge(train_df: DataFrame) -> Column:
    """Fit a ridge regression and return the predicted deviation as a column expression.

    Spark aggregates the normal equations in one pass. A feature with no nonzero training value
    gets zero weight, which also covers an empty training set.
    """
    terms = [F.col(name) for name in (*_FEATURES, "deviation")]
    sums = [
        F.coalesce(F.sum(left * right), F.lit(0.0))
        for left in terms[:-1]
        for right in terms
    ]
    n_mtus, products = train_df.agg(F.count("*"), F.array(*sums)).first()
    products = np.reshape(products, (len(_FEATURES), len(terms)))
    gram, rhs = products[:, :-1], products[:, -1]
    penalty = (_RIDGE_RELATIVE_PENALTY + _RIDGE_PRIOR_MTUS / max(n_mtus, 1)) * np.diag(
        gram.diagonal()
    )
    weights = np.linalg.lstsq(gram + penalty, rhs)[0].tolist()
    return sum(
        weight * F.col(name) for name, weight in zip(_FEATURES, weights, strict=True)
    )
