"""Price convergence metrics and sensitivity analyses for the price-convergence method."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.functions.numbers import percent
from gridmargin.functions.times import (
    HOUR,
    QUARTER_HOUR,
    timestamp_literal,
    period_index,
    offset_in_period,
    utc_month,
)
from gridmargin.functions.verdicts import rate_aggregates
from gridmargin.operators.convergence import (
    find_converged_periods,
    compute_group_spreads,
    build_membership_lookup_from_mapping,
    join_member_prices,
    price_spread,
)
from gridmargin.operators.frames import alias_columns, union_all
from gridmargin.operators.prices import (
    RECENCY_COLUMNS,
    parse_quotes,
    filter_valid_quotes,
)
from gridmargin.operators.reports import band_index
from gridmargin.rules import QUARTER_HOURLY_FROM
from gridmargin.schema import TIME_COL, ZONE_COL, ZONE_MTU_KEY

# Spread limits for near convergence. Each includes half a cent to allow for floating-point error.
_TOLERANCES = {"n_within_cent": 0.015, "n_within_1": 1.005, "n_within_10": 10.005}


def compute_monthly_convergence(prices: DataFrame, members: DataFrame) -> DataFrame:
    """Count how often each zone's price group converged or nearly converged, per UTC month.

    Only timestamps at which the zone itself has a price are included.
    """
    n_converged = F.count_if(F.col("spread") == 0)
    tolerance_aggs = {
        name: F.count_if(F.col("spread") < limit) for name, limit in _TOLERANCES.items()
    }
    return (
        compute_group_spreads(prices, members, own_instants=True)
        .groupBy(ZONE_COL, utc_month(TIME_COL).alias("month_start"))
        .agg(
            F.count("*").alias("n_instants"),
            F.count("spread").alias("n_complete"),
            n_converged.alias("n_converged"),
            *alias_columns(**tolerance_aggs),
            percent(n_converged, F.count("*")).alias("pct_converged"),
            F.avg("spread").alias("mean_spread"),
        )
    )


def compute_spread_by_band(
    scores: DataFrame, prices: DataFrame, members: DataFrame
) -> DataFrame:
    """Aggregate the price spread of each zone's group by the zone's score band in the same MTU."""
    return (
        scores.join(compute_group_spreads(prices, members), ZONE_MTU_KEY, "left")
        .groupBy(ZONE_COL, band_index().alias("band_index"))
        .agg(
            F.count("*").alias("n_mtus"),
            F.count("spread").alias("n_priced_mtus"),
            F.count_if(F.col("spread") == 0).alias("n_converged_mtus"),
            F.avg("spread").alias("mean_spread"),
            F.max("spread").alias("max_spread"),
        )
    )


def compare_price_groups(
    zone_scores: DataFrame, prices: DataFrame, variants: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute one zone's monthly compliance by the price-convergence method, per group variant."""
    converged = find_converged_periods(
        prices, build_membership_lookup_from_mapping(prices.sparkSession, variants)
    )
    return (
        zone_scores.select(
            TIME_COL, "score", F.explode(F.lit(list(variants))).alias("variant")
        )
        .join(
            converged.withColumnRenamed(ZONE_COL, "variant"),
            ["variant", TIME_COL],
            "left",
        )
        .groupBy("variant", utc_month(TIME_COL).alias("month_start"))
        .agg(*_exclusion_aggregates(F.isnotnull("n_members")))
    )


def compute_compliance_excluding_converged_hours(
    scores: DataFrame, converged: DataFrame
) -> DataFrame:
    """Compute zone compliance, excluding an MTU only if prices converged for its entire hour.

    An hour has one price timestamp before the switch to a quarter-hourly market and four after.
    `n_restored_mtus` counts the MTUs retained even though prices converged at their own timestamp.
    """
    is_quarter_hourly = F.col(TIME_COL) >= timestamp_literal(QUARTER_HOURLY_FROM)
    price_period = F.when(is_quarter_hourly, QUARTER_HOUR).otherwise(HOUR)
    converged_duration = F.when(
        offset_in_period(TIME_COL, HOUR) % price_period == 0, price_period
    ).otherwise(0)
    per_timestamp = (
        union_all(
            [
                scores,
                converged.select(
                    *ZONE_MTU_KEY, converged_duration.alias("converged_for")
                ),
            ]
        )
        .groupBy(ZONE_MTU_KEY)
        .agg(
            F.max("score").alias("score"), F.max("converged_for").alias("converged_for")
        )
    )
    hour_window = Window.partitionBy(ZONE_COL, period_index(TIME_COL, HOUR))
    is_excluded = F.col("is_excluded")
    is_restored = ~is_excluded & F.isnotnull("converged_for")
    count_cols = ["n_excluded_mtus", "n_mtus", "n_restored_mtus", "n_compliant_mtus"]
    return (
        per_timestamp.withColumn(
            "is_excluded", F.sum("converged_for").over(hour_window).eqNullSafe(HOUR)
        )
        .filter(F.isnotnull("score"))
        .groupBy(ZONE_COL)
        .agg(
            *_exclusion_aggregates(is_excluded),
            F.count_if(is_restored).alias("n_restored_mtus"),
        )
        .select(ZONE_COL, *count_cols, "pct_compliant")
    )


def _exclusion_aggregates(is_excluded: Column) -> list[Column]:
    included_score = F.when(~is_excluded, F.col("score"))
    return [
        F.count_if(is_excluded).alias("n_excluded_mtus"),
        *rate_aggregates(included_score),
    ]


def find_convergence_changes(raw_prices: DataFrame, members: DataFrame) -> DataFrame:
    """Find timestamps where a zone's convergence status differs between first and current prices."""
    price_versions = (
        filter_valid_quotes(parse_quotes(raw_prices, with_recency=True))
        .groupBy(ZONE_MTU_KEY)
        .agg(
            F.min_by("price", "row_id").alias("first"),
            F.max_by("price", F.struct(*RECENCY_COLUMNS)).alias("current"),
        )
    )
    was_converged = F.col("spread_first") == 0
    is_converged = F.col("spread_current") == 0
    change_type = F.when(is_converged, "now_converged").otherwise("no_longer_converged")
    return (
        join_member_prices(price_versions, members.filter("is_member"))
        .groupBy(ZONE_MTU_KEY)
        .agg(
            price_spread("first").alias("spread_first"),
            price_spread("current").alias("spread_current"),
        )
        .filter(was_converged != is_converged)
        .select(
            *ZONE_MTU_KEY,
            change_type.alias("verdict_change"),
            "spread_first",
            "spread_current",
        )
    )
