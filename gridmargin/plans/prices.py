"""Queries for price convergence and its effect on compliance."""

from pyspark.sql import DataFrame, SparkSession

from gridmargin.analyses import prices, topology
from gridmargin.operators.margins import non_redundant, compute_scoped_margins
from gridmargin.operators.prices import clean_prices
from gridmargin.operators.scoring import score_by_min_ratio, worst_constraint
from gridmargin.plans.tables import Tables
from gridmargin.rules import HOME_PRICE_GROUPS


def convergence_rate_monthly(spark: SparkSession, data: str) -> DataFrame:
    """Compute monthly convergence rates for each zone's price group, exact and within tolerances."""
    tables = Tables(spark, data)
    return prices.compute_monthly_convergence(tables.prices, tables.members)


def convergence_group_sensitivity(spark: SparkSession, data: str) -> DataFrame:
    """Compare DK1's monthly results with and without NO2 in its price group."""
    tables = Tables(spark, data)
    worst_df = worst_constraint(
        non_redundant(compute_scoped_margins(tables.constraints)), zones=["DK1"]
    )
    base_group = HOME_PRICE_GROUPS["DK1"]
    extended_group = (*base_group, "NO2")
    return prices.compare_price_groups(
        worst_df.withColumnRenamed("ratio", "score"),
        clean_prices(tables.delivered_prices, zones=extended_group),
        {"without_no2": base_group, "with_no2": extended_group},
    )


def unconverged_whole_hour(spark: SparkSession, data: str) -> DataFrame:
    """Compute compliance per zone, excluding an MTU only if prices converged for its entire hour."""
    tables = Tables(spark, data)
    scores_df = score_by_min_ratio(non_redundant(tables.margins))
    return prices.compute_compliance_excluding_converged_hours(
        scores_df, tables.converged
    )


def price_correction_impact(spark: SparkSession, data: str) -> DataFrame:
    """Find timestamps whose convergence status changes when price corrections are applied."""
    tables = Tables(spark, data)
    return prices.find_convergence_changes(tables.delivered_prices, tables.members)


def price_spread_by_band(spark: SparkSession, data: str) -> DataFrame:
    """Compute the price spread in each zone's group by worst-constraint score band."""
    tables = Tables(spark, data)
    return prices.compute_spread_by_band(tables.scores, tables.prices, tables.members)


def price_islands(spark: SparkSession, data: str) -> DataFrame:
    """Find connected components of neighbouring zones with equal prices at each timestamp."""
    tables = Tables(spark, data)
    return topology.find_equal_price_areas(tables.prices, tables.zone_groups)
