"""Drill-down queries on constraints, lines and the interconnector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridmargin.analyses import co_failures, constraints, link, reinforcement, topology
from gridmargin.jobs.exchange_limits import exchange_limits
from gridmargin.jobs.registry import build_registry
from gridmargin.plans.tables import Tables
from gridmargin.rules import HOME_HUBS, TARGET_RATIO


def limiting_constraint_ranking(spark: SparkSession, data: str) -> DataFrame:
    """Return the five constraints per zone that were most often the worst in noncompliant MTUs."""
    return constraints.rank_by_limiting_frequency(Tables(spark, data).margins)


def shadow_price_ranking(spark: SparkSession, data: str) -> DataFrame:
    """Return the top five binding constraints per zone by total shadow price."""
    return constraints.rank_by_shadow_price(Tables(spark, data).margins)


def constraint_scorecard(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each constraint by month: failure and binding counts, typical and minimum margin."""
    return constraints.build_monthly_scorecard(Tables(spark, data).margins)


def shortfall_cost(spark: SparkSession, data: str) -> DataFrame:
    """Compute the MW shortfall to the target per zone and day, and its cost at the shadow price."""
    return constraints.compute_daily_shortfall(Tables(spark, data).margins)


def element_compliance(spark: SparkSession, data: str) -> DataFrame:
    """Assess each physical line by its worst contingency and find the one causing most failures."""
    return constraints.compute_element_compliance(Tables(spark, data).margins)


def fmax_rating_history(spark: SparkSession, data: str) -> DataFrame:
    """Return each constraint's maximum flow as validity periods, exposing deratings and outages."""
    return constraints.build_rating_history(Tables(spark, data).constraints)


def margin_outliers(spark: SparkSession, data: str) -> DataFrame:
    """Find margins that are outliers relative to their constraint's history."""
    return constraints.find_margin_outliers(Tables(spark, data).margins)


def single_fix_gain(spark: SparkSession, data: str) -> DataFrame:
    """Compute the gain in a zone's compliance rate if a single constraint always met the target."""
    return reinforcement.evaluate_single_fixes(Tables(spark, data).margins)


def greedy_reinforcement_plan(spark: SparkSession, data: str) -> DataFrame:
    """Greedily select up to five constraints to reinforce per zone, by compliant MTUs gained."""
    return reinforcement.build_greedy_plan(Tables(spark, data).margins)


def congested_corridors(spark: SparkSession, data: str) -> DataFrame:
    """Find the connected components of noncompliant lines in each MTU."""
    return topology.find_failing_corridors(Tables(spark, data).margins)


def link_mncc_impact(spark: SparkSession, data: str) -> DataFrame:
    """Compute each MTU's share of compliant constraints with and without the link margin."""
    return link.compute_mncc_share_impact(Tables(spark, data).link_exports)


def link_effect_by_constraint(spark: SparkSession, data: str) -> DataFrame:
    """Compute the impact of the link margin per constraint, for export and import flows."""
    return link.compute_mncc_impact_by_constraint(Tables(spark, data).link_exports)


def link_compliant_flow_range(spark: SparkSession, data: str) -> DataFrame:
    """Compute the link flow range in which all constraints would comply, per zone and MTU."""
    return link.compute_compliant_flow_range(Tables(spark, data).link_exports)


def link_flow_response_fit(spark: SparkSession, data: str) -> DataFrame:
    """Fit each constraint's margin against link flow, for comparison with its stated sensitivity."""
    return link.fit_flow_response(Tables(spark, data).link_exports)


def co_failing_constraints(spark: SparkSession, data: str) -> DataFrame:
    """For each failing constraint, return the top three on other lines by failure overlap."""
    return co_failures.find_top_co_failures(Tables(spark, data).margins)


def constraint_registry(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Build one constraint registry from both sources, merging spelling variants of each name."""
    tables = Tables(spark, data)
    return build_registry(tables.constraints, tables.link_exports, output)


def hub_exchange_limits(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    hubs: Sequence[str] = HOME_HUBS,
    target: float = TARGET_RATIO,
) -> DataFrame:
    """Compute the maximum exchange per hub pair and MTU, at the published and target margins."""
    return exchange_limits(Tables(spark, data).link_files, output, hubs, target)
