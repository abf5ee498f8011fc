"""Queries for zone compliance by method, over time and under alternative targets."""

from pyspark.sql import DataFrame, SparkSession

from gridmargin.analyses import attribution, methods, sketches, trends
from gridmargin.jobs.restatements import ReportArchive
from gridmargin.plans.tables import Tables
from gridmargin.storage.results import ResultFolder
from gridmargin.storage.scratch import new_scratch_path


def method_scores_side_by_side(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Score each zone and MTU with all six constraint-based methods on the same input rows."""
    return ResultFolder(spark, output).write(
        "method_scores", _compute_method_scores(spark, data)
    )


def zone_ranking_by_method(spark: SparkSession, data: str) -> DataFrame:
    """Rank zones by compliance rate for each method."""
    return methods.rank_zones(_compute_method_scores(spark, data))


def method_agreement(spark: SparkSession, data: str) -> DataFrame:
    """Measure agreement on MTU compliance status for each zone and pair of methods."""
    return methods.compute_method_agreement(_compute_method_scores(spark, data))


def threshold_sweep(spark: SparkSession, data: str) -> DataFrame:
    """Compute each zone's compliance for targets ranging from 0% to 100%."""
    return methods.sweep_thresholds(Tables(spark, data).margins)


def compliance_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Roll up compliance by day, month, quarter and year, per zone and across all zones."""
    return trends.compute_calendar_rollup(Tables(spark, data).scores)


def compliance_by_market_hour(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate each zone's compliance by day of week and local hour."""
    return trends.compute_weekly_pattern(Tables(spark, data).scores)


def rolling_compliance(spark: SparkSession, data: str) -> DataFrame:
    """Compute compliance over a trailing seven-day window for each zone and MTU."""
    return trends.compute_rolling_compliance(Tables(spark, data).scores)


def noncompliance_episodes(spark: SparkSession, data: str) -> DataFrame:
    """Find each zone's contiguous intervals of non-compliance and their minimum scores."""
    return trends.find_failure_episodes(Tables(spark, data).margins)


def margin_duration_curve(spark: SparkSession, data: str) -> DataFrame:
    """Compute the worst-constraint margin each zone reached in 1%, 2%, ... 100% of its MTUs."""
    return trends.compute_duration_curve(Tables(spark, data).scores)


def compliance_against_targets(spark: SparkSession, data: str) -> DataFrame:
    """Compute monthly compliance against each MTU's effective transitional target or derogation."""
    tables = Tables(spark, data)
    return trends.compare_with_targets(tables.scores, tables.read("zone_targets"))


def compliance_as_published(spark: SparkSession, data: str) -> DataFrame:
    """Compare each zone's compliance status as of the MTU start with its final status."""
    return trends.compare_timely_and_final(Tables(spark, data).margins)


def border_compliance(spark: SparkSession, data: str) -> DataFrame:
    """Compute monthly compliance for each zone border, per direction and jointly for both."""
    return trends.compute_border_compliance(Tables(spark, data).margins)


def time_weighted_compliance(spark: SparkSession, data: str) -> DataFrame:
    """Compute monthly compliance weighted by MTU duration."""
    return trends.compute_time_weighted_compliance(Tables(spark, data).scores)


def compliance_dependence(spark: SparkSession, data: str) -> DataFrame:
    """Count each zone's MTUs whose compliance depends on allocated capacity or reduced ratings."""
    return attribution.compute_compliance_sensitivity(Tables(spark, data).margins)


def operator_accountability(spark: SparkSession, data: str) -> DataFrame:
    """Attribute each zone's compliance failures to the solely or jointly responsible operators."""
    return attribution.attribute_failures_by_operator(Tables(spark, data).margins)


def approx_margin_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Compute approximate quantiles of all margins per zone and month, for box plots."""
    return sketches.compute_monthly_quantiles(Tables(spark, data).margins)


def approx_distinct_failures(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct failing constraints and MTUs per operator from stored daily sketches."""
    sketches_df = sketches.build_daily_failure_sketches(Tables(spark, data).margins)
    return sketches.estimate_distinct_failures(
        ResultFolder(spark, output).write("daily_sketches", sketches_df)
    )


def _compute_method_scores(spark: SparkSession, data: str) -> DataFrame:
    tables = Tables(spark, data)
    return methods.compute_scores_by_method(tables.margins, tables.converged)


def compliance_change_attribution(spark: SparkSession, data: str) -> DataFrame:
    """Attribute monthly rate changes, in points, to each new, retired or continuing constraint."""
    return attribution.attribute_monthly_change(Tables(spark, data).margins)


def report_restatements(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Restate each zone's monthly reports for late rows and revisions, returning all versions."""
    tables = Tables(spark, data)
    archive = ReportArchive(spark, output or new_scratch_path(spark, "reports"))
    return archive.restate(tables.constraints, tables.read("domain_revisions"))
