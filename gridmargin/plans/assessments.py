"""End-to-end assessments of the home zones. Each writes its per-MTU scores and its report."""

from pyspark.sql import DataFrame, SparkSession

from gridmargin.jobs.assessments import (
    HOME_CRITERIA,
    Criteria,
    InputSources,
    assess_each_export,
    run_all_assessments,
    run_assessment,
)
from gridmargin.operators.reports import BAND_COLUMNS
from gridmargin.plans.tables import Tables
from gridmargin.sources.links import build_link_format, with_link_numbers


def assess_worst_constraint(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    criteria: Criteria = HOME_CRITERIA,
) -> DataFrame:
    """Compute each zone's compliance rate and band distribution from its worst constraint."""
    return _assess(spark, "assess_worst_constraint", data, output, criteria)


def assess_compliant_share(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    criteria: Criteria = HOME_CRITERIA,
) -> DataFrame:
    """Compute each zone's compliance rate and band distribution from its compliant share."""
    return _assess(spark, "assess_compliant_share", data, output, criteria)


def assess_weighted_share(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    criteria: Criteria = HOME_CRITERIA,
) -> DataFrame:
    """Compute the compliance rate and bands, weighting each constraint by offered capacity."""
    return _assess(spark, "assess_weighted_share", data, output, criteria)


def assess_binding_worst(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    criteria: Criteria = HOME_CRITERIA,
) -> DataFrame:
    """Compute the worst-constraint rate, treating non-binding constraints as compliant."""
    return _assess(spark, "assess_binding_worst", data, output, criteria).drop(
        *BAND_COLUMNS
    )


def assess_binding_share(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    criteria: Criteria = HOME_CRITERIA,
) -> DataFrame:
    """Compute the compliant-share rate and bands, treating non-binding constraints as compliant."""
    return _assess(spark, "assess_binding_share", data, output, criteria)


def assess_unconverged(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    criteria: Criteria = HOME_CRITERIA,
) -> DataFrame:
    """Compute the worst-constraint rate over non-redundant constraints, excluding converged MTUs."""
    return _assess(spark, "assess_unconverged", data, output, criteria).drop(
        *BAND_COLUMNS
    )


def assess_link_with_mncc(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    criteria: Criteria = HOME_CRITERIA,
) -> DataFrame:
    """Compute the compliant-share rate from interconnector exports, including the link margin."""
    return _assess(spark, "assess_link_with_mncc", data, output, criteria).drop(
        *BAND_COLUMNS
    )


def assess_link_without_mncc(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    criteria: Criteria = HOME_CRITERIA,
) -> DataFrame:
    """Compute the baseline compliant-share rate from interconnector exports, without link margin."""
    return _assess(spark, "assess_link_without_mncc", data, output, criteria).drop(
        *BAND_COLUMNS
    )


def full_assessment_run(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    criteria: Criteria = HOME_CRITERIA,
) -> DataFrame:
    """Run all eight assessments as a restartable job and return their compliance rates."""
    return run_all_assessments(
        spark, _get_delivery_paths(Tables(spark, data)), output, criteria
    )


def assess_link_files(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    criteria: Criteria = HOME_CRITERIA,
) -> DataFrame:
    """Compute compliance rates per incoming export file, with and without the link margin."""
    export_files = Tables(spark, data).text_files(
        "link_file_lines", build_link_format(criteria.link)
    )
    exports = with_link_numbers(export_files.rows(), criteria.link)
    return assess_each_export(exports, output, criteria).withColumnRenamed(
        "file_name", "file_path"
    )


def _assess(
    spark: SparkSession, name: str, data: str, output: str | None, criteria: Criteria
) -> DataFrame:
    return run_assessment(
        spark, name, _get_delivery_paths(Tables(spark, data)), output, criteria
    )


def _get_delivery_paths(tables: Tables) -> InputSources:
    return InputSources(
        constraints=tables.path("fb_domain"),
        prices=tables.path("spot_prices"),
        link_exports=tables.path("link_domain"),
    )
