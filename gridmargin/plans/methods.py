"""Queries that return the results of individual scoring methods and reports for all zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.operators import convergence, margins, reports, scoring
from gridmargin.operators.link import with_link_margin
from gridmargin.operators.prices import PRICE_INPUTS, clean_prices, parse_prices
from gridmargin.plans.tables import Tables
from gridmargin.rules import (
    BRANCH,
    HOME_OPERATOR,
    MARGIN_BANDS,
    TARGET_RATIO,
    Bands,
    Zones,
)
from gridmargin.schema import NAME_COL, TIME_COL, ZONE_COL, ZONE_MTU_KEY, require_inputs
from gridmargin.storage.results import ResultFolder
from gridmargin.storage.scratch import materialize


def scoped_margin_ratio(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    operator: str = HOME_OPERATOR,
    cnec_type: str = BRANCH,
) -> DataFrame:
    """Compute the share of capacity available for trade on one operator's physical constraints."""
    rows = margins.compute_scoped_margins(
        Tables(spark, data).constraints, operator, cnec_type
    )
    ratios = rows.select("row_id", TIME_COL, "bidding_zone_from", NAME_COL, "ratio")
    return ResultFolder(spark, output).write("margin_ratios", ratios)


def worst_constraint_per_mtu(
    spark: SparkSession, data: str, output: str | None = None, zones: Zones = None
) -> DataFrame:
    """Return the worst constraint and its margin per zone and MTU."""
    worst_constraints = scoring.worst_constraint(
        _load_all_operator_margins(spark, data), zones
    )
    return ResultFolder(spark, output).write("worst_constraints", worst_constraints)


def compliant_share_per_mtu(
    spark: SparkSession, data: str, output: str | None = None, zones: Zones = None
) -> DataFrame:
    """Compute the share of compliant constraints per zone and MTU."""
    shares = scoring.compliant_share(_load_all_operator_margins(spark, data), zones)
    return ResultFolder(spark, output).write("compliant_shares", shares)


def weighted_share_per_mtu(
    spark: SparkSession, data: str, output: str | None = None, zones: Zones = None
) -> DataFrame:
    """Compute the share of offered capacity on compliant constraints per zone and MTU."""
    shares = scoring.weighted_share(_load_all_operator_margins(spark, data), zones)
    return ResultFolder(spark, output).write("weighted_shares", shares)


def credit_non_binding(
    spark: SparkSession, data: str, output: str | None = None, zones: Zones = None
) -> DataFrame:
    """Return the margin rows with non-binding constraints treated as fully available."""
    credited = margins.credit_non_binding(
        _load_all_operator_margins(spark, data, "shadow_price"), zones
    )
    rows = credited.select("row_id", *ZONE_MTU_KEY, NAME_COL, "ratio", "shadow_price")
    return ResultFolder(spark, output).write("credited_margins", rows)


def parse_spot_prices(spark: SparkSession, data: str) -> DataFrame:
    """Parse the timestamps and numbers in every raw price row. Unparseable values become null."""
    return parse_prices(Tables(spark, data).delivered_prices)


def clean_spot_prices(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate valid prices by zone and timestamp, keeping the first one received."""
    return clean_prices(Tables(spark, data).delivered_prices)


def converged_mtus(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """For each assessed zone, return the MTUs in which all zones in its group had the same price."""
    return ResultFolder(spark, output).write(
        "converged_mtus", Tables(spark, data).converged
    )


def converged_mtus_from_files(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Find each zone's converged MTUs directly from incoming price files."""
    tables = Tables(spark, data)
    raw_prices = materialize(
        tables.price_files.require_files().rows().select(*PRICE_INPUTS)
    )
    members = convergence.build_membership_lookup(
        tables.zone_groups, raw_prices.select("map_code")
    )
    converged = convergence.find_converged_periods(clean_prices(raw_prices), members)
    return ResultFolder(spark, output).write(
        "converged_mtus", converged.drop("n_members")
    )


def exclude_converged(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return the non-redundant margin rows, excluding converged MTUs."""
    tables = Tables(spark, data)
    constraints = tables.constraints
    prices = tables.delivered_prices
    require_inputs(
        {
            "constraints": (constraints, [*margins.MARGIN_INPUTS, "non_redundant"]),
            "prices": (prices, PRICE_INPUTS),
        }
    )
    results = ResultFolder(spark, output)
    converged = results.write("converged_mtus", tables.converged)
    rows = margins.non_redundant(
        margins.compute_scoped_margins(constraints, operator=None)
    )
    unconverged = results.write(
        "remaining_rows", convergence.exclude_converged(rows, converged)
    )
    return unconverged.select("row_id", *ZONE_MTU_KEY, NAME_COL, "ratio")


def link_margin(spark: SparkSession, data: str, output: str | None = None) -> DataFrame:
    """Enrich each export row with its zone, the forecast link flow and the margin that flow uses."""
    enriched_exports = with_link_margin(Tables(spark, data).link_exports)
    link_constraints = ResultFolder(spark, output).write(
        "link_constraints",
        enriched_exports.withColumnRenamed(ZONE_COL, "bidding_zone_from"),
    )
    return link_constraints.select(
        "row_id",
        "forecast_row_id",
        TIME_COL,
        NAME_COL,
        F.col("bidding_zone_from").alias(ZONE_COL),
        "forecasted_flow",
        "link_ptdf",
        "mncc",
        "ratio_with_mncc",
        "ratio_without_mncc",
    )


def compliance_rate_any_row(spark: SparkSession, data: str) -> DataFrame:
    """Compute each zone's compliance rate, counting MTUs in which any constraint met the target."""
    return reports.compute_compliance_rate(
        _load_all_operator_margins(spark, data), score="ratio"
    )


def band_distribution(
    spark: SparkSession,
    data: str,
    zones: Zones = None,
    thresholds: tuple[float, ...] = (TARGET_RATIO, 0.6),
    bands: Bands = MARGIN_BANDS,
) -> DataFrame:
    """Compute the band distribution of worst-constraint scores per zone and threshold."""
    worst_constraints = scoring.worst_constraint(
        _load_all_operator_margins(spark, data), zones
    )
    report = reports.compute_band_distribution(
        worst_constraints, None, thresholds, bands, score="ratio"
    )
    threshold_pct = F.rint(F.col("threshold") * 100).cast("int").alias("threshold_pct")
    return report.select(
        ZONE_COL, threshold_pct, *report.drop(ZONE_COL, "threshold").columns
    )


def _load_all_operator_margins(
    spark: SparkSession, data: str, *also_required: str
) -> DataFrame:
    constraints = Tables(spark, data).constraints
    return margins.compute_scoped_margins(
        constraints, operator=None, also_required=also_required
    )
