"""Margin used by an interconnector's flow on each constraint (MNCC).

The link is outside the coordinated capacity calculation, but its flow is still cross-zonal trade.
Exports report that flow in a forecast row for each period. Constraints are joined to forecasts on
file name and raw timestamp string, and count once per matching forecast row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import canonical, safe_divide, is_finite
from gridmargin.functions.text import first_whole_word
from gridmargin.functions.times import as_utc
from gridmargin.operators.frames import with_columns_evaluated_once
from gridmargin.operators.picks import top_n_per_group
from gridmargin.operators.skew import lookup_join
from gridmargin.rules import HOME_LINK, Interconnector
from gridmargin.schema import NAME_COL, TIME_COL, ZONE_COL, require_columns
from gridmargin.storage.scratch import materialize

EXPORT_PERIOD = ["file_name", "datetime_utc"]


def get_required_link_columns(link: Interconnector = HOME_LINK) -> list[str]:
    """Return the columns that an export must have."""
    value_cols = ["fmax", "ram", "fref", link.zone_ptdf, link.hub_ptdf]
    return ["row_id", *EXPORT_PERIOD, "critical_branch_name", *value_cols]


def is_forecast(link: Interconnector = HOME_LINK) -> Column:
    """Return whether an export row is a forecast for the link. False if the name is null."""
    return F.col("critical_branch_name").eqNullSafe(link.forecast_name)


def get_time_column(exports: DataFrame) -> str:
    """Return the name of the parsed timestamp column, falling back to the raw string column."""
    return TIME_COL if TIME_COL in exports.columns else "datetime_utc"


def standardize_exports(
    exports: DataFrame, link: Interconnector = HOME_LINK
) -> DataFrame:
    """Apply the standard column names and add the zone, timestamp, `link_ptdf` and an `aac` of 0.

    The zone is the first zone code that appears as a whole word in the name. `link_ptdf` is the
    flow on the constraint per MW that the link exports.
    """
    require_columns(exports, get_required_link_columns(link), "link exports")
    renamed = exports.withColumnsRenamed(
        {"critical_branch_name": NAME_COL, "tso_origin": "tso"}
    )
    parsed_cols = {
        ZONE_COL: first_whole_word(NAME_COL, link.zones),
        TIME_COL: as_utc(renamed, get_time_column(exports)),
    }
    return with_columns_evaluated_once(renamed, parsed_cols).withColumns(
        {
            "aac": F.lit(0.0),
            "link_ptdf": canonical(F.col(link.zone_ptdf) - F.col(link.hub_ptdf)),
        }
    )


def select_assessable_constraints(
    exports: DataFrame, link: Interconnector = HOME_LINK
) -> DataFrame:
    """Return the rows of `standardize_exports` that have a zone and a valid timestamp."""
    return standardize_exports(exports, link).filter(
        F.isnotnull(ZONE_COL) & F.isnotnull(TIME_COL)
    )


def select_forecasts(
    exports: DataFrame, link: Interconnector = HOME_LINK, keep: Sequence[str] = ()
) -> DataFrame:
    """Select each forecast's join keys, `forecast_row_id`, `forecasted_flow` and `keep` columns."""
    return exports.filter(is_forecast(link)).select(
        *EXPORT_PERIOD,
        F.col("row_id").alias("forecast_row_id"),
        canonical("fref").alias("forecasted_flow"),
        *keep,
    )


def join_forecast_flows(
    constraints: DataFrame, flows: DataFrame, how: str = "left"
) -> DataFrame:
    """Join constraints to their forecasts, adding `mncc` and the ratio with and without it."""
    mncc = canonical(F.col("link_ptdf") * F.col("forecasted_flow"))
    return lookup_join(constraints, flows, EXPORT_PERIOD, how).withColumns(
        {
            "mncc": mncc,
            "ratio_with_mncc": canonical(
                safe_divide(F.col("ram") + mncc, F.col("fmax"))
            ),
            "ratio_without_mncc": canonical(safe_divide(F.col("ram"), F.col("fmax"))),
        }
    )


def with_link_margin(exports: DataFrame, link: Interconnector = HOME_LINK) -> DataFrame:
    """Left join every export row to its forecasts and add the margin columns."""
    return join_forecast_flows(
        standardize_exports(exports, link), materialize(select_forecasts(exports, link))
    )


def build_weighted_pairs(
    exports: DataFrame, link: Interconnector = HOME_LINK, with_flow: bool = True
) -> DataFrame:
    """Return the assessable rows of `with_link_margin`, with duplicate pairs counted in `copies`.

    Forecasts with the same flow are aggregated before the join to avoid fan-out. If `with_flow`
    is false, all of a period's forecasts are aggregated and only the ratio without MNCC is set.
    """
    constraints = select_assessable_constraints(exports, link)
    flow = F.when(F.lit(with_flow), F.col("forecasted_flow")).alias("forecasted_flow")
    flow_counts = (
        select_forecasts(exports, link)
        .groupBy(*EXPORT_PERIOD, flow)
        .agg(F.count("*").alias("copies"))
    )
    return join_forecast_flows(constraints, materialize(flow_counts)).fillna(
        {"copies": 1}
    )


def join_latest_forecast(
    exports: DataFrame, link: Interconnector = HOME_LINK
) -> DataFrame:
    """Inner join each assessable row to its latest forecast that yields finite margins.

    This is the period's latest finite forecast unless the arithmetic overflows, so only rows that
    overflow are joined to the earlier forecasts.
    """
    constraints = (
        select_assessable_constraints(exports, link)
        .filter(
            is_finite("link_ptdf") & is_finite(safe_divide(F.col("ram"), F.col("fmax")))
        )
        .select(
            "row_id",
            *EXPORT_PERIOD,
            ZONE_COL,
            TIME_COL,
            NAME_COL,
            "fmax",
            "ram",
            "link_ptdf",
        )
    )
    flows = materialize(
        select_forecasts(exports, link).filter(is_finite("forecasted_flow"))
    )
    latest_first = [F.desc("forecast_row_id")]
    latest_flows = top_n_per_group(flows, EXPORT_PERIOD, latest_first)
    joined = materialize(join_forecast_flows(constraints, latest_flows, "inner"))

    is_valid = (is_finite("mncc") & is_finite("ratio_with_mncc")).eqNullSafe(True)
    fallback_candidates = join_forecast_flows(
        joined.filter(~is_valid).select(constraints.columns), flows, "inner"
    )
    fallback_matches = top_n_per_group(
        fallback_candidates.filter(is_valid), ["row_id"], latest_first
    )
    return joined.filter(is_valid).unionByName(fallback_matches)
