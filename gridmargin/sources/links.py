"""Readers for CSV exports of constraints and their interconnector sensitivities (PTDFs)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridmargin.functions.numbers import as_number
from gridmargin.functions.times import as_utc
from gridmargin.operators.frames import with_columns_evaluated_once
from gridmargin.rules import HOME_LINK, Interconnector
from gridmargin.schema import TIME_COL
from gridmargin.sources.delimited import TextFormat, read_delivery

# Maps standard column names to export headers. The timestamp remains a string because its exact
# text is the join key between rows and their forecast.
_TEXT_COLUMNS = {
    "datetime_utc": "Datetime_UTC",
    "critical_branch_name": "criticalBranch_name",
    "tso_origin": "tsoOrigin",
}
_NUMBER_COLUMNS = {"fmax": "fMax", "ram": "ram", "fref": "fRef"}


def build_link_format(link: Interconnector) -> TextFormat:
    """Build the text format for a link's exports, whose PTDF headers are uppercase hub codes."""
    ptdf_cols = {name: name.upper() for name in (link.zone_ptdf, link.hub_ptdf)}
    return TextFormat(
        separator=",", columns=_TEXT_COLUMNS | _NUMBER_COLUMNS | ptdf_cols
    )


LINK_FORMAT = build_link_format(HOME_LINK)
LINK_TYPES = {
    name: "string" if name in _TEXT_COLUMNS else "double"
    for name in LINK_FORMAT.columns
}


def with_link_numbers(
    exports: DataFrame, link: Interconnector = HOME_LINK
) -> DataFrame:
    """Cast the capacity, flow and PTDF columns to double. Unparseable values become null."""
    numeric_cols = [*_NUMBER_COLUMNS, link.zone_ptdf, link.hub_ptdf]
    cols_to_cast = [
        name
        for name, dtype in exports.dtypes
        if name in numeric_cols and dtype != "double"
    ]
    return with_columns_evaluated_once(
        exports, {name: as_number(exports, name) for name in cols_to_cast}
    )


def with_link_times(exports: DataFrame, time_layouts: Sequence[str]) -> DataFrame:
    """Parse `datetime_utc`, if present, into `date_time_utc` when `time_layouts` is provided."""
    if not time_layouts or "datetime_utc" not in exports.columns:
        return exports
    return with_columns_evaluated_once(
        exports, {TIME_COL: as_utc(exports, "datetime_utc", time_layouts)}
    )


def read_link_exports(
    spark: SparkSession,
    path: str,
    link: Interconnector = HOME_LINK,
    time_layouts: Sequence[str] = (),
    further_columns: bool = False,
) -> DataFrame:
    """Read interconnector exports from a file, a folder or a previously loaded table.

    Set `further_columns` to include columns not listed in the link's format as strings.
    """
    exports = read_delivery(spark, path, build_link_format(link), further_columns)
    return with_link_times(with_link_numbers(exports, link), time_layouts)
