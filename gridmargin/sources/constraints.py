"""Readers for flow-based constraints stored as Parquet files."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.functions.numbers import as_number
from gridmargin.functions.times import as_utc
from gridmargin.operators.frames import with_columns_evaluated_once
from gridmargin.sources.footers import Footer, read_footers
from gridmargin.sources.parquet_folder import scan_by_schema, union_scans

CONSTRAINT_TYPES = {
    "date_time_utc": "timestamp",
    "bidding_zone_from": "string",
    "cnec_name": "string",
    "tso": "string",
    "cnec_type": "string",
    "fmax": "double",
    "ram": "double",
    "aac": "double",
    "shadow_price": "double",
    "non_redundant": "boolean",
    "bidding_zone_to": "string",
    "cne_name": "string",
    "substation_from": "string",
    "substation_to": "string",
    "published_at": "timestamp",
}


def read_constraints(
    spark: SparkSession, path: str, time_layouts: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet file, or union a folder's top-level Parquet files by column name.

    Known columns are normalized to their standard names (e.g. `dateTimeUtc` to `date_time_utc`)
    and types. Other columns are preserved and are null for files that lack them. Rows are not
    otherwise modified or dropped. `time_layouts` lists formats to accept for string timestamps.
    Raises FileNotFoundError if no files are found.
    """
    return read_constraints_from_footers(spark, read_footers(spark, path), time_layouts)


def read_constraints_from_footers(
    spark: SparkSession, footers: list[Footer], time_layouts: Sequence[str] = ()
) -> DataFrame:
    """Read constraints as in `read_constraints`, using previously loaded footers."""
    return union_scans(
        [standardized(scan, time_layouts) for scan in scan_by_schema(spark, footers)]
    )


def standardized(scan: DataFrame, time_layouts: Sequence[str] = ()) -> DataFrame:
    """Normalize the names and types of known columns in a scan of files with the same schema."""
    missing_cols = CONSTRAINT_TYPES.keys() - set(scan.columns)
    scan = scan.withColumnsRenamed(
        {
            name: _to_snake_case(name)
            for name in scan.columns
            if _to_snake_case(name) in missing_cols
        }
    )
    mismatched_types = {
        name: dtype
        for name, dtype in scan.dtypes
        if CONSTRAINT_TYPES.get(name, dtype) != dtype
    }
    conversions = {
        name: _cast_column(scan, name, time_layouts) for name in mismatched_types
    }
    parse_exprs = {
        name: expr
        for name, expr in conversions.items()
        if mismatched_types[name] == "string"
    }
    cast_exprs = {
        name: expr for name, expr in conversions.items() if name not in parse_exprs
    }
    return with_columns_evaluated_once(scan.withColumns(cast_exprs), parse_exprs)


def _to_snake_case(name: str) -> str:
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower()


def _cast_column(scan: DataFrame, name: str, time_layouts: Sequence[str]) -> Column:
    match CONSTRAINT_TYPES[name]:
        case "timestamp":
            return as_utc(scan, name, time_layouts)
        case "double":
            return as_number(scan, name)
        case target_type:
            return F.col(name).try_cast(target_type)
