"""Reader for day-ahead prices stored as tab-separated files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridmargin.functions.times import as_utc
from gridmargin.operators.frames import with_columns_evaluated_once
from gridmargin.sources.delimited import TextFormat, read_delivery

# Maps standard column names to price file headers.
PRICE_FORMAT = TextFormat(
    separator="\t",
    columns={
        "date_time_utc": "DateTime(UTC)",
        "resolution_code": "ResolutionCode",
        "map_code": "MapCode",
        "price": "Price[Currency/MWh]",
        "update_time_utc": "UpdateTime(UTC)",
        "sequence_no": "Sequence",
    },
    trim_header=True,
)

# Column types after parsing.
PRICE_TYPES = {
    "date_time_utc": "timestamp",
    "resolution_code": "string",
    "map_code": "string",
    "price": "double",
    "update_time_utc": "timestamp",
    "sequence_no": "double",
}


def read_prices(
    spark: SparkSession,
    path: str,
    time_layouts: Sequence[str] = (),
    further_columns: bool = False,
) -> DataFrame:
    """Read raw prices from a file, a folder or a previously loaded table.

    If `time_layouts` is provided, both timestamp columns are parsed on read so downstream steps do
    not need the formats. Set `further_columns` to include columns not in `PRICE_FORMAT` as strings.
    """
    raw_df = read_delivery(spark, path, PRICE_FORMAT, further_columns)
    timestamp_cols = [
        name for name in ("date_time_utc", "update_time_utc") if name in raw_df.columns
    ]
    parse_exprs = {
        name: as_utc(raw_df, name, time_layouts)
        for name in timestamp_cols
        if time_layouts
    }
    return with_columns_evaluated_once(raw_df, parse_exprs)
