"""Helpers for building small DataFrames from inline test data."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MARGINS_SCHEMA = (
    "bidding_zone string, date_time_utc timestamp, cnec_name string, ratio double"
)
SCORES_SCHEMA = "bidding_zone string, date_time_utc timestamp, score double"


def hour(number: float) -> datetime:
    """Return the naive UTC timestamp `number` hours after the start of 2025."""
    return datetime(2025, 1, 1) + timedelta(hours=number)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame, interpreting naive timestamps as UTC."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
