"""Readers for Parquet folders with schema drift between files."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType, TimestampNTZType, TimestampType

from gridmargin.functions.numbers import integer_divide
from gridmargin.operators.frames import quoted_col, union_all
from gridmargin.sources.footers import Footer
from gridmargin.sources.provenance import stage_hidden_files, with_provenance
from gridmargin.storage import files


def scan_by_schema(spark: SparkSession, footers: list[Footer]) -> list[DataFrame]:
    """Return one scan per distinct file schema, since Spark cannot merge conflicting types.

    Nanosecond and timezone-naive timestamps are read as UTC timestamps.
    """
    footers_by_schema = defaultdict(list)
    for footer in footers:
        footers_by_schema[footer.layout].append(footer)
    return [
        _scan(spark, schema_footers) for schema_footers in footers_by_schema.values()
    ]


def union_scans(scans: list[DataFrame]) -> DataFrame:
    """Union scans by name, widening numeric types and casting other conflicting types to string."""
    types_by_column = defaultdict(set)
    for scan in scans:
        for field in scan.schema:
            types_by_column[field.name].add(field.dataType)
    conflicting_cols = {
        name
        for name, dtypes in types_by_column.items()
        if len(dtypes) > 1
        and not all(isinstance(dtype, NumericType) for dtype in dtypes)
    }
    return union_all(
        scan.withColumns(
            {
                name: quoted_col(name).cast("string")
                for name in conflicting_cols & set(scan.columns)
            }
        )
        for scan in scans
    )


def _scan(spark: SparkSession, footers: list[Footer]) -> DataFrame:
    paths = stage_hidden_files(spark, [footer.path for footer in footers])
    nanosecond_cols = footers[0].nanosecond_columns
    if footers[0].has_nanoseconds:
        # Spark has no reader option for this. It only affects files that would fail without it.
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    schema = StructType()
    for field in spark.read.parquet(files.literal(paths[0])).schema:
        is_timestamp_ntz = isinstance(field.dataType, TimestampNTZType)
        schema.add(field.name, TimestampType() if is_timestamp_ntz else field.dataType)
    scan = with_provenance(files.read_parquet(spark, paths, schema))
    return scan.withColumns(
        {name: _from_nanoseconds(quoted_col(name)) for name in nanosecond_cols}
    )


def _from_nanoseconds(epoch_nanos: Column) -> Column:
    return F.timestamp_micros(
        integer_divide(epoch_nanos - F.pmod(epoch_nanos, 1000), 1000)
    )
