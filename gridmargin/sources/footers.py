"""Read Parquet footer metadata without scanning any rows."""

import re
import sys
from typing import NamedTuple

from pyspark.sql import SparkSession

from gridmargin.storage import files


class Footer(NamedTuple):
    """Parquet file metadata. `layout` is the schema string, with column names and storage types."""

    path: str
    layout: str
    n_rows: int
    n_columns: int

    @property
    def has_nanoseconds(self) -> bool:
        return "(TIMESTAMP(NANOS" in self.layout

    @property
    def nanosecond_columns(self) -> list[str]:
        """The top-level nanosecond timestamp columns. Nested fields are read as raw longs."""
        return re.findall(
            r"^  \w+ int64 (.+) \(TIMESTAMP\(NANOS", self.layout, re.MULTILINE
        )


def read_footers(spark: SparkSession, path: str) -> list[Footer]:
    """Read the footers of a Parquet file or a folder's top-level `*.parquet` files."""
    paths = files.list_data_files(spark, path, ".parquet")
    if not paths:
        raise FileNotFoundError(f"no Parquet files in {path}")
    return read_file_footers(spark, paths)


def read_file_footers(spark: SparkSession, paths: list[str]) -> list[Footer]:
    return files.read_in_parallel(spark, _read_footer, paths)


def _read_footer(spark: SparkSession, path: str) -> Footer:
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    reader = reader_class.open(fs.getConf(), hadoop_path)
    try:
        schema = reader.getFileMetaData().getSchema()
        schema_string = sys.intern(schema.toString())
        return Footer(
            path, schema_string, reader.getRecordCount(), schema.getFieldCount()
        )
    finally:
        reader.close()
