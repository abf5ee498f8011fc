"""Provenance columns that identify the source of each row.

Every reader adds `file_name` and `row_id`. A `row_id` is any value that sorts in load order and
serves as a tiebreaker: a number in previously loaded tables, or a struct of file name and row
position for rows read directly from raw files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.operators.frames import make_struct
from gridmargin.storage import files
from gridmargin.storage.scratch import new_scratch_path

PROVENANCE_COLUMNS = ("row_id", "file_name")

_COPY_PREFIX = "gridmargin-visible-"


def stage_hidden_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Copy hidden files to the shared folder and return `paths` with the copies substituted.

    Spark's readers skip files whose names start with a dot or an underscore. `scanned_file_name`
    restores the original file name for rows read from a staged copy.
    """
    staged_paths = {}
    for path in paths:
        if (name := files.name_of(path)).startswith((".", "_")):
            staged_paths[path] = (
                f"{new_scratch_path(spark, 'hidden')}/{_COPY_PREFIX}{name}"
            )
            files.copy(spark, path, staged_paths[path])
    return [staged_paths.get(path, path) for path in paths]


def scanned_file_name() -> Column:
    """Return the source file name, without Spark's percent-encoding or any staging prefix."""
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return F.substring_index(name, _COPY_PREFIX, -1)


def row_position(file_name: Column, position: Column) -> Column:
    """Build the `row_id` struct for a row read directly from a raw file."""
    return make_struct(file_name=file_name, position=position)


def as_row_position(df: DataFrame) -> Column:
    """Normalize a numeric or struct `row_id` to a `row_position`, preserving sort order."""
    if dict(df.dtypes)["row_id"].startswith("struct"):
        return F.col("row_id")
    return row_position(F.lit(""), F.col("row_id").cast("long"))


def with_provenance(parquet_scan: DataFrame) -> DataFrame:
    """Add `row_id` and `file_name` to a Parquet scan if they are missing."""
    new_columns = {}
    if "row_id" not in parquet_scan.columns:
        new_columns["row_id"] = row_position(
            scanned_file_name(), F.col("_metadata.row_index")
        )
    if "file_name" not in parquet_scan.columns:
        new_columns["file_name"] = scanned_file_name()
    return parquet_scan.withColumns(new_columns)
