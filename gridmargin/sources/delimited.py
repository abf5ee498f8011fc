"""Readers for folders of delimited text files with per-file headers.

Spark's CSV reader maps fields by position across all files, and silently swaps values when a file
has a different column order. This module maps each line's fields using its own file's header.
Lines are never grouped by file, so the splits of a large file are still read in parallel.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmargin.functions.text import empty_to_null, trimmed
from gridmargin.operators.frames import with_columns_evaluated_once
from gridmargin.operators.skew import lookup_join
from gridmargin.schema import TIME_COL, require_columns
from gridmargin.sources.footers import read_footers
from gridmargin.sources.parquet_folder import scan_by_schema, union_scans
from gridmargin.sources.provenance import (
    PROVENANCE_COLUMNS,
    row_position,
    stage_hidden_files,
    scanned_file_name,
)
from gridmargin.storage import files
from gridmargin.storage.scratch import materialize

SUFFIX = ".csv"

_LINE_COLUMNS = ("file_path", "line_no", "line_text")

# Matches the contents of a quoted field, where embedded quotes are escaped by doubling.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


@dataclass(frozen=True)
class TextFormat:
    """A delimited text format. `columns` maps output column names to source header names."""

    separator: str
    columns: Mapping[str, str]
    trim_header: bool = False

    def split(self, line: Column) -> Column:
        """Split a line into fields, preserving quotes. Most lines have none and take a fast path."""
        escaped_separator = f"\\u{ord(self.separator):04x}"
        field_pattern = f'{escaped_separator}((?:"{_QUOTED_TEXT_PATTERN}"?)?[^{escaped_separator}]*+)'
        prefixed_line = F.concat(F.lit(self.separator), line)
        return F.when(
            line.contains('"'),
            F.regexp_extract_all(prefixed_line, F.lit(field_pattern)),
        ).otherwise(F.split(line, f"\\{self.separator}"))

    def header_names(self, line: Column) -> Column:
        names = F.transform(self.split(line), _unquote)
        return F.transform(names, trimmed) if self.trim_header else names


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


@dataclass(frozen=True)
class TextFiles:
    """A folder's data files as a `lines` DataFrame of `file_path`, `line_no` and `line_text`.

    `line_no` is 1 for the header and increases within each file. For files read directly, it has
    gaps at split boundaries until `renumbered` is applied. `header_lines` holds a separate copy of
    the headers so they can be validated without scanning the data.
    """

    lines: DataFrame
    header_lines: DataFrame
    text_format: TextFormat

    @classmethod
    def from_lines(cls, lines_df: DataFrame, text_format: TextFormat) -> Self:
        """Build from a table of raw lines, keeping only top-level `*.csv` files like `from_path`."""
        path = F.col("file_path")
        lines_df = lines_df.filter(~path.contains("/") & path.endswith(SUFFIX)).select(
            *_LINE_COLUMNS
        )
        return cls(lines_df, lines_df.filter(F.col("line_no") == 1), text_format)

    @classmethod
    def from_path(cls, spark: SparkSession, path: str, text_format: TextFormat) -> Self:
        """Read a file or a folder's top-level `*.csv` files. Raise FileNotFoundError if none exist."""
        paths = files.list_data_files(spark, path, SUFFIX)
        if not paths:
            raise FileNotFoundError(f"no {SUFFIX} files in {path}")
        first_lines = pa.array(
            files.read_in_parallel(spark, files.read_first_line, paths), pa.string()
        )
        header_table = pa.table(
            {"file_path": map(files.name_of, paths), "line_text": first_lines}
        )
        header_lines_df = spark.createDataFrame(header_table).dropna()
        return cls(_scan_lines(spark, paths), header_lines_df, text_format)

    def require_files(self) -> Self:
        """Return self, or raise FileNotFoundError if no file has a header line."""
        if self.header_lines.isEmpty():
            raise FileNotFoundError(f"the delivery holds no {SUFFIX} file")
        return self

    def headers(self) -> DataFrame:
        """Return each file's `file_path` and parsed header `names`."""
        names = self.text_format.header_names(F.col("line_text"))
        return self.header_lines.select("file_path", names.alias("names"))

    @cached_property
    def header_names(self) -> set[str]:
        """The distinct non-empty column names across all headers."""
        name_rows = self.headers().select(F.explode("names")).distinct().collect()
        return {name for (name,) in name_rows if name}

    def absent_columns(self) -> list[str]:
        """Return the format's columns that are missing from every file."""
        columns = self.text_format.columns
        return [
            column
            for column, header in columns.items()
            if header not in self.header_names
        ]

    def with_further_columns(self) -> Self:
        """Return a copy that also reads columns not listed in the format, using their header names.

        Name collisions are resolved with suffixes `_2`, `_3` and so on. They are detected
        case-insensitively because Spark column names are case-insensitive.
        """
        columns = dict(self.text_format.columns)
        for header in sorted(self.header_names - set(columns.values())):
            used_names = {
                name.lower() for name in (*PROVENANCE_COLUMNS, TIME_COL, *columns)
            }
            candidates = (
                header if suffix == 1 else f"{header}_{suffix}" for suffix in count(1)
            )
            columns[
                next(name for name in candidates if name.lower() not in used_names)
            ] = header
        return replace(self, text_format=replace(self.text_format, columns=columns))

    def renumbered(self) -> Self:
        """Return the files with consecutive line numbers. Files read directly are materialized."""
        if "split" not in self.lines.columns:
            return self
        # Materialize first, because rescanning the same files could produce different splits.
        lines_df = materialize(self.lines)
        cumulative_count = F.sum("n_lines").over(
            Window.partitionBy("file_path").orderBy("split")
        )
        offsets_df = (
            lines_df.groupBy("file_path", "split")
            .agg(F.count("*").alias("n_lines"), F.max("line_no").alias("last"))
            .select(
                "file_path", "split", (F.col("last") - cumulative_count).alias("jump")
            )
        )
        lines_df = lookup_join(
            lines_df, offsets_df, ["file_path", "split"], spread_by="line_no"
        )
        lines_df = lines_df.withColumn("line_no", F.col("line_no") - F.col("jump"))
        return replace(self, lines=lines_df.select(*_LINE_COLUMNS))

    def rows(self) -> DataFrame:
        """Parse each non-empty data line into `row_id`, `file_name` and string columns.

        A value is null if the file lacks the column, the field is empty or the line has too few
        fields. For duplicate header names, the first occurrence is used.
        """
        columns = self.text_format.columns
        field_indices = F.array(
            *(F.array_position("names", header) - 1 for header in columns.values())
        )
        positions_df = self.headers().select(
            "file_path", field_indices.cast("array<int>").alias("positions")
        )
        data_lines_df = self.lines.filter(
            (F.col("line_no") != 1) & (F.col("line_text") != "")
        )
        joined_df = lookup_join(
            data_lines_df, positions_df, ["file_path"], "left", spread_by="line_no"
        )
        fields_df = with_columns_evaluated_once(
            joined_df, {"fields": self.text_format.split(F.col("line_text"))}
        )
        values = (
            F.get("fields", F.col("positions")[index]) for index in range(len(columns))
        )
        return fields_df.select(
            row_position(F.col("file_path"), F.col("line_no")).alias("row_id"),
            F.col("file_path").alias("file_name"),
            *[
                empty_to_null(_unquote(value)).alias(name)
                for name, value in zip(columns, values)
            ],
        )


def _scan_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the files in a single scan, numbering each split's lines from its byte offset plus 1."""
    lines_df = spark.read.text(
        [files.literal(path) for path in stage_hidden_files(spark, paths)]
    ).select(
        scanned_file_name().alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line_text"),
    )

    # No built-in function numbers rows within a split without a shuffle. This function is nested
    # so that it is pickled by value and executors do not need this package installed.
    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_line_by_split = {}
        for batch in batches:
            file_names, splits = batch["file_path"], batch["split"]
            is_boundary = pc.or_(
                *(pc.not_equal(key[1:], key[:-1]) for key in (file_names, splits))
            )
            line_numbers = []
            for row_indices in np.split(
                np.arange(len(batch)), np.flatnonzero(is_boundary) + 1
            ):
                file_name = file_names[row_indices[0]].as_py()
                split = splits[row_indices[0]].as_py()
                line_numbers.append(
                    last_line_by_split.get((file_name, split), split)
                    + 1
                    + np.arange(len(row_indices))
                )
                last_line_by_split[file_name, split] = line_numbers[-1][-1]
            yield batch.append_column("line_no", pa.array(np.concatenate(line_numbers)))

    return lines_df.mapInArrow(
        add_line_numbers, "file_path string, split long, line_text string, line_no long"
    )


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of raw file lines."""
    lines_df = union_scans(scan_by_schema(spark, read_footers(spark, path)))
    require_columns(lines_df, _LINE_COLUMNS, "file lines")
    return lines_df


def read_delivery(
    spark: SparkSession,
    path: str,
    text_format: TextFormat,
    include_extra_columns: bool = False,
) -> DataFrame:
    """Read the text files at `path`, or the Parquet table that they were loaded into.

    Columns missing from every file are omitted so that required-column validation reports them.
    """
    if not files.list_data_files(spark, path, SUFFIX) and files.list_data_files(
        spark, path, ".parquet"
    ):
        return union_scans(scan_by_schema(spark, read_footers(spark, path)))
    text_files = TextFiles.from_path(spark, path, text_format)
    parsed_df = (
        text_files.with_further_columns() if include_extra_columns else text_files
    ).rows()
    return parsed_df.drop(*text_files.absent_columns())
