"""Streaming Parquet file sources with declared schemas.

Spark's Parquet streaming source reads missing or differently named columns as null, so the affected
rows would be silently filtered out. The stream is therefore used only to discover new files. The
files in each micro-batch are standardized like any other input and validated individually.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.functions.times import as_utc
from gridmargin.operators.frames import union_all
from gridmargin.operators.link import get_time_column
from gridmargin.operators.prices import parse_prices
from gridmargin.schema import TIME_COL, require_inputs
from gridmargin.sources.constraints import CONSTRAINT_TYPES, standardized
from gridmargin.sources.footers import read_file_footers
from gridmargin.sources.links import LINK_TYPES, with_link_numbers
from gridmargin.sources.parquet_folder import scan_by_schema
from gridmargin.sources.prices import PRICE_TYPES
from gridmargin.storage import files

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class Feed:
    """A streaming source of existing and new files at `path`, cast to the schema in `types`."""

    spark: SparkSession
    path: str
    label: str
    types: Mapping[str, str]
    standardize: Callable[[DataFrame], DataFrame]
    files_per_batch: int

    def arrivals(self) -> DataFrame:
        """Stream each file's `path` and this feed's `label`, without reading file contents."""
        source_path = files.literal(self.path)
        if files.is_file(self.spark, self.path):
            # The file source requires a folder or glob pattern, so pass a single file as a glob.
            folder, slash, name = source_path.rpartition("/")
            source_path = f"{folder}{slash}{{{name}}}"
        return (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length long, content binary"
            )
            .option("pathGlobFilter", "*.parquet")
            .option("maxFilesPerTrigger", self.files_per_batch)
            # By default, Spark ignores files more than a week older than the newest one.
            .option("maxFileAge", "36500d")
            .load(source_path)
            .select("path", F.lit(self.label).alias("label"))
        )

    def refuse_hidden_files(self) -> None:
        """Raise if the folder contains hidden Parquet files, which Spark would silently skip."""
        if hidden := files.find_last_match(
            self.spark, f"{files.literal(self.path)}/[._]*.parquet"
        ):
            raise ValueError(
                f"{hidden} cannot be streamed; give it a name without the '_' or '.'"
            )

    def read(self, paths: list[str], required_columns: Iterable[str]) -> DataFrame:
        """Read the given files, raising an error that lists any missing a required column.

        `row_id` retains its source type: either a number or a position struct.
        """
        footers_by_layout = defaultdict(list)
        for footer in read_file_footers(self.spark, paths):
            footers_by_layout[footer.layout].append(footer)
        scans = {}
        for footers in footers_by_layout.values():
            [scan] = scan_by_schema(self.spark, footers)
            scans[", ".join(footer.path for footer in footers)] = self.standardize(scan)
        require_inputs(
            {names: (scan, required_columns) for names, scan in scans.items()}
        )
        if (
            len(
                {
                    dict(scan.dtypes)["row_id"].startswith("struct")
                    for scan in scans.values()
                }
            )
            > 1
        ):
            raise ValueError(
                f"only some of these files number their rows: {'; '.join(scans)}"
            )

        empty_df = (
            self.spark.range(0)
            .filter("false")
            .selectExpr("id AS row_id", "'' AS file_name")
        )
        return union_all(map(self._declared_columns, scans.values() or [empty_df]))

    def _declared_columns(self, scan: DataFrame) -> DataFrame:
        columns = [
            (F.col(name) if name in scan.columns else F.lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in self.types.items()
        ]
        return scan.select("row_id", "file_name", *columns)


def constraint_feed(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> Feed:
    """Create a feed of raw or previously loaded constraint files."""
    return Feed(
        spark, str(path), "constraints", CONSTRAINT_TYPES, standardized, files_per_batch
    )


def price_feed(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> Feed:
    """Create a feed of loaded price rows, whose values may still be strings."""
    return Feed(spark, str(path), "prices", PRICE_TYPES, parse_prices, files_per_batch)


def link_feed(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> Feed:
    """Create a feed of loaded interconnector export rows."""
    types = LINK_TYPES | {TIME_COL: "timestamp"}
    return Feed(
        spark, str(path), "link_exports", types, _parse_exports, files_per_batch
    )


def _parse_exports(scan: DataFrame) -> DataFrame:
    return with_link_numbers(scan).withColumn(
        TIME_COL, as_utc(scan, get_time_column(scan))
    )
