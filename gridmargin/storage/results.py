"""The output folder of a job."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from gridmargin.storage import files
from gridmargin.storage.scratch import new_scratch_path

_SUCCESS_MARKER = "_SUCCESS"


class ResultFolder:
    """A folder of named Parquet tables that are immutable once committed.

    A table is written to a staging path, renamed, and only then committed with a `_SUCCESS` marker,
    because folder renames are not atomic on object stores. If `path` is omitted, results are
    written to a new folder under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else new_scratch_path(spark, "results")
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.path_of(name)}/{_SUCCESS_MARKER}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(files.literal(self.path_of(name)))

    def write(self, name: str, rows: DataFrame, **parquet_options: str) -> DataFrame:
        """Write `rows` as a new table and return a DataFrame that reads from it."""
        path = self.path_of(name)
        if files.exists(self.spark, path):
            self._set_aside_unfinished(path)
        staging_path = files.new_staging_path(path)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.options(**parquet_options).parquet(staging_path)
        files.publish(self.spark, staging_path, path)
        fs, marker = files.resolve_hadoop_path(self.spark, f"{path}/{_SUCCESS_MARKER}")
        fs.createNewFile(marker)
        return files.read_parquet(self.spark, [path], rows.schema)

    def finish(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table, calling `build` and writing it only if it is not already committed."""
        return self.read(name) if self.has(name) else self.write(name, build())

    def claim(
        self, settings: Mapping[str, object], error_message: str | None = None
    ) -> None:
        """Save or validate the run's settings so that a restart cannot mix incompatible results."""
        path = self.path_of("settings.json")
        settings_json = json.dumps(settings, indent=2, sort_keys=True, default=str)
        if not files.exists(self.spark, path):
            files.write_text(self.spark, path, settings_json)
        elif files.read_text(self.spark, path) != settings_json:
            default_message = (
                f"{self.path} belongs to a run with other settings or input files"
            )
            raise ValueError(error_message or default_message)

    def _set_aside_unfinished(self, path: str) -> None:
        """Quarantine the output of an interrupted rename. Fail unless it holds only part files."""
        names = files.list_child_names(self.spark, path)
        if not all(name.startswith("part-") for name in names):
            raise FileExistsError(
                f"{path} exists already; choose another output folder"
            )
        files.publish(self.spark, path, files.new_staging_path(path, "unfinished"))
