"""Versioned Parquet tables with atomic commits.

Overwriting partitions in place is not atomic: a failure can leave a mix of old, new and missing
partitions. Instead, each change is written to a new folder and committed by publishing a small
manifest that lists the current folders of every partition.
"""

import json
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmargin.functions.times import utc_week
from gridmargin.operators.skew import split_by_bloom_filter
from gridmargin.operators.spreading import is_large
from gridmargin.schema import TIME_COL
from gridmargin.storage import files
from gridmargin.storage.scratch import temporary_copies

_PERIOD_COL = "period"

# Every append adds a folder to each affected partition. Reaching this limit triggers compaction.
MAX_FOLDERS_PER_PERIOD = 64


def unpartitioned() -> Column:
    """Return a constant `period` expression for a table that is not partitioned by time."""
    return F.lit("all")


class VersionedTable:
    """A partitioned table in which each change rewrites only the affected partitions.

    `period` is the partition expression. It defaults to the UTC week of the MTU and may include
    other keys, such as zone. Each partition is written by `n_writers` tasks, or more if large.

    Writes accept an increasing `batch` ID. Any batch at or below the last committed ID is skipped,
    which makes replays idempotent. An instance reads the snapshot that was current when it was
    opened, plus its own writes. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Column | None = None,
        n_writers: int = 4,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._period = (utc_week(TIME_COL) if period is None else period).cast("string")
        self._n_writers = n_writers
        self._manifest = {
            "version": 0,
            "schema": None,
            "periods": {},
            "batch": -1,
            "newest": None,
        }
        if latest := files.find_last_match(
            spark, f"{files.literal(self.path)}/versions/[0-9]*.json"
        ):
            self._manifest |= json.loads(files.read_text(spark, latest))

    @property
    def periods(self) -> list[str]:
        """The sorted values of all non-empty partitions."""
        return sorted(self._manifest["periods"])

    @property
    def newest_periods(self) -> list[str]:
        """The partitions that the latest batch appended to."""
        folders = self._manifest["periods"]
        return [
            period
            for period in self.periods
            if self._manifest["newest"] in folders[period]
        ]

    @property
    def has_earlier(self) -> bool:
        """Whether the table contains rows from before the latest batch."""
        return bool(
            self._paths(self.periods, lambda folder: folder != self._manifest["newest"])
        )

    def has_batch(self, batch: int | None) -> bool:
        """Return whether this batch ID has already been committed."""
        return batch is not None and batch <= self._manifest["batch"]

    def periods_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of `rows`, bounded by date range, not row count."""
        return sorted(row[0] for row in rows.select(self._period).distinct().collect())

    def read(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self._scan(
            self.periods if periods is None else periods, lambda folder: True
        )

    def read_newest(self) -> DataFrame:
        """Read the rows appended by the latest batch."""
        return self._scan(
            self.periods, lambda folder: folder == self._manifest["newest"]
        )

    def read_earlier(self, periods: Iterable[str]) -> DataFrame:
        """Read the given partitions, excluding rows appended by the latest batch."""
        return self._scan(periods, lambda folder: folder != self._manifest["newest"])

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self._manifest["version"]:
            self._publish(schema=schema.jsonValue())

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows to the table."""
        self._add(self._clustered(rows), batch)

    def append_as_read(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows read directly from files, skipping the shuffle for small inputs.

        With large inputs, a task can span so many table partitions that it would sort all its rows.
        """
        if is_large(rows):
            self.append(rows, batch)
        else:
            self._add(rows.withColumn(_PERIOD_COL, self._period), batch)

    def append_new(
        self, rows: DataFrame, key: list[str], batch: int | None = None
    ) -> None:
        """Append rows whose key is not already in the table. `rows` must be unique by `key`."""
        if self.periods and not self.has_batch(batch):
            periods = self.periods_of(rows) if len(self.periods) > 1 else self.periods
            rows = rows.join(self.read(periods), key, "left_anti")
        self.append(rows, batch)

    def replace(
        self, periods: Iterable[str], rows: DataFrame, batch: int | None = None
    ) -> None:
        """Atomically drop the given partitions and insert `rows`."""
        if not self.has_batch(batch):
            self._commit(self._clustered(rows), periods, batch)

    def upsert(
        self,
        rows: DataFrame,
        keys: DataFrame,
        periods: Iterable[str],
        batch: int | None = None,
    ) -> None:
        """Within the given partitions, replace existing rows that match `keys` with `rows`.

        Keys with no replacement row are deleted.
        """
        if self.has_batch(batch):
            return
        self._compact()
        existing_periods = set(periods) & set(self.periods)
        output_df = self._clustered(rows)
        if existing_periods:
            unchanged = self.read(existing_periods).join(
                keys, keys.columns, "left_anti"
            )
            output_df = output_df.unionByName(
                unchanged.withColumn(_PERIOD_COL, self._period)
            )
        self._commit(output_df, existing_periods, batch)

    def merge(
        self,
        rows: DataFrame,
        key: list[str],
        dedupe: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Merge `rows` into the table, using `dedupe` to select one row per key.

        Existing rows ruled out by the Bloom filter are only shuffled by partition, never by key.
        """
        if self.has_batch(batch):
            return
        if not self.periods:
            self.append(dedupe(rows), batch)
            return
        periods = self.periods_of(rows)
        with temporary_copies(self.spark):
            candidates, unchanged = split_by_bloom_filter(self.read(periods), rows, key)
            self.replace(
                periods,
                dedupe(candidates.unionByName(rows)).unionByName(unchanged),
                batch,
            )

    def superseded_folders(self) -> list[str]:
        """List folders this version does not reference. They can be deleted while no job runs."""
        active_paths = set(self._paths(self.periods, lambda folder: True))
        all_paths = (
            f"{self.path}/data/{folder}/{_PERIOD_COL}={period}"
            for folder in files.list_child_names(self.spark, f"{self.path}/data")
            for period in self._periods_in(folder)
        )
        return [path for path in all_paths if path not in active_paths]

    def _periods_in(self, folder: str) -> list[str]:
        names = files.list_child_names(self.spark, f"{self.path}/data/{folder}")
        return [
            name.partition("=")[2]
            for name in names
            if name.startswith(f"{_PERIOD_COL}=")
        ]

    def _paths(
        self, periods: Iterable[str], folder_filter: Callable[[str], bool]
    ) -> list[str]:
        return [
            f"{self.path}/data/{folder}/{_PERIOD_COL}={period}"
            for period in sorted(set(periods))
            for folder in self._manifest["periods"].get(period, [])
            if folder_filter(folder)
        ]

    def _scan(
        self, periods: Iterable[str], folder_filter: Callable[[str], bool]
    ) -> DataFrame:
        if not self._manifest["version"]:
            raise FileNotFoundError(f"no table has been stored in {self.path}")
        schema = StructType.fromJson(self._manifest["schema"])
        if paths := self._paths(periods, folder_filter):
            return files.read_parquet(self.spark, paths, schema)
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(0).select(null_columns).filter(F.lit(False))

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition and salt to limit file count. Spark splits large partitions."""
        salt = F.pmod(F.hash(*rows.columns), F.lit(self._n_writers))
        salted = rows.withColumns({_PERIOD_COL: self._period, "_writer": salt})
        return salted.hint("rebalance", _PERIOD_COL, "_writer").drop("_writer")

    def _add(self, df: DataFrame, batch: int | None) -> None:
        if not self.has_batch(batch):
            self._compact()
            self._commit(df, [], batch)

    def _compact(self) -> None:
        """Compact fragmented partitions. Runs before a write to keep the latest batch separate."""
        folders = self._manifest["periods"]
        fragmented = [
            period
            for period in folders
            if len(folders[period]) >= MAX_FOLDERS_PER_PERIOD
        ]
        if fragmented:
            self.replace(fragmented, self.read(fragmented))

    def _commit(
        self, df: DataFrame, replaced_periods: Iterable[str], batch: int | None
    ) -> None:
        folder = uuid4().hex
        df.write.partitionBy(_PERIOD_COL).parquet(f"{self.path}/data/{folder}")
        retained_periods = set(self.periods) - set(replaced_periods)
        periods = {
            period: self._manifest["periods"][period] for period in retained_periods
        }
        for period in self._periods_in(folder):
            periods[period] = [*periods.get(period, []), folder]
        self._publish(
            schema=self._manifest["schema"] or df.drop(_PERIOD_COL).schema.jsonValue(),
            periods=periods,
            **({} if batch is None else {"batch": batch, "newest": folder}),
        )

    def _publish(self, **changes: object) -> None:
        manifest = self._manifest | changes | {"version": self._manifest["version"] + 1}
        path = f"{self.path}/versions/{manifest['version']:012d}.json"
        files.write_text(self.spark, path, json.dumps(manifest))
        self._manifest = manifest
