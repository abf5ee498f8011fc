"""Base class and helpers for running streaming jobs and incrementally updating their results."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmargin.functions.times import utc_week
from gridmargin.operators.frames import union_all
from gridmargin.operators.skew import lookup_join
from gridmargin.schema import TIME_COL, ZONE_COL
from gridmargin.storage.results import ResultFolder
from gridmargin.storage.scratch import new_scratch_path, temporary_copies
from gridmargin.storage.versioned import VersionedTable
from gridmargin.streaming.feeds import Feed

N_BUCKETS = 8


class StreamingJob(ABC):
    """Base class for jobs that store their checkpoint, state and result under one `folder`.

    Restart with the same folder to resume. The default is a new one under `spark.checkpoint.dir`.
    Each week of state is hashed into `n_buckets` by zone; with many zones, more buckets make small
    batches cheaper. The bucket count cannot be changed for an existing folder.
    """

    # Maps each input feed's label to the columns required in every file of that feed.
    NEEDS: ClassVar[Mapping[str, Sequence[str]]]

    def __init__(
        self, spark: SparkSession, folder: str | None = None, n_buckets: int = N_BUCKETS
    ):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "stream")
        self.n_buckets = n_buckets

    @abstractmethod
    def process(self, batch: int, **rows: DataFrame) -> None:
        """Update the tables with the new rows from each feed. Must be idempotent."""

    def table(
        self, name: str, week: Column | None = None, key: str = ZONE_COL
    ) -> VersionedTable:
        """Open a job table's current version, partitioned by `week` and a hash bucket of `key`."""
        bucket = F.pmod(F.xxhash64(key), F.lit(self.n_buckets))
        partition_expr = F.concat_ws(
            "_", utc_week(TIME_COL) if week is None else week, bucket
        )
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", partition_expr, n_writers=1
        )

    def result(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""
        return self.table("result").read()

    def start(self, *feeds: Feed, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like "5 minutes", or `availableNow` if unset."""
        if sorted(feed.label for feed in feeds) != sorted(self.NEEDS):
            raise ValueError(
                f"this job takes one feed each of: {', '.join(self.NEEDS)}"
            )
        for feed in feeds:
            feed.refuse_hidden_files()
        ResultFolder(self.spark, self.folder).claim({"n_buckets": self.n_buckets})
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            union_all(
                feed.arrivals() for feed in sorted(feeds, key=lambda feed: feed.label)
            )
            .writeStream.foreachBatch(partial(self._take, feeds))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *feeds: Feed) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(*feeds).awaitTermination()
        return self.result()

    def _take(self, feeds: Sequence[Feed], files_df: DataFrame, batch: int) -> None:
        """Process a micro-batch, validating all its files before modifying any table."""
        new_files, rows = files_df.collect(), {}
        for feed in feeds:
            feed.refuse_hidden_files()
            paths = sorted(file.path for file in new_files if file.label == feed.label)
            rows[feed.label] = feed.read(paths, self.NEEDS[feed.label])
            if paths:
                # `row_id` is the tiebreaker, so its type must match that of earlier files.
                dtypes = {"row_id": dict(rows[feed.label].dtypes)["row_id"]}
                message = f"the row_id of {paths[0]} has another type than that of earlier files"
                ResultFolder(self.spark, f"{self.folder}/feeds/{feed.label}").claim(
                    dtypes, message
                )
        with temporary_copies(self.spark):
            self.process(batch, **rows)


def recompute_affected_keys(
    result: VersionedTable,
    batch: int,
    history: VersionedTable,
    key: list[str],
    compute: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute and upsert `result` for the keys in the latest batch of `history`.

    Both tables must use the same partitioning. `compute` receives those keys' old and new rows.
    """
    if not result.has_batch(batch):
        batch_keys = history.read_newest().select(key).distinct()
        periods = history.newest_periods
        result.upsert(
            compute(read_key_history(history, batch_keys, periods)),
            batch_keys,
            periods,
            batch,
        )


def read_key_history(
    history: VersionedTable, keys: DataFrame, periods: list[str] | None = None
) -> DataFrame:
    """Read the entire latest batch of `history`, plus earlier rows that match `keys`."""
    if not history.has_earlier:
        return history.read_newest()
    earlier = history.read_earlier(
        history.periods_of(keys) if periods is None else periods
    )
    matched = lookup_join(
        earlier, keys, keys.columns, "left_semi", spread_by=F.struct("*")
    )
    return history.read_newest().unionByName(matched)
