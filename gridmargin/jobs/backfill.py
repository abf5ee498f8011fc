"""Backfill historical worst-constraint scores by month."""

from calendar import monthrange
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.functions.times import (
    DAY,
    timestamp_literal,
    add_microseconds,
    utc_month,
)
from gridmargin.functions.verdicts import meets_threshold
from gridmargin.operators.margins import compute_valid_margins
from gridmargin.schema import TIME_COL, ZONE_COL, ZONE_MTU_KEY
from gridmargin.storage.scratch import materialize, temporary_copies
from gridmargin.storage.versioned import VersionedTable


class ScoreHistory:
    """Per-MTU scores for all zones, stored in `folder` and partitioned by UTC month."""

    def __init__(self, spark: SparkSession, folder: str):
        self.scores = VersionedTable(spark, f"{folder}/scores", utc_month(TIME_COL))

    def backfill(
        self,
        constraints: DataFrame,
        first_month: date | None = None,
        last_month: date | None = None,
        redo: bool = False,
    ) -> list[str]:
        """Backfill scores for a range of months (all by default) and return the months computed.

        All pending months are scored in one pass over `constraints`, then each is written
        atomically. Months already stored are complete and are skipped, unless `redo` is set to
        overwrite them.
        """
        start_date = (first_month or date.min).replace(day=1)
        end_date = last_month or date.max
        stored_months = [
            m
            for m in self.scores.periods
            if start_date <= date.fromisoformat(m) <= end_date
        ]
        # Filter directly on the time column so predicate pushdown can skip other months' files.
        if first_month:
            constraints = constraints.filter(F.col(TIME_COL) >= _bounds(first_month)[0])
        if last_month:
            constraints = constraints.filter(F.col(TIME_COL) < _bounds(last_month)[1])
        for start, end in (
            [] if redo else map(_bounds, map(date.fromisoformat, stored_months))
        ):
            constraints = constraints.filter(
                (F.col(TIME_COL) < start) | (F.col(TIME_COL) >= end)
            )

        with temporary_copies(constraints.sparkSession):
            scores = materialize(
                compute_valid_margins(constraints)
                .groupBy(ZONE_MTU_KEY)
                .agg(F.min("ratio").alias("score"), F.count("*").alias("n_source_rows"))
                .withColumn("month", utc_month(TIME_COL))
                .hint("rebalance", "month")
            )
            self.scores.create(scores.drop("month").schema)
            pending_months = sorted(
                {*self.scores.periods_of(scores), *(stored_months if redo else [])}
            )
            for month in pending_months:
                self.scores.replace(
                    [month], scores.filter(F.col("month") == month).drop("month")
                )
        return pending_months

    def summary(self) -> DataFrame:
        """Summarize the stored scores by month and zone."""
        return (
            self.scores.read()
            .groupBy(utc_month(TIME_COL).alias("month_start"), ZONE_COL)
            .agg(
                F.count("*").alias("n_mtus"),
                F.count_if(meets_threshold("score")).alias("n_compliant_mtus"),
                F.min("score").alias("min_score"),
                F.min(TIME_COL).alias("first_mtu"),
                F.max(TIME_COL).alias("last_mtu"),
                F.sum("n_source_rows").alias("n_source_rows"),
            )
        )


def _bounds(month: date) -> tuple[Column, Column]:
    """Return the start (inclusive) and end (exclusive) timestamps of a month."""
    start = timestamp_literal(datetime(month.year, month.month, 1))
    return start, add_microseconds(start, monthrange(month.year, month.month)[1] * DAY)
