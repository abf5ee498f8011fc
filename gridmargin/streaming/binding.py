"""Streaming jobs that track binding constraints."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.times import HOUR, add_microseconds, utc_week
from gridmargin.functions.verdicts import is_binding, below_threshold
from gridmargin.operators.margins import MARGIN_INPUTS, compute_valid_margins
from gridmargin.operators.series import merge_intervals
from gridmargin.schema import CONSTRAINT_KEY, CONSTRAINT_MTU_KEY, TIME_COL
from gridmargin.storage.scratch import materialize
from gridmargin.storage.versioned import VersionedTable
from gridmargin.streaming.base import StreamingJob

# Maximum gap between consecutive binding MTUs in the same episode.
MAX_EPISODE_GAP = 2 * HOUR


class BreachAlerts(StreamingJob):
    """Log one alert per constraint and MTU that is binding with a margin ratio below the target."""

    NEEDS = {"constraints": (*MARGIN_INPUTS, "shadow_price")}

    def process(self, batch: int, constraints: DataFrame) -> None:
        first_breaches = (
            compute_valid_margins(constraints)
            .filter(is_binding() & below_threshold("ratio"))
            .groupBy(CONSTRAINT_MTU_KEY)
            .agg(
                F.min("row_id").alias("row_id"),
                F.min_by("ratio", "row_id").alias("ratio"),
                F.min_by("shadow_price", "row_id").alias("shadow_price"),
            )
        )
        self.table("result").append_new(first_breaches, CONSTRAINT_MTU_KEY, batch)


class BindingEpisodes(StreamingJob):
    """Sessionize each constraint's binding MTUs into episodes.

    New MTUs are merged into the stored episodes, so late data can extend an episode or merge two.
    A history table of processed MTUs prevents duplicates from being counted twice.
    """

    NEEDS = {"constraints": (*MARGIN_INPUTS, "shadow_price")}

    def process(self, batch: int, constraints: DataFrame) -> None:
        episodes = self.table("result", utc_week("last_mtu"))
        history = self.table("binding_mtus")
        binding = (
            compute_valid_margins(constraints)
            .filter(is_binding())
            .groupBy(CONSTRAINT_MTU_KEY)
        )
        history.append(
            binding.agg(
                F.max("shadow_price").alias("max_shadow_price"),
                F.min("ratio").alias("min_ratio"),
            ),
            batch,
        )
        new_mtus = history.read_newest()
        periods = history.newest_periods
        intervals = _to_intervals(new_mtus, seen=history.read_earlier(periods))
        nearby, affected_periods = intervals, []
        if episodes.periods:
            nearby = materialize(_read_nearby_episodes(episodes, new_mtus, periods))
            intervals = intervals.unionByName(nearby)
            affected_periods = episodes.periods_of(nearby)
        aggregations = [
            F.sum("n_mtus").alias("n_mtus"),
            F.max("max_shadow_price").alias("max_shadow_price"),
            F.min("min_ratio").alias("min_ratio"),
        ]
        merged = merge_intervals(
            intervals, CONSTRAINT_KEY, MAX_EPISODE_GAP, aggregations
        )
        episodes.upsert(
            merged, nearby.select(*CONSTRAINT_KEY, "first_mtu"), affected_periods, batch
        )


def _read_nearby_episodes(
    episodes: VersionedTable, new_mtus: DataFrame, periods: list[str]
) -> DataFrame:
    """Read stored episodes within `MAX_EPISODE_GAP` of their constraint's range of new MTUs.

    Episodes are partitioned by end time, and a match ends at most that gap before the range, so
    older partitions can be pruned.
    """
    first_weeks = {}
    for week, bucket in (period.split("_") for period in periods):
        first_weeks.setdefault(bucket, _previous_week(week))
    candidate_periods = [
        f"{week}_{bucket}"
        for week, bucket in (period.split("_") for period in episodes.periods)
        if bucket in first_weeks and week >= first_weeks[bucket]
    ]
    time_ranges = new_mtus.groupBy(CONSTRAINT_KEY).agg(
        add_microseconds(F.min(TIME_COL), -MAX_EPISODE_GAP).alias("start"),
        add_microseconds(F.max(TIME_COL), MAX_EPISODE_GAP).alias("end"),
    )
    return (
        episodes.read(candidate_periods)
        .join(time_ranges, CONSTRAINT_KEY)
        .filter(
            (F.col("last_mtu") >= F.col("start")) & (F.col("first_mtu") <= F.col("end"))
        )
        .drop("start", "end")
    )


def _to_intervals(new_mtus: DataFrame, seen: DataFrame) -> DataFrame:
    """Convert each MTU to its own interval, with `n_mtus` set to 0 if in `seen` and 1 otherwise."""
    seen_keys = seen.select(*CONSTRAINT_MTU_KEY, F.lit(0).alias("n_mtus")).distinct()
    return (
        new_mtus.join(seen_keys, CONSTRAINT_MTU_KEY, "left")
        .fillna({"n_mtus": 1})
        .withColumns({"first_mtu": F.col(TIME_COL), "last_mtu": F.col(TIME_COL)})
        .drop(TIME_COL)
    )


def _previous_week(week: str) -> str:
    return (
        max(date.fromisoformat(week), date.min + timedelta(7)) - timedelta(7)
    ).isoformat()
