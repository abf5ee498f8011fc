"""Streaming jobs that compute MTU scores and daily compliance rates from constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.times import DAY, period_index, utc_day
from gridmargin.functions.verdicts import (
    below_threshold,
    rate_aggregates,
    compliant_constraint_share,
)
from gridmargin.operators.margins import MARGIN_INPUTS, compute_valid_margins
from gridmargin.operators.names import aggregate_with_name_count
from gridmargin.operators.picks import top_n_per_group
from gridmargin.schema import NAME_COL, TIME_COL, ZONE_COL, ZONE_MTU_KEY
from gridmargin.streaming.base import StreamingJob, recompute_affected_keys

# Rows are accepted until this many whole days after the end of their MTU's UTC day.
CUT_OFF_DAYS = 2


class MtuScores(StreamingJob):
    """Compute worst-constraint and compliant-share scores per zone and MTU, including late rows."""

    NEEDS = {"constraints": MARGIN_INPUTS}

    def process(self, batch: int, constraints: DataFrame) -> None:
        state_table = self.table("margins")
        margins = compute_valid_margins(constraints).select(
            *ZONE_MTU_KEY, NAME_COL, "ratio", "row_id"
        )
        state_table.append_as_read(margins, batch)
        recompute_affected_keys(
            self.table("result"), batch, state_table, ZONE_MTU_KEY, self._score
        )

    @staticmethod
    def _score(margins: DataFrame) -> DataFrame:
        counts = aggregate_with_name_count(
            margins,
            [ZONE_COL],
            n_rows=F.count("*"),
            n_failing=F.count_if(below_threshold("ratio")),
        )
        return counts.join(
            top_n_per_group(margins, ZONE_MTU_KEY, ["ratio", "row_id"]), ZONE_MTU_KEY
        ).select(
            *ZONE_MTU_KEY,
            "n_rows",
            F.col("ratio").alias("worst"),
            F.col(NAME_COL).alias("worst_cnec"),
            compliant_constraint_share("n_failing").alias("compliant_share"),
        )


class DailyCompliance(StreamingJob):
    """Compute the compliance rate per zone and UTC day, quarantining rows past the cut-off.

    Lateness is based on `published_at` rather than arrival order, so replaying the files
    produces the same results.
    """

    NEEDS = {"constraints": (*MARGIN_INPUTS, "published_at")}

    def process(self, batch: int, constraints: DataFrame) -> None:
        delay_days = period_index("published_at", DAY) - period_index(TIME_COL, DAY)
        is_too_late = (delay_days > CUT_OFF_DAYS).eqNullSafe(True)
        margins = compute_valid_margins(constraints)
        self.table("too_late", key="row_id").append(margins.filter(is_too_late), batch)

        state_table = self.table("partial_scores")
        partial_scores = margins.groupBy(ZONE_MTU_KEY).agg(
            F.min(F.when(~is_too_late, F.col("ratio"))).alias("score"),
            F.count_if(is_too_late).alias("n_too_late_rows"),
        )
        state_table.append(
            partial_scores.withColumn("day_utc", utc_day(TIME_COL)), batch
        )
        result_table = self.table("result", F.trunc("day_utc", "week"))
        recompute_affected_keys(
            result_table, batch, state_table, [ZONE_COL, "day_utc"], self._report
        )

    def too_late(self) -> DataFrame:
        """Return the quarantined late rows with all their columns."""
        return self.table("too_late").read()

    @staticmethod
    def _report(partial_scores: DataFrame) -> DataFrame:
        n_too_late = F.sum("n_too_late_rows").alias("n_too_late_rows")
        return (
            partial_scores.groupBy(*ZONE_MTU_KEY, "day_utc")
            .agg(F.min("score").alias("score"), n_too_late)
            .groupBy(ZONE_COL, "day_utc")
            .agg(*rate_aggregates(), n_too_late)
        )
