"""Incrementally update stored constraints and scores as revisions arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.functions.times import timestamp_literal
from gridmargin.functions.verdicts import verdict_change
from gridmargin.operators.margins import has_valid_margin, margin_ratio
from gridmargin.operators.picks import get_last_delivered
from gridmargin.operators.revisions import (
    KEY_COLUMNS,
    select_current_rows,
    compute_current_scores,
    newest_versions,
    constraints_to_versions,
    revisions_to_versions,
    revision_rejection_reason,
)
from gridmargin.operators.scoring import score_by_min_ratio
from gridmargin.operators.skew import lookup_join
from gridmargin.schema import TIME_COL, ZONE_MTU_KEY
from gridmargin.storage.scratch import materialize, temporary_copies
from gridmargin.storage.versioned import VersionedTable, unpartitioned


class ConstraintStore:
    """The current version of each constraint row, stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = VersionedTable(spark, f"{folder}/constraints")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine", unpartitioned())

    def add_published(self, constraints: DataFrame) -> None:
        """Merge published rows into the table without overwriting any revision."""
        self.versions.merge(
            constraints_to_versions(constraints), KEY_COLUMNS, newest_versions
        )

    def apply(self, revisions: DataFrame) -> None:
        """Atomically merge a batch of revisions, and quarantine the invalid ones.

        The merge is idempotent and independent of batch order.
        """
        # Union with an empty read of the table to coerce the revisions' null `row_id` to the stored type.
        versions = revisions_to_versions(revisions).unionByName(self.versions.read([]))
        rejected = revisions.withColumn("reason", revision_rejection_reason()).filter(
            F.isnotnull("reason")
        )
        self.quarantine.append_new(
            rejected.dropDuplicates(["revision_id"]), ["revision_id"]
        )
        self.versions.merge(versions, KEY_COLUMNS, newest_versions)

    def current(self) -> DataFrame:
        """Return the stored rows that have not been withdrawn."""
        return select_current_rows(self.versions.read())


class ScoreStore:
    """The worst-constraint score for each zone and MTU, stored in `folder`.

    `published` holds the immutable pre-revision scores, `scores` the current ones, and `changes`
    the effect of the revisions. Keeping them separate makes every step idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.published = VersionedTable(spark, f"{folder}/published_scores")
        self.scores = VersionedTable(spark, f"{folder}/scores")
        self.changes = VersionedTable(spark, f"{folder}/changes")

    def score_published(self, constraints: DataFrame) -> None:
        """Store the scores of the published rows, unless they are already stored."""
        ratios = constraints_to_versions(constraints).withColumn(
            "ratio", F.when(has_valid_margin(), margin_ratio())
        )
        latest = get_last_delivered(ratios, KEY_COLUMNS, ["ratio"]).filter(
            F.isnotnull("ratio")
        )
        self.published.append(score_by_min_ratio(latest), batch=0)
        self.scores.append_as_read(self.published.read(), batch=0)

    def rescore(self, constraints: DataFrame, revisions: DataFrame) -> DataFrame:
        """Recompute the stored scores for only the zones and MTUs affected by `revisions`.

        `revisions` must contain all revisions issued so far for those MTUs. Returns `changes`: each
        revised MTU with its `n_revisions`, its published and new score, and the `verdict_change`.
        """
        with temporary_copies(constraints.sparkSession):
            self._rescore(constraints, revisions_to_versions(revisions))
        return self.changes.read()

    def _rescore(self, constraints: DataFrame, revised_versions: DataFrame) -> None:
        affected_mtus = materialize(
            revised_versions.groupBy(ZONE_MTU_KEY).agg(
                F.count_distinct("revision_id").alias("n_revisions")
            )
        )
        keys = affected_mtus.select(ZONE_MTU_KEY)
        periods = self.scores.periods_of(affected_mtus)
        if periods:
            # This filter lets the scan skip files from before the first revised week.
            first_week = timestamp_literal(datetime.fromisoformat(periods[0]))
            constraints = constraints.filter(F.col(TIME_COL) >= first_week)
        published = lookup_join(
            constraints_to_versions(constraints), keys, ZONE_MTU_KEY, "left_semi"
        )
        new_scores = compute_current_scores(
            newest_versions(published.unionByName(revised_versions))
        )
        baseline_scores = self.published.read(periods)
        changes = materialize(
            affected_mtus.join(
                baseline_scores.withColumnRenamed("score", "score_before"),
                ZONE_MTU_KEY,
                "left",
            )
            .join(
                new_scores.withColumnRenamed("score", "score_after"),
                ZONE_MTU_KEY,
                "left",
            )
            .withColumn("verdict_change", verdict_change("score_before", "score_after"))
        )
        self.changes.upsert(changes, keys, periods)
        rescored = changes.select(*ZONE_MTU_KEY, F.col("score_after").alias("score"))
        self.scores.upsert(rescored.filter(F.isnotnull("score")), keys, periods)
