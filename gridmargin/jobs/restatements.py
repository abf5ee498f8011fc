"""Build the daily point-in-time history of each zone's monthly compliance report.

Instead of rebuilding a snapshot per day, each row's versions are reduced to verdict changes. These
are rolled up into MTU-level changes and then into report versions. Each sorted window partition
holds at most one row per day.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmargin.functions.numbers import percent
from gridmargin.functions.times import DAY, timestamp_literal, period_index, utc_month
from gridmargin.functions.verdicts import meets_threshold
from gridmargin.operators.frames import alias_columns
from gridmargin.operators.margins import has_valid_margin, margin_ratio
from gridmargin.operators.picks import top_n_per_group
from gridmargin.operators.revisions import (
    KEY_COLUMNS,
    RECENCY_COLUMNS,
    constraints_to_versions,
    revisions_to_versions,
)
from gridmargin.operators.spreading import repartition_by_day
from gridmargin.schema import NAME_COL, TIME_COL, ZONE_COL, ZONE_MTU_KEY
from gridmargin.storage.versioned import VersionedTable

_REPORT_KEY = [ZONE_COL, "month_start"]


class ReportArchive:
    """The version history of each zone's monthly report, stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = VersionedTable(
            spark, f"{folder}/report_versions", F.col("month_start")
        )

    def restate(self, constraints: DataFrame, revisions: DataFrame) -> DataFrame:
        """Rebuild the report versions from all rows to date and atomically overwrite the table."""
        self.versions.replace(
            self.versions.periods, build_report_versions(constraints, revisions)
        )
        return self.versions.read()

    def as_of(self, cutoff: datetime) -> DataFrame:
        """Return the reports as of `cutoff`, using only the stored versions."""
        versions = self.versions.read().filter(
            F.col("as_of") <= timestamp_literal(cutoff)
        )
        return top_n_per_group(versions, _REPORT_KEY, [F.desc("as_of")]).select(
            *_REPORT_KEY, "as_of", "n_mtus", "n_compliant_mtus", "pct_compliant"
        )


def build_report_versions(constraints: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per zone, UTC month and midnight (`as_of`) at which an MTU's verdict changed.

    A row takes effect at the first midnight after it was published or issued, falling back to the
    first midnight after its MTU if that time is unknown.
    """
    previous, current = F.col("was"), F.col("now")
    change_counts = alias_columns(
        n_added=F.count_if(F.isnull(previous)),
        n_removed=F.count_if(F.isnull(current)),
        n_gained=F.count_if(~previous & current),
        n_lost=F.count_if(previous & ~current),
    )
    verdicts, mtu_key = repartition_by_day(
        _get_versioned_verdicts(constraints, revisions), ZONE_MTU_KEY
    )
    daily = (
        _detect_mtu_changes(
            _detect_row_changes(verdicts, [*mtu_key, NAME_COL]), mtu_key
        )
        .groupBy(ZONE_COL, utc_month(TIME_COL).alias("month_start"), "as_of")
        .agg(*change_counts, *_net_change_aggregates())
    )
    window = Window.partitionBy(*_REPORT_KEY).orderBy("as_of")
    n_mtus = F.sum("n_scored").over(window)
    n_compliant = F.sum("n_complying").over(window)
    totals = alias_columns(
        n_mtus=n_mtus,
        n_compliant_mtus=n_compliant,
        pct_compliant=percent(n_compliant, n_mtus),
    )
    return daily.select(
        *_REPORT_KEY, "as_of", *totals, "n_added", "n_removed", "n_gained", "n_lost"
    )


def _get_versioned_verdicts(constraints: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each version's `verdict` and the midnight (`as_of`) at which it takes effect."""
    versions = constraints_to_versions(constraints, keep=["published_at"]).unionByName(
        revisions_to_versions(revisions), allowMissingColumns=True
    )
    day_index = period_index(F.coalesce("published_at", "issued_at", TIME_COL), DAY)
    verdict = F.when(
        ~F.col("withdrawn") & has_valid_margin(), meets_threshold(margin_ratio())
    )
    as_of = F.timestamp_micros((day_index + 1) * DAY)
    return versions.select(
        *KEY_COLUMNS, *RECENCY_COLUMNS, *alias_columns(as_of=as_of, verdict=verdict)
    )


def _detect_row_changes(verdicts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return each key's daily verdict changes from `was` to `now`, where null means unscored."""
    latest = F.max(F.struct(*RECENCY_COLUMNS, "verdict")).alias("newest")
    daily = verdicts.groupBy(*key_cols, "as_of").agg(latest)
    window = Window.partitionBy(*key_cols).orderBy("as_of")
    return _detect_changes(
        daily.withColumn("now", F.max("newest").over(window)["verdict"]), key_cols
    )


def _detect_mtu_changes(row_changes: DataFrame, mtu_key: list[str]) -> DataFrame:
    """Return daily verdict changes per zone and MTU. An MTU complies if all its scored rows do."""
    daily = row_changes.groupBy(*mtu_key, "as_of").agg(*_net_change_aggregates())
    window = Window.partitionBy(*mtu_key).orderBy("as_of")
    n_scored = F.sum("n_scored").over(window)
    n_compliant = F.sum("n_complying").over(window)
    verdict = F.when(n_scored > 0, n_compliant == n_scored)
    return _detect_changes(daily.withColumn("now", verdict), mtu_key)


def _detect_changes(verdicts: DataFrame, key_cols: list[str]) -> DataFrame:
    previous = F.lag("now").over(Window.partitionBy(*key_cols).orderBy("as_of"))
    with_previous = verdicts.select(*key_cols, "as_of", previous.alias("was"), "now")
    return with_previous.filter(~F.col("was").eqNullSafe(F.col("now")))


def _net_change_aggregates() -> list[Column]:
    """Return aggregate expressions for the net change in the scored and compliant counts."""
    return alias_columns(
        n_scored=F.count("now") - F.count("was"),
        n_complying=F.count_if("now") - F.count_if("was"),
    )
