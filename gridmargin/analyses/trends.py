"""Worst-constraint compliance over time, across borders and against changing targets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.functions.numbers import canonical, is_finite, percent, sum_if
from gridmargin.functions.text import trimmed
from gridmargin.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    local_hour,
    local_weekday,
    period_index,
    offset_in_period,
    utc_day,
    utc_month,
)
from gridmargin.functions.verdicts import (
    meets_threshold,
    below_threshold,
    rate_aggregates,
)
from gridmargin.operators.frames import explode_structs, make_struct
from gridmargin.operators.quantiles import compute_exact_quantiles
from gridmargin.operators.series import collapse_runs, with_rolling_aggregates
from gridmargin.rules import MARKET_TIME_ZONE, TARGET_RATIO
from gridmargin.schema import NAME_COL, TIME_COL, ZONE_COL, ZONE_MTU_KEY
from gridmargin.storage.scratch import materialize


def compute_calendar_rollup(scores: DataFrame) -> DataFrame:
    """Roll up compliance by UTC day, month, quarter and year, per zone and across all zones."""
    daily = scores.groupBy(
        F.col(ZONE_COL).alias("zone"), utc_day(TIME_COL).alias("day")
    ).agg(*rate_aggregates(), F.min("score").alias("min_score"))
    period_starts = {"day": F.col("day")}
    period_starts |= {
        grain: F.trunc("day", grain) for grain in ("month", "quarter", "year")
    }
    rollup_keys = [
        make_struct(
            grain=grain, period_start=start, all_zones=all_zones, bidding_zone=zone
        )
        for grain, start in period_starts.items()
        for all_zones, zone in ((False, F.col("zone")), (True, "ALL"))
    ]
    return (
        daily.select("*", explode_structs(rollup_keys))
        .groupBy("grain", "period_start", "all_zones", ZONE_COL)
        .agg(
            F.sum("n_mtus").alias("n_mtus"),
            F.sum("n_compliant_mtus").alias("n_compliant_mtus"),
            percent(F.sum("n_compliant_mtus"), F.sum("n_mtus")).alias("pct_compliant"),
            F.min("min_score").alias("min_score"),
        )
    )


def compute_weekly_pattern(
    scores: DataFrame, time_zone: str = MARKET_TIME_ZONE
) -> DataFrame:
    """Compute each zone's compliance by local weekday and hour in `time_zone`."""
    return scores.groupBy(
        ZONE_COL,
        local_weekday(TIME_COL, time_zone).alias("iso_weekday"),
        local_hour(TIME_COL, time_zone).alias("local_hour"),
    ).agg(*rate_aggregates(), F.min("score").alias("min_score"))


def compute_time_weighted_compliance(scores: DataFrame) -> DataFrame:
    """Compute monthly compliance by MTU count and weighted by duration.

    An MTU that starts on the hour lasts the full hour if the zone has no other MTU in that hour.
    Any other MTU lasts until the next MTU or the end of the hour, capped at 15 minutes. Remaining
    time in scored hours is reported as `uncovered_hours` and excluded from the compliance rate.
    """
    start_offset = offset_in_period(TIME_COL, HOUR)
    hour_window = Window.partitionBy(ZONE_COL, period_index(TIME_COL, HOUR))
    time_to_next = (
        F.lead(start_offset, default=HOUR).over(hour_window.orderBy(TIME_COL))
        - start_offset
    )
    with_durations = scores.withColumns(
        {
            "duration": F.when(time_to_next == HOUR, HOUR).otherwise(
                F.least(time_to_next, F.lit(QUARTER_HOUR))
            ),
            "opens_hour": F.row_number().over(hour_window.orderBy(TIME_COL)) == 1,
        }
    )
    total_time = F.sum("duration")
    compliant_time = sum_if(meets_threshold("score"), "duration")
    return with_durations.groupBy(
        ZONE_COL, utc_month(TIME_COL).alias("month_start")
    ).agg(
        *rate_aggregates(),
        (total_time / HOUR).alias("hours"),
        (compliant_time / HOUR).alias("compliant_hours"),
        percent(compliant_time, total_time).alias("pct_of_time"),
        (F.count_if("opens_hour") - total_time / HOUR).alias("uncovered_hours"),
    )


def compute_rolling_compliance(scores: DataFrame, days: int = 7) -> DataFrame:
    """Return each score with its zone's compliance over a trailing window of `days` days."""
    rolling = with_rolling_aggregates(
        scores,
        [ZONE_COL],
        days * DAY,
        sums={
            "n_mtus": F.lit(1),
            "n_compliant_mtus": meets_threshold("score").cast("int"),
        },
        minimums={"min_score": F.col("score")},
    )
    rate = percent("n_compliant_mtus", "n_mtus").alias("pct_compliant")
    return rolling.select(
        *ZONE_MTU_KEY, "score", "n_mtus", "n_compliant_mtus", rate, "min_score"
    )


def find_failure_episodes(margins: DataFrame) -> DataFrame:
    """Find runs of consecutive failing MTUs per zone, with their minimum score and worst constraint.

    A run ends at a compliant MTU or a gap of more than an hour.
    """
    failing_row = F.when(
        below_threshold("ratio"), F.struct("ratio", "row_id", NAME_COL)
    )
    per_mtu = margins.select(*ZONE_MTU_KEY, failing_row.alias("lowest")).groupBy(
        ZONE_MTU_KEY
    )
    verdicts = per_mtu.agg(F.min("lowest").alias("lowest")).withColumn(
        "is_failing", F.isnotnull("lowest")
    )
    runs = collapse_runs(
        verdicts, [ZONE_COL], "is_failing", max_gap=HOUR, lowest=["lowest"]
    )
    return runs.filter("is_failing").select(
        ZONE_COL,
        "first_mtu",
        "last_mtu",
        "n_mtus",
        F.col("lowest.ratio").alias("min_score"),
        F.col("lowest")[NAME_COL].alias("worst_cnec"),
    )


def compute_duration_curve(scores: DataFrame) -> DataFrame:
    """Compute the exact score each zone reached in at least 1%, 2%, ... 100% of its MTUs."""
    negated_scores = materialize(
        scores.select(ZONE_COL, (-F.col("score")).alias("negated"))
    )
    return compute_exact_quantiles(
        negated_scores, [ZONE_COL], "negated", parts=100
    ).select(
        ZONE_COL,
        F.col("cut").alias("pct_of_time"),
        F.col("n_values").alias("n_mtus"),
        canonical(-F.col("negated")).alias("margin"),
    )


def compare_with_targets(scores: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute monthly compliance against both the lowest active target per MTU and the fixed target."""
    month_keys = [ZONE_COL, "month_start"]
    scores_with_month = materialize(
        scores.withColumn("month_start", utc_month(TIME_COL))
    )
    active_target = F.when(
        _overlaps_period(F.col(TIME_COL), F.col(TIME_COL)), F.col("min_ratio")
    )
    scores_with_target = (
        scores_with_month.join(
            _get_monthly_targets(scores_with_month, targets), month_keys, "left"
        )
        .groupBy(*month_keys, TIME_COL, "score")
        .agg(F.min(active_target).alias("target"))
    )
    n_meeting_target = F.count_if(
        F.col("score") >= F.coalesce("target", F.lit(TARGET_RATIO))
    )
    return scores_with_target.groupBy(month_keys).agg(
        F.count("*").alias("n_mtus"),
        F.count("target").alias("n_with_target"),
        n_meeting_target.alias("n_meeting_target"),
        F.count_if(meets_threshold("score")).alias("n_meeting_70"),
        percent(n_meeting_target, F.count("*")).alias("pct_meeting_target"),
    )


def _overlaps_period(start: Column, end: Column) -> Column:
    """Check whether a target's validity period overlaps the inclusive range `start` to `end`."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= end)
    return has_started & (F.isnull("valid_to") | (start < F.col("valid_to")))


def _get_monthly_targets(scores_with_month: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the targets that overlap each zone's scored period in each month.

    Validity bounds outside that period are set to null, so all targets that span it collapse into
    one row. Each MTU then joins only to that row and to targets that start or end in its month.
    """
    month_bounds = scores_with_month.groupBy(ZONE_COL, "month_start").agg(
        F.min(TIME_COL).alias("first_mtu"), F.max(TIME_COL).alias("last_mtu")
    )
    first_mtu = F.col("first_mtu")
    last_mtu = F.col("last_mtu")
    return (
        month_bounds.join(targets.filter(is_finite("min_ratio")), ZONE_COL)
        .filter(_overlaps_period(first_mtu, last_mtu))
        .groupBy(
            ZONE_COL,
            "month_start",
            F.when(F.col("valid_from") > first_mtu, F.col("valid_from")).alias(
                "valid_from"
            ),
            F.when(F.col("valid_to") <= last_mtu, F.col("valid_to")).alias("valid_to"),
        )
        .agg(F.min("min_ratio").alias("min_ratio"))
    )


def compare_timely_and_final(margins: DataFrame) -> DataFrame:
    """Compare zone compliance based on rows published before their MTU started versus all rows."""
    is_timely = (F.col("published_at") < F.col(TIME_COL)).eqNullSafe(True)
    per_mtu = margins.groupBy(ZONE_MTU_KEY).agg(
        F.count_if(~is_timely).alias("n_late_rows"),
        F.min(F.when(is_timely, F.col("ratio"))).alias("timely"),
        F.min("ratio").alias("final"),
    )
    return per_mtu.groupBy(ZONE_COL).agg(
        F.sum("n_late_rows").alias("n_late_rows"),
        F.count("*").alias("n_mtus"),
        F.count_if(F.isnull("timely")).alias("n_unknown_mtus"),
        F.count_if(meets_threshold("timely")).alias("n_compliant_timely"),
        F.count_if(meets_threshold("final")).alias("n_compliant_final"),
        F.count_if(meets_threshold("timely") & below_threshold("final")).alias(
            "n_overturned"
        ),
    )


def compute_border_compliance(margins: DataFrame) -> DataFrame:
    """Compute monthly compliance per border, for each direction and for both combined."""
    from_zone = F.col(ZONE_COL)
    to_zone = trimmed("bidding_zone_to")
    per_mtu = (
        margins.filter(from_zone != to_zone)
        .groupBy(
            F.least(from_zone, to_zone).alias("zone_a"),
            F.greatest(from_zone, to_zone).alias("zone_b"),
            TIME_COL,
        )
        .agg(
            F.min(F.when(from_zone < to_zone, F.col("ratio"))).alias("ab"),
            F.min(F.when(from_zone > to_zone, F.col("ratio"))).alias("ba"),
        )
    )
    return per_mtu.groupBy(
        "zone_a", "zone_b", utc_month(TIME_COL).alias("month_start")
    ).agg(
        F.count("ab").alias("n_mtus_ab"),
        F.count("ba").alias("n_mtus_ba"),
        F.count_if(meets_threshold("ab")).alias("n_compliant_ab"),
        F.count_if(meets_threshold("ba")).alias("n_compliant_ba"),
        F.count("*").alias("n_mtus"),
        F.count_if(meets_threshold(F.least("ab", "ba"))).alias("n_compliant_mtus"),
    )
