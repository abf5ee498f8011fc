"""Compliance sensitivity and attribution of zone failures to operators and constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import percent
from gridmargin.functions.times import utc_month
from gridmargin.functions.verdicts import (
    below_threshold,
    becomes_compliant,
    rate_aggregates,
)
from gridmargin.operators.frames import explode_structs, make_struct
from gridmargin.operators.skew import lookup_join
from gridmargin.schema import CONSTRAINT_KEY, NAME_COL, TIME_COL, ZONE_COL, ZONE_MTU_KEY
from gridmargin.storage.scratch import materialize

# Differences between summed shares below this tolerance are treated as rounding error.
_CHANGE_TOLERANCE = 1e-9


def compute_compliance_sensitivity(margins: DataFrame) -> DataFrame:
    """Count the compliant MTUs per zone and UTC month that would fail under stricter rules.

    `n_owed_to_aac` counts those that would fail if already allocated capacity were excluded from
    the margin. `n_owed_to_derating` counts those that would fail against each constraint's highest
    rating of the month, since derating raises the ratio without offering more capacity.
    Negative ratings are left unchanged.
    """
    with_month = margins.withColumn("month_start", utc_month(TIME_COL))
    join_keys = [*CONSTRAINT_KEY, "month_start"]
    max_ratings = materialize(
        with_month.groupBy(join_keys).agg(F.max("fmax").alias("full_fmax"))
    )
    rating = F.when(F.col("fmax") > 0, F.col("full_fmax")).otherwise(F.col("fmax"))
    per_mtu = (
        lookup_join(with_month, max_ratings, join_keys)
        .groupBy(*ZONE_MTU_KEY, "month_start")
        .agg(
            F.min("ratio").alias("score"),
            F.min(F.try_divide("ram", "fmax")).alias("without_aac"),
            F.min(F.try_divide(F.col("ram") + F.col("aac"), rating)).alias(
                "fully_rated"
            ),
        )
    )
    return per_mtu.groupBy(ZONE_COL, "month_start").agg(
        *rate_aggregates(),
        F.count_if(becomes_compliant("without_aac", "score")).alias("n_owed_to_aac"),
        F.count_if(becomes_compliant("fully_rated", "score")).alias(
            "n_owed_to_derating"
        ),
    )


def attribute_failures_by_operator(margins: DataFrame) -> DataFrame:
    """Count failing MTUs per zone and operator, and those in which no other operator failed.

    Some of a zone's constraints belong to neighbouring operators, so its compliance rate does not
    reflect its own operator alone. Rows without an operator are grouped under null.
    """
    verdicts = materialize(
        margins.groupBy(*ZONE_MTU_KEY, "tso").agg(
            below_threshold(F.min("ratio")).alias("is_failing")
        )
    )
    n_failing_operators = F.count_if("is_failing").alias("n_failing_operators")
    per_mtu = verdicts.groupBy(ZONE_MTU_KEY).agg(n_failing_operators)
    is_sole_failure = F.col("is_failing") & (F.col("n_failing_operators") == 1)
    return (
        lookup_join(verdicts, per_mtu, ZONE_MTU_KEY, spread_by="tso")
        .groupBy(ZONE_COL, "tso")
        .agg(
            F.count("*").alias("n_mtus"),
            F.count_if("is_failing").alias("n_failing_mtus"),
            F.count_if(is_sole_failure).alias("n_sole_failing_mtus"),
            percent(F.count_if(~F.col("is_failing")), F.count("*")).alias(
                "pct_compliant"
            ),
        )
    )


def attribute_monthly_change(margins: DataFrame) -> DataFrame:
    """Attribute each zone's month-over-month compliance change to constraints, in percentage points.

    Each failing MTU is split equally among its failing constraints, so a zone's contributions sum
    to the increase in its rate. `presence` labels each constraint as new, retired or continuing.
    """
    # In a single pass, emit each MTU with a null name, and each constraint name with its failing
    # MTUs (or a null timestamp where it does not fail).
    null_name = F.lit(None).cast("string")
    record_structs = [
        make_struct(cnec_name=null_name, date_time_utc=F.col(TIME_COL)),
        make_struct(
            cnec_name=F.col(NAME_COL),
            date_time_utc=F.when(below_threshold("ratio"), F.col(TIME_COL)),
        ),
    ]
    records = materialize(
        margins.select(
            ZONE_COL,
            utc_month(TIME_COL).alias("month"),
            explode_structs(record_structs),
        ).distinct()
    )
    constraints = records.filter(F.isnotnull(NAME_COL))
    mtu_counts = (
        records.filter(F.isnull(NAME_COL))
        .groupBy(ZONE_COL, "month")
        .agg(F.count("*").alias("value"))
    )
    failure_shares = (
        constraints.filter(F.isnotnull(TIME_COL))
        .groupBy(ZONE_MTU_KEY)
        .agg((1 / F.count("*")).alias("part"))
    )
    monthly_shares = (
        lookup_join(
            constraints, failure_shares, ZONE_MTU_KEY, "left", spread_by=NAME_COL
        )
        .groupBy(*CONSTRAINT_KEY, "month")
        .agg(F.coalesce(F.sum("part"), F.lit(0.0)).alias("value"))
    )

    counts_with_prev = _with_previous_month(mtu_counts, [ZONE_COL], "n_mtus").dropna()
    shares_with_prev = _with_previous_month(monthly_shares, CONSTRAINT_KEY, "parts")
    prev_pct, curr_pct = (
        percent(F.coalesce(f"parts_{suffix}", F.lit(0.0)), f"n_mtus_{suffix}")
        for suffix in ("before", "now")
    )
    presence = F.when(F.isnull("parts_before"), "new").when(
        F.isnull("parts_now"), "retired"
    )
    failing = shares_with_prev.filter(F.greatest("parts_before", "parts_now") > 0)
    return lookup_join(
        failing, counts_with_prev, [ZONE_COL, "month_start"], spread_by=NAME_COL
    ).select(
        ZONE_COL,
        "month_start",
        NAME_COL,
        prev_pct.alias("points_before"),
        curr_pct.alias("points_now"),
        F.when(F.abs(prev_pct - curr_pct) < _CHANGE_TOLERANCE, 0.0)
        .otherwise(prev_pct - curr_pct)
        .alias("contribution"),
        presence.otherwise("continuing").alias("presence"),
    )


def _with_previous_month(monthly: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Return the current and previous month's `value` per key and `month_start`, null if missing."""
    month_offset = F.col("age")
    return (
        monthly.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(*keys, F.add_months("month", month_offset).alias("month_start"))
        .agg(
            F.max(F.when(month_offset == 1, F.col("value"))).alias(f"{prefix}_before"),
            F.max(F.when(month_offset == 0, F.col("value"))).alias(f"{prefix}_now"),
        )
    )
