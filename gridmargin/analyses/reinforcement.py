"""Estimate a zone's compliance gain if selected constraints always met the target."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.functions.numbers import percent, sum_if
from gridmargin.functions.verdicts import below_threshold
from gridmargin.operators.frames import make_struct, union_all
from gridmargin.operators.picks import top_n_per_group
from gridmargin.operators.skew import lookup_join
from gridmargin.schema import CONSTRAINT_KEY, NAME_COL, ZONE_COL, ZONE_MTU_KEY
from gridmargin.storage.scratch import materialize


def evaluate_single_fixes(margins: DataFrame) -> DataFrame:
    """Compare zone compliance before and after fixing each failing constraint individually."""
    failure_sets = _count_failure_sets(margins, max_names=1)
    per_constraint = (
        failure_sets.filter(F.size("names") == 1)
        .groupBy(ZONE_COL, F.col("names")[0].alias(NAME_COL))
        .agg(
            F.sum("n_failing_mtus").alias("n_failing_mtus"),
            F.sum("n_mtus").alias("n_sole_failing_mtus"),
        )
    )
    n_compliant_if_fixed = F.col("n_compliant_mtus") + F.col("n_sole_failing_mtus")
    return lookup_join(
        per_constraint,
        _compute_zone_totals(failure_sets),
        [ZONE_COL],
        spread_by=NAME_COL,
    ).select(
        *per_constraint.columns,
        percent("n_compliant_mtus", "n_zone_mtus").alias("pct_compliant_now"),
        percent(n_compliant_if_fixed, "n_zone_mtus").alias("pct_compliant_if_fixed"),
    )


def build_greedy_plan(margins: DataFrame, n_steps: int = 5) -> DataFrame:
    """Greedily select up to `n_steps` constraints to fix per zone, by compliant MTUs gained.

    Ties are broken by highest failure count, then by name ascending. Each step processes all
    zones at once, so the number of Spark jobs does not depend on the data.
    """
    failure_sets = _count_failure_sets(margins, max_names=n_steps)
    empty_picks = F.array().cast(
        f"array<struct<{NAME_COL}: string, n_gained_mtus: bigint>>"
    )
    plans = _compute_zone_totals(failure_sets).withColumn("picks", empty_picks)
    for _ in range(n_steps):
        plans = materialize(_with_next_fix(plans, failure_sets))

    steps = plans.select("*", F.posexplode("picks").alias("position", "pick"))
    cumulative_window = Window.partitionBy(ZONE_COL).orderBy("position")
    n_compliant = F.col("n_compliant_mtus") + F.sum("pick.n_gained_mtus").over(
        cumulative_window
    )
    return steps.select(
        ZONE_COL,
        (F.col("position") + 1).alias("step_no"),
        "pick.*",
        percent(n_compliant, "n_zone_mtus").alias("pct_compliant_after"),
    )


def _count_failure_sets(margins: DataFrame, max_names: int) -> DataFrame:
    """Count MTUs (`n_mtus`) per zone and set of constraints that fail together (`names`).

    The empty set represents compliant MTUs. Sets larger than `max_names` cannot be resolved with
    that many fixes, so they are all grouped under null. Each failing constraint also gets a
    separate row with its `n_failing_mtus`.
    """
    failing_name = F.when(below_threshold("ratio"), F.col(NAME_COL)).alias(NAME_COL)
    failures = margins.select(*ZONE_MTU_KEY, failing_name).distinct()
    sorted_names = F.sort_array(F.collect_list(NAME_COL))
    set_counts = (
        top_n_per_group(
            failures, ZONE_MTU_KEY, [F.asc_nulls_last(NAME_COL)], max_names + 1
        )
        .groupBy(ZONE_MTU_KEY)
        .agg(F.when(F.count(NAME_COL) <= max_names, sorted_names).alias("names"))
        .groupBy(ZONE_COL, "names")
        .agg(F.count("*").alias("n_mtus"))
    )
    # Filter on the count instead of the name so both branches reuse the shuffle of `failures`.
    constraint_counts = (
        failures.groupBy(CONSTRAINT_KEY)
        .agg(F.count(NAME_COL).alias("n_failing_mtus"))
        .filter(F.col("n_failing_mtus") > 0)
        .select(ZONE_COL, F.array(NAME_COL).alias("names"), "n_failing_mtus")
    )
    return materialize(union_all([set_counts, constraint_counts]).fillna(0))


def _compute_zone_totals(failure_sets: DataFrame) -> DataFrame:
    return failure_sets.groupBy(ZONE_COL).agg(
        F.sum("n_mtus").alias("n_zone_mtus"),
        sum_if(F.size("names") == 0, "n_mtus").alias("n_compliant_mtus"),
    )


def _with_next_fix(plans: DataFrame, failure_sets: DataFrame) -> DataFrame:
    """Append the best remaining constraint, if any, to each zone's `picks`."""
    picked = plans.select(ZONE_COL, F.col("picks")[NAME_COL].alias("picked"))
    remaining = F.array_except("names", "picked")
    gains = (
        lookup_join(failure_sets, picked, [ZONE_COL], spread_by="names")
        .filter(F.size(remaining) == 1)
        .groupBy(ZONE_COL, remaining[0].alias(NAME_COL))
        .agg(
            F.sum("n_mtus").alias("n_gained_mtus"),
            F.sum("n_failing_mtus").alias("n_failing"),
        )
    )
    sort_key = make_struct(
        gain=-F.col("n_gained_mtus"), fails=-F.col("n_failing"), name=F.col(NAME_COL)
    )
    best_fixes = gains.groupBy(ZONE_COL).agg(
        F.min_by(F.array(F.struct(NAME_COL, "n_gained_mtus")), sort_key).alias(
            "next_pick"
        )
    )
    updated_picks = F.coalesce(F.concat("picks", "next_pick"), "picks")
    return (
        plans.join(best_fixes, ZONE_COL, "left")
        .withColumn("picks", updated_picks)
        .drop("next_pick")
    )
