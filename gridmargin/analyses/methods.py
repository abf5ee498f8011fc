"""Sensitivity of compliance results to the scoring method and threshold."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import nan_to_null, percent, sum_if
from gridmargin.functions.verdicts import (
    meets_threshold,
    below_threshold,
    rate_aggregates,
    compliant_constraint_share,
)
from gridmargin.operators.frames import alias_columns, explode_structs, make_struct
from gridmargin.operators.margins import credited_ratio
from gridmargin.operators.names import aggregate_with_name_count
from gridmargin.operators.quantiles import with_rank
from gridmargin.schema import ZONE_COL, ZONE_MTU_KEY
from gridmargin.storage.scratch import materialize

METHODS = (
    "worst",
    "compliant_share",
    "weighted_share",
    "binding_worst",
    "binding_share",
    "unconverged_worst",
)


def compute_scores_by_method(margins: DataFrame, converged: DataFrame) -> DataFrame:
    """Score each zone and MTU with one column per method, in a single pass over the same rows."""
    credited = credited_ratio(nan_to_null("shadow_price"))
    weight = F.col("ram") + F.col("aac")
    totals = aggregate_with_name_count(
        margins,
        [ZONE_COL],
        worst=F.min("ratio"),
        binding_worst=F.min(credited),
        non_redundant_worst=F.min(F.when(F.col("non_redundant"), F.col("ratio"))),
        n_failing=F.count_if(below_threshold("ratio")),
        n_binding_failing=F.count_if(below_threshold(credited)),
        compliant_weight=sum_if(meets_threshold("ratio"), weight),
        weight=F.sum(weight),
    )
    with_convergence = totals.join(
        converged.select(*ZONE_MTU_KEY, "n_members"), ZONE_MTU_KEY, "left"
    )
    return with_convergence.withColumns(
        {
            "compliant_share": compliant_constraint_share("n_failing"),
            "weighted_share": nan_to_null(F.try_divide("compliant_weight", "weight")),
            "binding_share": compliant_constraint_share("n_binding_failing"),
            "unconverged_worst": F.when(
                F.isnull("n_members"), F.col("non_redundant_worst")
            ),
        }
    ).select(*ZONE_MTU_KEY, *METHODS)


def rank_zones(method_scores: DataFrame) -> DataFrame:
    """Rank zones by compliance rate under each method. Ties share a rank."""
    rates = (
        method_scores.unpivot(ZONE_COL, list(METHODS), "method_name", "score")
        .groupBy("method_name", ZONE_COL)
        .agg(*rate_aggregates())
        .filter(F.col("n_mtus") > 0)
    )
    with_sort_key = materialize(rates).withColumn(
        "order", -F.try_divide("n_compliant_mtus", "n_mtus")
    )
    return with_rank(with_sort_key, ["method_name"], "order", "zone_rank").drop("order")


def compute_method_agreement(method_scores: DataFrame) -> DataFrame:
    """Count the MTUs that comply under both, one or neither method, per zone and method pair.

    MTUs are pre-aggregated by verdict pattern (a few dozen per zone), so only those counts are
    exploded into the fifteen method pairs, rather than every MTU.
    """
    verdicts = [meets_threshold(method).alias(method) for method in METHODS]
    pattern_counts = method_scores.groupBy(ZONE_COL, *verdicts).count()
    method_pairs = [
        make_struct(
            method_a=method_a, method_b=method_b, a=F.col(method_a), b=F.col(method_b)
        )
        for method_a, method_b in combinations(sorted(METHODS), 2)
    ]
    a, b = F.col("a"), F.col("b")
    return (
        pattern_counts.select(ZONE_COL, "count", explode_structs(method_pairs))
        .filter(a.isNotNull() & b.isNotNull())
        .groupBy(ZONE_COL, "method_a", "method_b")
        .agg(
            sum_if(a & b, "count").alias("n_both"),
            sum_if(a & ~b, "count").alias("n_only_a"),
            sum_if(~a & b, "count").alias("n_only_b"),
            sum_if(~a & ~b, "count").alias("n_neither"),
            percent(sum_if(a == b, "count"), F.sum("count")).alias("pct_agree"),
        )
    )


def sweep_thresholds(
    margins: DataFrame, threshold_pcts: Sequence[int] = range(0, 101, 5)
) -> DataFrame:
    """Compute zone compliance at each threshold, by worst constraint and by compliant share.

    Only the per-constraint threshold varies; the required share of compliant constraints is fixed.
    """
    failure_aggs = {
        f"n_below_{pct}": F.count_if(below_threshold("ratio", pct / 100))
        for pct in threshold_pcts
    }
    per_mtu = aggregate_with_name_count(margins, [ZONE_COL], **failure_aggs)
    outcomes = [
        make_struct(
            threshold_pct=pct,
            n_mtus=F.count("*"),
            n_worst_compliant=F.count_if(F.col(count_col) == 0),
            n_share_compliant=F.count_if(
                meets_threshold(compliant_constraint_share(count_col))
            ),
        )
        for pct, count_col in zip(threshold_pcts, failure_aggs, strict=True)
    ]
    percentages = alias_columns(
        pct_worst=percent("n_worst_compliant", "n_mtus"),
        pct_share=percent("n_share_compliant", "n_mtus"),
    )
    return (
        per_mtu.groupBy(ZONE_COL)
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(ZONE_COL, F.inline_outer("outcomes"))
        .select("*", *percentages)
    )
