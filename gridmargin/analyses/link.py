"""Impact of the interconnector on the margins of the constraints in its exports."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import canonical, is_finite, sum_if
from gridmargin.functions.verdicts import (
    below_threshold,
    becomes_compliant,
    compliant_constraint_share,
    verdict_change,
)
from gridmargin.operators.link import (
    select_assessable_constraints,
    build_weighted_pairs,
    join_latest_forecast,
)
from gridmargin.operators.names import aggregate_with_name_count
from gridmargin.operators.picks import get_last_delivered
from gridmargin.rules import HOME_LINK, TARGET_RATIO, Interconnector
from gridmargin.schema import (
    CONSTRAINT_KEY,
    CONSTRAINT_MTU_KEY,
    NAME_COL,
    ZONE_COL,
    ZONE_MTU_KEY,
)

_WITH = "ratio_with_mncc"
_WITHOUT = "ratio_without_mncc"


def compute_mncc_share_impact(
    exports: DataFrame, link: Interconnector = HOME_LINK
) -> DataFrame:
    """Compute each MTU's share of compliant constraints with and without MNCC, on the same rows."""
    counts = aggregate_with_name_count(
        build_weighted_pairs(exports, link).dropna(subset=[_WITH, _WITHOUT]),
        [ZONE_COL],
        n_rows_gained=sum_if(becomes_compliant(_WITHOUT, _WITH), "copies"),
        n_rows_lost=sum_if(becomes_compliant(_WITH, _WITHOUT), "copies"),
        n_failing_with=sum_if(below_threshold(_WITH), "copies"),
        n_failing_without=sum_if(below_threshold(_WITHOUT), "copies"),
    )
    return (
        counts.withColumn("share_with", compliant_constraint_share("n_failing_with"))
        .withColumn("share_without", compliant_constraint_share("n_failing_without"))
        .withColumn("verdict_change", verdict_change("share_without", "share_with"))
        .drop("n_failing_with", "n_failing_without")
    )


def compute_mncc_impact_by_constraint(
    exports: DataFrame, link: Interconnector = HOME_LINK
) -> DataFrame:
    """Count how often MNCC moves each constraint above or below the target, by flow direction.

    Rows are deduplicated by constraint and MTU, keeping the last delivered.
    """
    flow = F.col("forecasted_flow")
    direction = F.when(flow > 0, "export").when(flow < 0, "import").otherwise("idle")
    with_forecast = join_latest_forecast(exports, link)
    return (
        get_last_delivered(
            with_forecast,
            CONSTRAINT_MTU_KEY,
            ["forecasted_flow", "mncc", _WITH, _WITHOUT],
        )
        .groupBy(*CONSTRAINT_KEY, direction.alias("flow_direction"))
        .agg(
            F.count("*").alias("n_mtus"),
            F.count_if(becomes_compliant(_WITHOUT, _WITH)).alias("n_gained"),
            F.count_if(becomes_compliant(_WITH, _WITHOUT)).alias("n_lost"),
            F.avg(F.abs("mncc")).alias("mean_abs_mncc"),
            F.min("mncc").alias("min_mncc"),
            F.max("mncc").alias("max_mncc"),
        )
    )


def compute_compliant_flow_range(
    exports: DataFrame, link: Interconnector = HOME_LINK
) -> DataFrame:
    """Compute the link flow range in which all constraints meet the target, per zone and MTU.

    A positive PTDF (export raises the margin) sets a lower bound and a negative PTDF an upper
    bound; null means unbounded. A failing constraint with a zero PTDF is counted as unfixable.
    """
    constraints = _filter_finite(
        select_assessable_constraints(exports, link), "ram", "fmax", "link_ptdf"
    )
    ptdf = F.col("link_ptdf")
    ratio = F.try_divide("ram", "fmax")
    break_even_flow = canonical(
        F.try_divide((TARGET_RATIO - ratio) * F.col("fmax"), ptdf)
    )
    is_empty_range = (F.col("min_flow") > F.col("max_flow")).eqNullSafe(True)
    return (
        constraints.filter(F.col("fmax") > 0)
        .groupBy(ZONE_MTU_KEY)
        .agg(
            F.max(F.when(ptdf > 0, break_even_flow)).alias("min_flow"),
            F.min(F.when(ptdf < 0, break_even_flow)).alias("max_flow"),
            F.count_distinct(
                F.when((ptdf == 0) & below_threshold(ratio), F.col(NAME_COL))
            ).alias("n_unfixable"),
        )
        .withColumn("feasible", (F.col("n_unfixable") == 0) & ~is_empty_range)
    )


def fit_flow_response(
    exports: DataFrame, link: Interconnector = HOME_LINK, min_mtus: int = 24
) -> DataFrame:
    """Fit a least-squares regression of `ram` on link flow per constraint, alongside its stated PTDF.

    Rows are deduplicated by constraint and MTU, keeping the last delivered.
    """
    flow_col = "forecasted_flow"
    with_forecast = _filter_finite(
        join_latest_forecast(exports, link), "link_ptdf", _WITHOUT
    )
    ram_varies = F.min("ram") < F.max("ram")
    slope = F.when(ram_varies, F.regr_slope("ram", flow_col)).otherwise(0.0)
    r_squared = F.try_divide(
        slope * F.regr_sxy("ram", flow_col), F.regr_syy("ram", flow_col)
    )
    return (
        get_last_delivered(
            with_forecast, CONSTRAINT_MTU_KEY, [flow_col, "ram", "link_ptdf"]
        )
        .groupBy(CONSTRAINT_KEY)
        .agg(
            F.count("*").alias("n_mtus"),
            slope.alias("slope"),
            (F.avg("ram") - slope * F.avg(flow_col)).alias("intercept"),
            F.when(ram_varies, r_squared).alias("r_squared"),
            F.avg("link_ptdf").alias("mean_link_ptdf"),
            (F.min(flow_col) < F.max(flow_col)).alias("flow_varies"),
        )
        .filter(F.col("flow_varies") & (F.col("n_mtus") >= min_mtus))
        .drop("flow_varies")
    )


def _filter_finite(df: DataFrame, *cols: str) -> DataFrame:
    return df.filter(reduce(and_, map(is_finite, cols)))
