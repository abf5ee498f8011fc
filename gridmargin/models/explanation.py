"""Identify the conditions associated with a zone's non-compliant periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.functions.numbers import is_finite, percent
from gridmargin.functions.times import (
    DAY,
    as_utc,
    local_hour,
    local_weekday,
    period_index,
)
from gridmargin.functions.verdicts import below_threshold
from gridmargin.operators.link import select_forecasts
from gridmargin.operators.margins import (
    has_valid_margin,
    select_keyed_branches,
    margin_ratio,
)
from gridmargin.operators.skew import lookup_join
from gridmargin.rules import MARKET_TIME_ZONE
from gridmargin.schema import CONSTRAINT_KEY, TIME_COL, ZONE_COL, ZONE_MTU_KEY
from gridmargin.storage.scratch import materialize

# A constraint is derated when its maximum flow falls below this fraction of its in-service mean.
_DERATING_THRESHOLD = 0.95

# A price is high or low when more than this many standard deviations from its zone's mean.
_PRICE_DEVIATION_THRESHOLD = 0.5

# Link flows above this magnitude (MW) are classified as strong.
_HIGH_FLOW_THRESHOLD = 700.0

# Pseudo-count, in MTUs, for shrinking a level's failure rate towards the zone's overall rate.
_LEVEL_PRIOR_WEIGHT = 10.0


def build_mtu_conditions(
    constraints: DataFrame, prices: DataFrame, exports: DataFrame
) -> DataFrame:
    """Return `is_failing` and one categorical column per condition for each scored zone and MTU.

    Large zones always have some derating or outage, so `derating` describes only the constraint
    with the lowest margin, and `outage` compares the out-of-service share with the zone's average.
    """
    hour_block = F.floor(local_hour(TIME_COL, MARKET_TIME_ZONE) / 4) * 4
    is_weekend = local_weekday(TIME_COL, MARKET_TIME_ZONE) > 5
    conditions = {
        "derating": F.when(F.col("is_worst_derated"), "derated").otherwise(
            "fully rated"
        ),
        "outage": F.when(F.col("has_more_outages"), "more than usual").otherwise(
            "usual or fewer"
        ),
        "time_of_day": F.format_string("%02d-%02d", hour_block, hour_block + 4),
        "day_type": F.when(is_weekend, "weekend").otherwise("weekday"),
        "price_level": F.coalesce("price_level", F.lit("unknown")),
        "link_flow": F.coalesce("link_flow", F.lit("unknown")),
    }
    with_prices = _compute_grid_state(constraints).join(
        _categorize_prices(prices), ZONE_MTU_KEY, "left"
    )
    return (
        lookup_join(
            with_prices,
            _categorize_link_flows(exports),
            [TIME_COL],
            "left",
            spread_by=ZONE_COL,
        )
        .withColumns(conditions)
        .select(*ZONE_MTU_KEY, "is_failing", *conditions)
    )


def rank_conditions(conditions: DataFrame) -> DataFrame:
    """Rank each zone's conditions by how well they predict its failing MTUs on held-out days.

    Failure rates per condition level are evaluated by two-fold cross-validation on even and odd
    days. `skill` is the Brier skill score, the relative reduction in squared error against the
    zone's overall rate: 1 is perfect, and 0 or less means the condition has no predictive value.
    A high rank indicates association, not causation. Zones that never fail are omitted.
    """
    condition_cols = conditions.drop(*ZONE_MTU_KEY, "is_failing").columns
    is_odd_day = F.col("is_odd_day")
    is_failing = F.col("is_failing")
    level_counts = (
        conditions.withColumn(
            "is_odd_day", period_index(TIME_COL, DAY).bitwiseAND(1) == 1
        )
        .unpivot(
            [ZONE_COL, "is_odd_day", "is_failing"], condition_cols, "condition", "level"
        )
        .groupBy(ZONE_COL, "condition", "level")
        .agg(
            F.count_if(is_odd_day).alias("n_odd"),
            F.count_if(is_odd_day & is_failing).alias("n_failing_odd"),
            F.count_if(~is_odd_day).alias("n_even"),
            F.count_if(~is_odd_day & is_failing).alias("n_failing_even"),
        )
    )
    odd_error, odd_baseline_error = _holdout_errors(train="even", test="odd")
    even_error, even_baseline_error = _holdout_errors(train="odd", test="even")
    level_errors = level_counts.withColumns(
        {
            "n": F.col("n_odd") + F.col("n_even"),
            "n_failing": F.col("n_failing_odd") + F.col("n_failing_even"),
            "error": odd_error + even_error,
            "naive_error": odd_baseline_error + even_baseline_error,
        }
    )
    risk = F.struct(percent("n_failing", "n").alias("pct"), "n", "level")
    skill = F.coalesce(
        1 - F.try_divide(F.sum("error"), F.sum("naive_error")), F.lit(0.0)
    )
    summary = level_errors.groupBy(ZONE_COL, "condition").agg(
        # Round to nine decimals so that floating-point summation order cannot break ties.
        F.round(skill, 9).alias("skill"),
        F.sum("n").alias("n_mtus"),
        percent(F.sum("n_failing"), F.sum("n")).alias("pct_failing"),
        F.max(risk)["level"].alias("riskiest_level"),
        F.max(risk)["n"].alias("n_mtus_at_level"),
        F.max(risk)["pct"].alias("pct_failing_at_level"),
    )
    rank_window = Window.partitionBy(ZONE_COL).orderBy(F.desc("skill"), "condition")
    return summary.filter(F.col("pct_failing") > 0).select(
        ZONE_COL,
        F.row_number().over(rank_window).alias("condition_rank"),
        *summary.drop(ZONE_COL).columns,
    )


def _holdout_errors(train: str, test: str) -> tuple[Column, Column]:
    """Return each level's squared error on the `test` fold, for its own rate and the zone baseline."""
    condition_window = Window.partitionBy(ZONE_COL, "condition")
    n = F.col(f"n_{train}")
    n_failing = F.col(f"n_failing_{train}")
    zone_rate = (F.sum(n_failing).over(condition_window) + 1) / (
        F.sum(n).over(condition_window) + 2
    )
    level_rate = (n_failing + _LEVEL_PRIOR_WEIGHT * zone_rate) / (
        n + _LEVEL_PRIOR_WEIGHT
    )

    def sum_squared_errors(rate: Column) -> Column:
        n_failing_test = F.col(f"n_failing_{test}")
        return (
            n_failing_test * (1 - rate) ** 2
            + (F.col(f"n_{test}") - n_failing_test) * rate**2
        )

    return sum_squared_errors(level_rate), sum_squared_errors(zone_rate)


def _compute_grid_state(constraints: DataFrame) -> DataFrame:
    branches = select_keyed_branches(constraints)
    fmax = F.col("fmax")
    in_service = is_finite(fmax) & (fmax > 0)
    mean_ratings = (
        branches.filter(in_service)
        .groupBy(CONSTRAINT_KEY)
        .agg(F.avg(fmax).alias("usual_fmax"))
    )
    is_derated = in_service & (fmax < _DERATING_THRESHOLD * F.col("usual_fmax"))
    ratio = F.when(has_valid_margin(), margin_ratio())
    states = materialize(
        lookup_join(branches, mean_ratings, CONSTRAINT_KEY, "left")
        .groupBy(ZONE_MTU_KEY)
        .agg(
            below_threshold(F.min(ratio)).alias("is_failing"),
            F.min(F.when(is_derated, ratio))
            .eqNullSafe(F.min(ratio))
            .alias("is_worst_derated"),
            F.count_if(fmax == 0).alias("n_out"),
            F.count("*").alias("n_rows"),
        )
        .filter(F.isnotnull("is_failing"))
    )
    outage_rates = states.groupBy(ZONE_COL).agg(
        (F.sum("n_out") / F.sum("n_rows")).alias("usual_share")
    )
    return lookup_join(states, outage_rates, [ZONE_COL], spread_by=TIME_COL).withColumn(
        "has_more_outages", F.col("n_out") / F.col("n_rows") > F.col("usual_share")
    )


def _categorize_prices(prices: DataFrame) -> DataFrame:
    prices = materialize(prices.select(*ZONE_MTU_KEY, "price"))
    zone_stats = prices.groupBy(ZONE_COL).agg(
        F.avg("price").alias("mean"),
        (_PRICE_DEVIATION_THRESHOLD * F.stddev_pop("price")).alias("leeway"),
    )
    deviation = F.col("price") - F.col("mean")
    threshold = F.col("leeway")
    level = (
        F.when(deviation > threshold, "high")
        .when(deviation < -threshold, "low")
        .otherwise("usual")
    )
    with_stats = lookup_join(prices, zone_stats, [ZONE_COL], spread_by=TIME_COL)
    return with_stats.select(*ZONE_MTU_KEY, level.alias("price_level"))


def _categorize_link_flows(exports: DataFrame) -> DataFrame:
    flows = select_forecasts(exports).filter(is_finite("forecasted_flow"))
    mean_flow = F.avg("forecasted_flow")
    direction = (
        F.when(mean_flow > 0, "export").when(mean_flow < 0, "import").otherwise("idle")
    )
    level = F.concat_ws(
        " ", F.when(F.abs(mean_flow) > _HIGH_FLOW_THRESHOLD, "strong"), direction
    )
    return flows.groupBy(as_utc(flows, "datetime_utc").alias(TIME_COL)).agg(
        level.alias("link_flow")
    )
