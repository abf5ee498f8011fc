"""Break down zone results by constraint and physical line."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import canonical, is_finite, percent, sum_if
from gridmargin.functions.times import utc_day, utc_month
from gridmargin.functions.verdicts import is_binding, below_threshold
from gridmargin.operators.margins import select_keyed_branches
from gridmargin.operators.picks import (
    top_n_per_group,
    get_last_delivered,
    rank_top_items,
)
from gridmargin.operators.quantiles import with_sliced_median, with_windowed_median
from gridmargin.operators.series import collapse_runs
from gridmargin.operators.skew import split_oversized_groups
from gridmargin.rules import TARGET_RATIO
from gridmargin.schema import (
    CONSTRAINT_KEY,
    CONSTRAINT_MTU_KEY,
    NAME_COL,
    TIME_COL,
    ZONE_COL,
    ZONE_MTU_KEY,
)


def rank_by_limiting_frequency(margins: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` constraints per zone that most often had the lowest ratio in a failing MTU."""
    limiting = top_n_per_group(
        margins.filter(below_threshold("ratio")), ZONE_MTU_KEY, ["ratio", "row_id"]
    )
    counts = limiting.groupBy(CONSTRAINT_KEY).agg(
        F.count("*").alias("n_limiting_mtus"), F.min("ratio").alias("min_ratio")
    )
    return rank_top_items(
        counts, ZONE_COL, NAME_COL, "n_limiting_mtus", n, rank="cnec_rank"
    ).select(
        ZONE_COL,
        "cnec_rank",
        NAME_COL,
        "n_limiting_mtus",
        "min_ratio",
        percent("n_limiting_mtus", "group_total").alias("pct_of_failing_mtus"),
    )


def rank_by_shadow_price(margins: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` constraints per zone by total shadow price.

    Rows are deduplicated by constraint and MTU, keeping the last delivered.
    """
    totals = (
        get_last_delivered(margins, CONSTRAINT_MTU_KEY, ["ratio", "shadow_price"])
        .filter(is_binding())
        .groupBy(CONSTRAINT_KEY)
        .agg(
            F.count("*").alias("n_binding_mtus"),
            F.count_if(below_threshold("ratio")).alias("n_failing_mtus"),
            F.sum("shadow_price").alias("total_shadow_price"),
            F.max("shadow_price").alias("max_shadow_price"),
        )
    )
    return rank_top_items(
        totals, ZONE_COL, NAME_COL, "total_shadow_price", n, rank="cnec_rank"
    ).select(
        ZONE_COL,
        "cnec_rank",
        *totals.drop(ZONE_COL).columns,
        percent("total_shadow_price", "group_total").alias("pct_of_zone_total"),
    )


def build_monthly_scorecard(margins: DataFrame) -> DataFrame:
    """Compute monthly metrics per constraint, using the last delivered row for each MTU.

    The exact median is safe here: after deduplication, a group has at most one month of MTUs.
    """
    return (
        get_last_delivered(
            margins, CONSTRAINT_MTU_KEY, ["ratio", "shadow_price", "non_redundant"]
        )
        .groupBy(*CONSTRAINT_KEY, utc_month(TIME_COL).alias("month_start"))
        .agg(
            F.count("*").alias("n_mtus"),
            F.count_if(below_threshold("ratio")).alias("n_failing"),
            F.count_if(is_binding()).alias("n_binding"),
            F.count_if(is_binding() & below_threshold("ratio")).alias(
                "n_binding_failing"
            ),
            F.count_if("non_redundant").alias("n_non_redundant"),
            F.min("ratio").alias("min_ratio"),
            F.median("ratio").alias("median_ratio"),
        )
    )


def compute_daily_shortfall(margins: DataFrame) -> DataFrame:
    """Compute the MW shortfall from the target and its shadow-price value per zone and UTC day.

    Rows are deduplicated by constraint and MTU, keeping the last delivered.
    """
    has_shortfall = (F.col("fmax") > 0) & below_threshold("ratio")
    shortfall = F.when(
        has_shortfall, (TARGET_RATIO - F.col("ratio")) * F.col("fmax")
    ).otherwise(0.0)
    return (
        get_last_delivered(
            margins, CONSTRAINT_MTU_KEY, ["ratio", "fmax", "shadow_price"]
        )
        .groupBy(ZONE_COL, utc_day(TIME_COL).alias("day_utc"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(has_shortfall).alias("n_short_rows"),
            F.sum(shortfall).alias("total_shortfall_mw"),
            F.max(shortfall).alias("max_shortfall_mw"),
            sum_if(is_binding(), shortfall * F.col("shadow_price")).alias(
                "shortfall_value"
            ),
        )
    )


def compute_element_compliance(margins: DataFrame) -> DataFrame:
    """Return each physical line's worst-contingency compliance and its main failing constraint."""
    element_margins = margins.filter(F.isnotnull("cne_name"))
    cnec_counts = element_margins.groupBy("cne_name").agg(
        F.count_distinct(NAME_COL).alias("n_cnecs")
    )
    with_failing_cnec = element_margins.withColumn(
        "culprit", F.when(below_threshold("ratio"), F.col(NAME_COL))
    )
    limiting = top_n_per_group(
        with_failing_cnec, ["cne_name", TIME_COL], ["ratio", "row_id"]
    )

    n_mtus = F.sum("count")
    n_compliant = sum_if(F.isnull("culprit"), "count")
    frequency_sort_key = F.when(
        F.isnotnull("culprit"), F.struct(-F.col("count"), "culprit")
    )
    rates = (
        limiting.groupBy("cne_name", "culprit")
        .count()
        .groupBy("cne_name")
        .agg(
            n_mtus.alias("n_mtus"),
            n_compliant.alias("n_compliant_mtus"),
            percent(n_compliant, n_mtus).alias("pct_compliant"),
            F.min(frequency_sort_key)["culprit"].alias("main_failing_cnec"),
        )
    )
    return cnec_counts.join(rates, "cne_name")


def build_rating_history(constraints: DataFrame) -> DataFrame:
    """Build validity periods for each constraint's maximum flow, including outages (zero ratings).

    Uses the last delivered row for each MTU. Missing hours do not end a period.
    """
    rated = select_keyed_branches(constraints).filter(is_finite("fmax"))
    ratings = get_last_delivered(
        rated.withColumn("fmax", canonical("fmax")), CONSTRAINT_MTU_KEY, ["fmax"]
    )
    return collapse_runs(ratings, CONSTRAINT_KEY, "fmax").select(
        *CONSTRAINT_KEY,
        F.col("first_mtu").alias("valid_from"),
        F.col("next_mtu").alias("valid_to"),
        "fmax",
        F.col("previous_state").alias("previous_fmax"),
        "n_mtus",
    )


def find_margin_outliers(
    margins: DataFrame, factor: float = 10, min_rows: int = 24
) -> DataFrame:
    """Find rows more than `factor` median absolute deviations (MAD) from their constraint's median.

    Both medians are exact lower medians. Constraints with fewer than `min_rows` rows or a MAD of
    zero are skipped.
    """
    ratios = margins.select("row_id", *CONSTRAINT_MTU_KEY, "ratio")

    def detect_outliers(
        df: DataFrame, with_median: Callable[..., DataFrame]
    ) -> DataFrame:
        deviation, mad = F.col("deviation"), F.col("mad")
        return (
            df.transform(with_median, CONSTRAINT_KEY, "ratio", "median_ratio")
            .withColumn("deviation", F.abs(F.col("ratio") - F.col("median_ratio")))
            .transform(with_median, CONSTRAINT_KEY, "deviation", "mad")
            .filter(
                (F.col("n_values") >= min_rows) & (mad > 0) & (deviation > factor * mad)
            )
            .select(*ratios.columns, "median_ratio", "mad")
        )

    regular_groups, oversized_groups = split_oversized_groups(
        ratios, CONSTRAINT_KEY, spread_by="row_id"
    )
    outliers = detect_outliers(regular_groups, with_windowed_median)
    if oversized_groups is None:
        return outliers
    return outliers.unionByName(detect_outliers(oversized_groups, with_sliced_median))
