"""Bootstrap confidence intervals for compliance rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import percent
from gridmargin.functions.times import utc_day
from gridmargin.functions.verdicts import rate_aggregates
from gridmargin.schema import TIME_COL, ZONE_COL


def bootstrap_rate_intervals(
    scores: DataFrame, confidence: float = 0.95, n_resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute each zone's compliance rate and its bootstrap interval, `pct_low` to `pct_high`.

    Uses a block bootstrap over UTC days, because failures within a day are correlated. Each zone is
    aggregated to two counts per day, so its size is bounded by the number of days. Draws hash their
    position instead of using random numbers, so results are deterministic across retries and reruns.
    """
    daily_counts = scores.groupBy(ZONE_COL, utc_day(TIME_COL).alias("day")).agg(
        *rate_aggregates()
    )
    zone_stats = daily_counts.groupBy(ZONE_COL).agg(
        F.count("*").alias("n_days"),
        F.sum("n_mtus").alias("n_mtus"),
        percent(F.sum("n_compliant_mtus"), F.sum("n_mtus")).alias("pct_compliant"),
        F.sort_array(F.collect_list(F.struct("n_mtus", "n_compliant_mtus"))).alias(
            "days"
        ),
    )
    group_cols = [ZONE_COL, "n_days", "n_mtus", "pct_compliant"]

    # Repartition explicitly: Spark sizes tasks by bytes, but these small rows are compute-heavy.
    n_partitions = 2 * scores.sparkSession.sparkContext.defaultParallelism
    day_idx = F.pmod(F.xxhash64(F.lit(seed), "resample", "draw"), F.size("days")).cast(
        "int"
    )
    draws = (
        zone_stats.repartition(n_partitions, F.xxhash64(ZONE_COL))
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(n_resamples))))
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.size("days"))))
        .withColumn("day", F.col("days")[day_idx])
    )
    resampled_rates = draws.groupBy(*group_cols, "resample").agg(
        percent(F.sum("day.n_compliant_mtus"), F.sum("day.n_mtus")).alias("rate")
    )
    tail_prob = (1 - confidence) / 2
    bounds = F.percentile_approx("rate", [tail_prob, 1 - tail_prob], 10 * n_resamples)
    return resampled_rates.groupBy(group_cols).agg(
        bounds[0].alias("pct_low"), bounds[1].alias("pct_high")
    )
