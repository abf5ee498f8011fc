"""Approximate aggregates using mergeable sketches, whose size is bounded regardless of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.times import utc_day, utc_month
from gridmargin.functions.verdicts import below_threshold
from gridmargin.operators.frames import explode_structs, make_struct
from gridmargin.schema import NAME_COL, TIME_COL, ZONE_COL

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The rank error of an approximate quantile is at most 1/1000 of the group's row count.
_QUANTILE_ACCURACY = 1000

# 2^14 HyperLogLog registers: 16 KB at most, and a standard error of 0.8%.
_LOG_REGISTERS = 14


def compute_monthly_quantiles(margins: DataFrame) -> DataFrame:
    """Compute approximate margin quantiles and exact count, min and max per zone and UTC month."""
    approx_quantiles = F.percentile_approx(
        "ratio", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return margins.groupBy(ZONE_COL, utc_month(TIME_COL).alias("month_start")).agg(
        F.count("*").alias("n_rows"),
        F.min("ratio").alias("min_ratio"),
        F.max("ratio").alias("max_ratio"),
        *[approx_quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def build_daily_failure_sketches(margins: DataFrame) -> DataFrame:
    """Count failing rows per operator and UTC day, with HLL sketches of their names and zone-MTUs."""
    # Hashing keeps rows narrow and ensures empty names are counted; sketches skip empty strings.
    failures = margins.filter(below_threshold("ratio") & F.isnotnull("tso")).select(
        "tso",
        utc_day(TIME_COL).alias("day_utc"),
        F.xxhash64(NAME_COL).alias("cnec"),
        F.xxhash64(ZONE_COL, TIME_COL).alias("zone_mtu"),
    )
    return failures.groupBy("tso", "day_utc").agg(
        F.count("*").alias("n_failing_rows"),
        F.hll_sketch_agg("cnec", _LOG_REGISTERS).alias("cnec_sketch"),
        F.hll_sketch_agg("zone_mtu", _LOG_REGISTERS).alias("zone_mtu_sketch"),
    )


def estimate_distinct_failures(daily_sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate each operator's distinct failing names and zone-MTUs by month and year."""
    periods = [
        make_struct(grain=grain, period_start=F.trunc("day_utc", grain))
        for grain in ("month", "year")
    ]
    return (
        daily_sketches.select("*", explode_structs(periods))
        .groupBy("tso", "grain", "period_start")
        .agg(
            F.sum("n_failing_rows").alias("n_failing_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("cnec_sketch")).alias("approx_cnecs"),
            F.hll_sketch_estimate(F.hll_union_agg("zone_mtu_sketch")).alias(
                "approx_zone_mtus"
            ),
        )
    )
