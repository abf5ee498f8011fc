"""Compliance rate and score distribution reports, built from per-MTU zone scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import as_number, percent
from gridmargin.functions.text import trimmed
from gridmargin.functions.times import as_utc
from gridmargin.functions.verdicts import meets_threshold, rate_aggregates
from gridmargin.operators.frames import make_struct
from gridmargin.operators.margins import filter_zones
from gridmargin.rules import HOME_ZONES, MARGIN_BANDS, TARGET_RATIO, Bands, Zones
from gridmargin.schema import (
    NAME_COL,
    TIME_COL,
    ZONE_COL,
    ZONE_MTU_KEY,
    require_columns,
)

# One column for each of the standard margin bands, lowest first.
BAND_COLUMNS = ("pct_below_20", "pct_20_to_50", "pct_50_to_70", "pct_from_70")


def compute_compliance_rate(
    scores: DataFrame,
    threshold: float = TARGET_RATIO,
    by: Sequence[str] = (),
    score: str = "score",
    zone: str = ZONE_COL,
    time: str = TIME_COL,
) -> DataFrame:
    """Compute each zone's compliance rate over the MTUs that have a score.

    An MTU with multiple rows is compliant if any row is. Zone names are not trimmed. `by` adds
    grouping columns.
    """
    max_scores = (
        _select_valid_scores(scores, score, zone, time)
        .groupBy(*by, *ZONE_MTU_KEY)
        .agg(F.max("score").alias("score"))
    )
    return max_scores.groupBy(*by, ZONE_COL).agg(*rate_aggregates("score", threshold))


def compute_band_distribution(
    scores: DataFrame,
    zones: Zones = HOME_ZONES,
    threshold: float | Sequence[float] = TARGET_RATIO,
    bands: Bands = MARGIN_BANDS,
    by: Sequence[str] = (),
    score: str = "score",
    zone: str = ZONE_COL,
    time: str = TIME_COL,
) -> DataFrame:
    """Count compliant and noncompliant rows per zone, threshold and band, as a percentage of MTUs.

    Zone names are trimmed, and empty bands are reported as zero. Band edges are independent of the
    threshold, so a band can contain both compliant and noncompliant rows. A score outside all
    bands, such as positive infinity, still counts toward the MTU total.
    """
    thresholds = threshold if isinstance(threshold, Sequence) else [threshold]
    rows = filter_zones(
        _select_valid_scores(scores, score, zone, time).withColumn(
            ZONE_COL, trimmed(ZONE_COL)
        ),
        zones,
    )

    def percent_of_mtus(condition: Column) -> Column:
        return percent(F.count_if(condition), F.count_distinct(TIME_COL))

    band_structs = [
        make_struct(
            threshold=float(cutoff),
            band_index=index,
            band=label,
            pct_compliant=percent_of_mtus(
                _score_in_range(low, high) & meets_threshold("score", cutoff)
            ),
            pct_noncompliant=percent_of_mtus(
                _score_in_range(low, high) & ~meets_threshold("score", cutoff)
            ),
        )
        for cutoff in thresholds
        for index, (label, (low, high)) in enumerate(
            zip(bands.labels, bands.ranges, strict=True)
        )
    ]
    return (
        rows.groupBy(*by, ZONE_COL)
        .agg(F.array(*band_structs).alias("cells"))
        .select(*by, ZONE_COL, F.inline_outer("cells"))
    )


def build_zone_report(scores: DataFrame, threshold: float = TARGET_RATIO) -> DataFrame:
    """Return one row per zone with its compliance rate and the percentage in each standard band.

    `scores` must have one row per zone and MTU.
    """
    band_shares = [
        percent(F.count_if(_score_in_range(low, high)), F.count("*")).alias(name)
        for name, (low, high) in zip(BAND_COLUMNS, MARGIN_BANDS.ranges, strict=True)
    ]
    rows = _select_valid_scores(scores, "score", ZONE_COL, TIME_COL)
    return rows.groupBy(ZONE_COL).agg(
        *rate_aggregates("score", threshold), *band_shares
    )


def band_index(score: str = "score", bands: Bands = MARGIN_BANDS) -> Column:
    """Return the zero-based band index of a score. The first and last bands are open-ended."""
    return sum((F.col(score) >= edge).cast("int") for edge in bands.edges[1:-1])


def sort_for_display(rows: DataFrame) -> DataFrame:
    """Sort by assessment, zone, time, name and band, skipping any missing columns.

    Operators return unsorted results to avoid a shuffle that downstream processing does not need.
    """
    keys = ("assessment", ZONE_COL, TIME_COL, NAME_COL, "band_index")
    sort_columns = [name for name in keys if name in rows.columns]
    return rows.orderBy(sort_columns) if sort_columns else rows


def _select_valid_scores(
    scores: DataFrame, score: str, zone: str, time: str
) -> DataFrame:
    require_columns(scores, [zone, time, score], "scores")
    typed_scores = scores.withColumns(
        {
            ZONE_COL: F.col(zone),
            TIME_COL: as_utc(scores, time),
            "score": as_number(scores, score),
        }
    )
    return typed_scores.filter(
        F.isnotnull(ZONE_COL) & F.isnotnull(TIME_COL) & F.isnotnull("score")
    )


def _score_in_range(low: float, high: float) -> Column:
    return (F.col("score") >= low) & (F.col("score") < high)
