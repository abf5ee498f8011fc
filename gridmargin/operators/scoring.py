"""Scoring methods that aggregate margin rows to one score per zone and MTU."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import safe_divide, nan_to_null, sum_if
from gridmargin.functions.verdicts import (
    meets_threshold,
    below_threshold,
    compliant_constraint_share,
)
from gridmargin.operators.margins import prepare_method_input
from gridmargin.operators.names import aggregate_with_name_count
from gridmargin.operators.spreading import repartition_by_day
from gridmargin.rules import HOME_ZONES, TARGET_RATIO, Zones
from gridmargin.schema import (
    MARGIN_COLUMNS,
    NAME_COL,
    ZONE_COL,
    ZONE_MTU_KEY,
    MarginColumns,
)


def score_by_min_ratio(margins: DataFrame) -> DataFrame:
    """Return the minimum ratio per zone and MTU as `score`. The input must already be cleaned."""
    return margins.groupBy(ZONE_MTU_KEY).agg(F.min("ratio").alias("score"))


def worst_constraint(
    margins: DataFrame, zones: Zones = None, columns: MarginColumns = MARGIN_COLUMNS
) -> DataFrame:
    """Return the name and `ratio` of the lowest margin per zone and MTU (worst-constraint method).

    Zone names are trimmed. Ties are broken by earliest load order, or by smallest name if the
    input has no load order column.
    """
    tiebreaker = columns.order if columns.order in margins.columns else NAME_COL
    rows = prepare_method_input(margins, zones, columns, trim_zone=True).filter(
        F.isnotnull("ratio")
    )
    worst_name = F.min_by(NAME_COL, F.struct("ratio", tiebreaker))
    rows, group_keys = repartition_by_day(rows, ZONE_MTU_KEY)
    return (
        rows.groupBy(group_keys)
        .agg(worst_name.alias(NAME_COL), F.min("ratio").alias("ratio"))
        .select(*ZONE_MTU_KEY, NAME_COL, F.col(NAME_COL).alias("worst_cnec"), "ratio")
    )


def compliant_share(
    margins: DataFrame,
    zones: Zones = HOME_ZONES,
    threshold: float = TARGET_RATIO,
    columns: MarginColumns = MARGIN_COLUMNS,
    by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Compute the share of compliant constraints per zone and MTU (constraint-hours method).

    `score` is (`n_cnecs` - `n_noncompliant`) / `n_cnecs`. `n_cnecs` counts distinct names while
    `n_noncompliant` counts rows, so duplicate noncompliant rows can make the score negative. Zone
    names are not trimmed. `by` adds grouping columns, and `copies` names a frequency weight column.
    """
    rows = prepare_method_input(margins, zones, columns).filter(F.isnotnull("ratio"))
    n_noncompliant = sum_if(below_threshold("ratio", threshold), copies or F.lit(1))
    counts = aggregate_with_name_count(
        rows, [*by, ZONE_COL], n_noncompliant=n_noncompliant
    )
    return counts.withColumn("score", compliant_constraint_share("n_noncompliant"))


def weighted_share(
    margins: DataFrame,
    zones: Zones = HOME_ZONES,
    threshold: float = TARGET_RATIO,
    columns: MarginColumns = MARGIN_COLUMNS,
) -> DataFrame:
    """Compute the share of offered capacity on compliant constraints per zone and MTU.

    This is the weighted method: each row's weight is `ram + aac`, with nulls treated as 0. Weights
    can be negative, so `score` can fall outside [0, 1]. A zero total gives a signed infinity, or
    null for 0/0. Zone names are not trimmed.
    """
    rows = prepare_method_input(margins, zones, columns, ("ratio", "ram", "aac"))
    weight = F.coalesce("ram", F.lit(0.0)) + F.coalesce("aac", F.lit(0.0))
    compliant = F.col("compliant_weight")
    noncompliant = F.col("noncompliant_weight")
    return (
        rows.filter(F.isnotnull("ratio"))
        .groupBy(ZONE_MTU_KEY)
        .agg(
            nan_to_null(sum_if(meets_threshold("ratio", threshold), weight)).alias(
                "compliant_weight"
            ),
            nan_to_null(sum_if(below_threshold("ratio", threshold), weight)).alias(
                "noncompliant_weight"
            ),
        )
        .withColumn("score", safe_divide(compliant, compliant + noncompliant))
    )
