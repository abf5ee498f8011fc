"""Versioning of published constraint rows and their later revisions.

Both are normalized to a common schema and resolved to the latest version per key. Deletes are
kept as tombstones, so the result is the same even if revisions arrive out of order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import nan_to_null
from gridmargin.functions.text import trimmed
from gridmargin.operators.frames import alias_columns
from gridmargin.operators.margins import (
    has_valid_margin,
    has_complete_key,
    margin_ratio,
)
from gridmargin.operators.picks import top_n_per_group
from gridmargin.operators.scoring import score_by_min_ratio
from gridmargin.schema import NAME_COL, TIME_COL, ZONE_COL, require_columns

KEY_COLUMNS = [TIME_COL, ZONE_COL, NAME_COL]
VALUE_COLUMNS = (
    "tso",
    "cnec_type",
    "fmax",
    "ram",
    "aac",
    "shadow_price",
    "non_redundant",
)

_KEY_INPUTS = (TIME_COL, "bidding_zone_from", NAME_COL)
_NUMERIC_COLUMNS = ("fmax", "ram", "aac", "shadow_price")

PUBLISHED_INPUTS = ("row_id", *_KEY_INPUTS, *VALUE_COLUMNS)
REVISION_INPUTS = (
    "revision_id",
    "issued_at",
    "change_type",
    *_KEY_INPUTS,
    *VALUE_COLUMNS,
)

# Columns that order versions by recency, highest precedence first. Nulls rank lowest, so any
# revision supersedes a published row.
RECENCY_COLUMNS = ("issued_at", "revision_id", "row_id")


def revision_rejection_reason() -> Column:
    """Return the first rejection reason for a revision, or null if it is valid."""
    is_valid_change_type = (
        F.col("change_type").isin("UPSERT", "DELETE").eqNullSafe(True)
    )
    return F.when(~has_complete_key(), "incomplete_key").when(
        ~is_valid_change_type, "unknown_change_type"
    )


def constraints_to_versions(
    constraints: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert published rows with a complete key to versions, retaining the extra `keep` columns."""
    require_columns(constraints, [*PUBLISHED_INPUTS, *keep], "constraints")
    lineage = alias_columns(
        revision_id=F.lit(None).cast("long"),
        issued_at=F.lit(None).cast("timestamp"),
        withdrawn=F.lit(False),
    )
    return _to_versions(
        constraints.filter(has_complete_key()), [*lineage, "row_id", *keep]
    )


def revisions_to_versions(revisions: DataFrame) -> DataFrame:
    """Convert valid revisions to versions."""
    require_columns(revisions, REVISION_INPUTS, "revisions")
    lineage = alias_columns(
        withdrawn=F.col("change_type") == "DELETE", row_id=F.lit(None)
    )
    valid_revisions = revisions.filter(F.isnull(revision_rejection_reason()))
    return _to_versions(
        valid_revisions, [F.col("revision_id"), F.col("issued_at"), *lineage]
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each key, which may be a tombstone."""
    return top_n_per_group(
        versions, KEY_COLUMNS, [F.desc_nulls_last(name) for name in RECENCY_COLUMNS]
    )


def select_current_rows(latest_versions: DataFrame) -> DataFrame:
    """Drop tombstones and select the key, value and `revision_id` columns."""
    return latest_versions.filter(~F.col("withdrawn")).select(
        *KEY_COLUMNS, *VALUE_COLUMNS, "revision_id"
    )


def compute_current_scores(latest_versions: DataFrame) -> DataFrame:
    """Compute the worst-constraint score per zone and MTU from the current rows."""
    valid_rows = select_current_rows(latest_versions).filter(has_valid_margin())
    return score_by_min_ratio(valid_rows.withColumn("ratio", margin_ratio()))


def _to_versions(rows: DataFrame, lineage: Sequence[Column | str]) -> DataFrame:
    values = [
        nan_to_null(name).alias(name) if name in _NUMERIC_COLUMNS else name
        for name in VALUE_COLUMNS
    ]
    return rows.select(
        TIME_COL,
        trimmed("bidding_zone_from").alias(ZONE_COL),
        NAME_COL,
        *values,
        *lineage
    )
