"""Column expressions that check margins and scores against the compliance target."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmargin.functions.numbers import is_finite, percent
from gridmargin.rules import TARGET_RATIO


def meets_threshold(value: Column | str, threshold: float = TARGET_RATIO) -> Column:
    """Check whether a margin or score is at or above the threshold. Return null for null input."""
    return (F.col(value) if isinstance(value, str) else value) >= threshold


def below_threshold(value: Column | str, threshold: float = TARGET_RATIO) -> Column:
    """Check whether a margin or score is below the threshold. Return null for null input."""
    return ~meets_threshold(value, threshold)


def is_binding(shadow_price: str = "shadow_price") -> Column:
    """Check whether a constraint is binding, i.e. its shadow price is finite and positive."""
    return (is_finite(shadow_price) & (F.col(shadow_price) > 0)).eqNullSafe(True)


def becomes_compliant(before: Column | str, after: Column | str) -> Column:
    """Check whether `before` is below the target and `after` meets it."""
    return below_threshold(before) & meets_threshold(after)


def verdict_change(before: str, after: str) -> Column:
    """Classify the change in compliance between two scores, either of which may be null."""
    return (
        F.when(F.isnull(before) & F.isnotnull(after), "added")
        .when(F.isnotnull(before) & F.isnull(after), "removed")
        .when(becomes_compliant(before, after), "gained")
        .when(becomes_compliant(after, before), "lost")
        .otherwise("same")
    )


def compliant_constraint_share(n_failing_rows: str, n_names: str = "n_cnecs") -> Column:
    """Compute the compliant share of constraints: (distinct names - failing rows) / distinct names.

    Failing rows are not deduplicated, so the share can be negative.
    """
    return F.try_divide(F.col(n_names) - F.col(n_failing_rows), n_names)


def rate_aggregates(
    score: Column | str = "score", threshold: float = TARGET_RATIO
) -> list[Column]:
    """Build the `n_mtus`, `n_compliant_mtus` and `pct_compliant` aggregates over one score per MTU.

    Null scores are ignored. The percentage is null if there are no scores.
    """
    n_mtus = F.count(score)
    n_compliant = F.count_if(meets_threshold(score, threshold))
    return [
        n_mtus.alias("n_mtus"),
        n_compliant.alias("n_compliant_mtus"),
        percent(n_compliant, n_mtus).alias("pct_compliant"),
    ]
