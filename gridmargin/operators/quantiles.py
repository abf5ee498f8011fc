"""Exact order statistics for groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.functions.numbers import integer_divide
from gridmargin.operators.skew import lookup_join
from gridmargin.storage.scratch import materialize

# Bucket resolution near zero, where margins are concentrated. Beyond 1, buckets widen on a log scale.
_BUCKETS_PER_UNIT = 1024


def compute_exact_quantiles(
    rows: DataFrame, keys: list[str], value: str, parts: int
) -> DataFrame:
    """Return the k-th smallest `value` and `n_values` for each group and `cut` from 1 to `parts`.

    k is `ceil(cut * n_values / parts)`, with no interpolation. Values must not be null. To avoid
    sorting an entire group, a histogram identifies the buckets that contain the target ranks.
    Only the distinct values in those buckets are sorted, separately for each bucket. `rows` is
    scanned twice.
    """
    bucketed = rows.select(*keys, value, _value_bucket(value).alias("_slice"))
    histogram = _with_running_count(
        bucketed.groupBy(*keys, "_slice").count(), keys, "_slice"
    )
    first_cut, last_cut = _cut_index_range(parts)
    target_buckets = materialize(
        histogram.withColumn("n_values", F.sum("count").over(Window.partitionBy(keys)))
        .filter(first_cut <= last_cut)
        .select(*keys, "_slice", "n_values", F.col("_before").alias("_before_slice"))
    )
    value_counts = bucketed.groupBy(*keys, "_slice", value).count()
    candidates = value_counts.join(target_buckets, [*keys, "_slice"])
    return (
        _with_running_count(candidates, [*keys, "_slice"], value)
        .withColumn("_before", F.col("_before") + F.col("_before_slice"))
        .filter(first_cut <= last_cut)
        .select(
            *keys,
            F.explode(F.sequence(first_cut, last_cut)).alias("cut"),
            "n_values",
            value
        )
    )


def with_rank(rows: DataFrame, keys: list[str], value: str, result: str) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a smaller value.

    Rows are ranked within their value bucket, then offset by the cumulative count of the lower
    buckets. `rows` is scanned twice.
    """
    bucketed = rows.withColumn("_slice", _value_bucket(value))
    histogram = _with_running_count(
        bucketed.groupBy(*keys, "_slice").count(), keys, "_slice"
    )
    rank_in_bucket = F.rank().over(Window.partitionBy(*keys, "_slice").orderBy(value))
    return bucketed.join(histogram, [*keys, "_slice"]).select(
        *rows.columns, (F.col("_before") + rank_in_bucket).alias(result)
    )


def with_sliced_median(
    rows: DataFrame, keys: list[str], value: str, result: str
) -> DataFrame:
    """Add each group's exact lower median and `n_values`, for groups too large for one task."""
    quantiles = compute_exact_quantiles(rows, keys, value, parts=2).filter(
        F.col("cut") == 1
    )
    medians = materialize(
        quantiles.select(*keys, "n_values", F.col(value).alias(result))
    )
    return lookup_join(rows.drop("n_values"), medians, keys)


def with_windowed_median(
    rows: DataFrame, keys: list[str], value: str, result: str
) -> DataFrame:
    """Add each group's exact lower median and `n_values`, for groups known to fit in one task."""
    ordered_window = Window.partitionBy(keys).orderBy(value)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_values = F.count("*").over(group_window)
    upper_half = F.when(
        2 * F.row_number().over(ordered_window) >= n_values, F.col(value)
    )
    return (
        rows.withColumns({"n_values": n_values, "_upper_half": upper_half})
        .withColumn(result, F.min("_upper_half").over(group_window))
        .drop("_upper_half")
    )


def _value_bucket(value: str) -> Column:
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_UNIT)


def _with_running_count(counts: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    running_count = F.sum("count").over(Window.partitionBy(keys).orderBy(order_by))
    return counts.withColumn("_before", running_count - F.col("count"))


def _cut_index_range(parts: int) -> tuple[Column, Column]:
    """Return the first and last cut index whose rank is in (`_before`, `_before + count`]."""
    n_preceding = F.col("_before")
    n_values = F.col("n_values")
    return (
        (integer_divide(n_preceding * parts, n_values) + 1).cast("int"),
        integer_divide((n_preceding + F.col("count")) * parts, n_values).cast("int"),
    )
