"""Time-series operators that partition by time block so that no task holds an entire series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.functions.times import period_index, offset_in_period, utc_month
from gridmargin.schema import TIME_COL


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    state: str,
    max_gap: int | None = None,
    lowest: Sequence[str] = (),
) -> DataFrame:
    """Collapse consecutive MTUs with the same non-null `state` into one row (gaps and islands).

    `rows` must have one row per key and MTU. A gap of more than `max_gap` microseconds also ends
    a run. The result has `first_mtu`, `last_mtu`, `n_mtus`, the minimum of each column in
    `lowest`, `previous_state`, and `next_mtu` (the start of the next run).

    Runs are first computed per month. Only a month's first and last runs can cross a month
    boundary, so only those are shuffled to a single task per key for merging.
    """
    single_mtu_runs = rows.select(
        *keys,
        state,
        *lowest,
        utc_month(TIME_COL).alias("_block"),
        F.col(TIME_COL).alias("first_mtu"),
        F.col(TIME_COL).alias("last_mtu"),
        F.lit(1).alias("n_mtus"),
        F.lit(None).cast(rows.schema[state].dataType).alias("previous_state"),
        F.lit(None).cast("timestamp").alias("next_mtu"),
    )
    monthly_runs = _merge_adjacent_runs(single_mtu_runs, keys, state, max_gap, lowest)
    is_interior = F.isnotnull("previous_state") & F.isnotnull("next_mtu")
    regrouped_runs = monthly_runs.withColumn(
        "_block", F.when(is_interior, F.col("_block"))
    )
    return _merge_adjacent_runs(regrouped_runs, keys, state, max_gap, lowest).drop(
        "_block"
    )


def _merge_adjacent_runs(
    runs: DataFrame,
    keys: Sequence[str],
    state: str,
    max_gap: int | None,
    lowest: Sequence[str],
) -> DataFrame:
    """Merge adjacent same-state runs in each block. A non-null `previous_state` starts a new run."""
    ordered_window = Window.partitionBy(*keys, "_block").orderBy("first_mtu")
    lagged_state = F.lag(state).over(ordered_window)
    is_continuation = F.isnull("previous_state") & (lagged_state == F.col(state))
    if max_gap is not None:
        gap = F.unix_micros("first_mtu") - F.unix_micros(
            F.lag("last_mtu").over(ordered_window)
        )
        is_continuation &= gap <= max_gap
    flagged_runs = runs.withColumns(
        {
            "_starts": F.when(is_continuation, 0).otherwise(1),
            "previous_state": F.coalesce("previous_state", lagged_state),
            "next_mtu": F.coalesce(
                "next_mtu", F.lead("first_mtu").over(ordered_window)
            ),
        }
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        flagged_runs.withColumn("_run", F.sum("_starts").over(running_window))
        .groupBy(*keys, "_block", "_run", state)
        .agg(
            *_interval_bounds(),
            F.sum("n_mtus").alias("n_mtus"),
            F.min_by("previous_state", "first_mtu").alias("previous_state"),
            F.max_by("next_mtu", "first_mtu").alias("next_mtu"),
            *[F.min(name).alias(name) for name in lowest],
        )
        .drop("_run")
    )


def with_rolling_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    window_micros: int,
    sums: Mapping[str, Column],
    minimums: Mapping[str, Column],
) -> DataFrame:
    """Add rolling sums and minimums over the `window_micros` up to and including each row's MTU.

    `rows` must have one row per key and MTU. Time is partitioned into blocks of one window length,
    so a trailing window is a prefix of the current block plus a suffix of the previous block. Both
    are running aggregates, one forward and one backward, so the cost per row does not grow with
    the window length.
    """
    is_original = F.col("_ahead") == 0
    offset = offset_in_period(TIME_COL, window_micros)
    # Replicate each row into the next block. The copy sorts before an original row with the same
    # offset, which excludes it from that row's window because it is exactly one window length older.
    replicated = rows.withColumn("_ahead", F.explode(F.lit([0, 1]))).withColumns(
        {
            "_block": period_index(TIME_COL, window_micros) + F.col("_ahead"),
            "_place": 2 * offset - F.col("_ahead"),
        }
    )
    block_window = Window.partitionBy(*keys, "_block")
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    forward_window = block_window.orderBy("_place").rowsBetween(*running_frame)
    backward_window = block_window.orderBy(F.desc("_place")).rowsBetween(*running_frame)

    aggregates = {}
    for name, value in sums.items():
        current = F.when(is_original, value).otherwise(0)
        previous = F.when(~is_original, value).otherwise(0)
        aggregates[name] = F.sum(current).over(forward_window) + F.sum(previous).over(
            backward_window
        )
    for name, value in minimums.items():
        current = F.when(is_original, value)
        previous = F.when(~is_original, value)
        aggregates[name] = F.least(
            F.min(current).over(forward_window), F.min(previous).over(backward_window)
        )
    return (
        replicated.withColumns(aggregates)
        .filter(is_original)
        .drop("_ahead", "_block", "_place")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge [`first_mtu`, `last_mtu`] intervals that overlap or are at most `max_gap` apart.

    `aggregates` combine the other columns and must preserve their names, as they are applied twice:
    within each month, then across months. After the first pass, a month's intervals are more than
    `max_gap` apart, so the time range bounds the number of rows per key that the second pass sorts.
    """
    monthly_intervals = intervals.withColumn("_block", utc_month("first_mtu"))
    merged = _merge_sorted_intervals(
        monthly_intervals, [*keys, "_block"], max_gap, aggregates
    )
    return _merge_sorted_intervals(merged, keys, max_gap, aggregates)


def _merge_sorted_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy("first_mtu")
    max_previous_end = F.max("last_mtu").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        F.unix_micros("first_mtu") - F.unix_micros(max_previous_end) <= max_gap
    )
    return (
        intervals.withColumn("_starts", F.when(is_continuation, 0).otherwise(1))
        .withColumn("_span", F.sum("_starts").over(ordered_window))
        .groupBy(*keys, "_span")
        .agg(*_interval_bounds(), *aggregates)
        .drop("_span")
    )


def _interval_bounds() -> list[Column]:
    return [F.min("first_mtu").alias("first_mtu"), F.max("last_mtu").alias("last_mtu")]
