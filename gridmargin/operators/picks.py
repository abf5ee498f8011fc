"""Top-N and latest-record selection per group, with bounded task sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.operators.spreading import DAY_KEY, repartition_by_day


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first `n` rows per group, adding a 1-based rank column if `rank` names one.

    Spark applies the `row_number` limit before and after the shuffle, so each task shuffles at
    most `n` rows per group regardless of group size. Groups within an MTU are partitioned with
    `repartition_by_day`.
    """
    df, keys = repartition_by_day(df, keys)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") <= n)
        .drop(DAY_KEY)
    )
    return (
        top_rows.withColumnRenamed("_position", rank)
        if rank
        else top_rows.drop("_position")
    )


def get_last_delivered(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return `value_cols` from the row with the highest `row_id` in each group.

    No sort is needed for numeric and boolean columns.
    """
    df, group_keys = repartition_by_day(df, keys)
    latest = df.groupBy(*group_keys).agg(
        *[F.max_by(name, "row_id").alias(name) for name in value_cols]
    )
    return latest.select(*keys, *value_cols)


def rank_top_items(
    df: DataFrame,
    group_col: str,
    item_col: str,
    measure_col: str,
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `n` items per group by `measure_col`, breaking ties by ascending item.

    `df` must have one row per group and item. The result adds a 1-based `rank` and `group_total`,
    the sum of the measure over all items in the group. The total is carried as an extra row that
    sorts first, so the input is scanned once and no task processes an entire group.
    """
    other_cols = [
        name for name in df.columns if name not in (group_col, item_col, measure_col)
    ]
    with_totals = df.groupingSets(
        [[group_col, item_col], [group_col]], group_col, item_col
    ).agg(
        F.grouping(item_col).alias("_is_total"),
        F.sum(measure_col).alias(measure_col),
        *[F.max(name).alias(name) for name in other_cols],
    )
    order_by = [F.desc("_is_total"), F.desc(measure_col), F.asc(item_col)]
    rank_window = Window.partitionBy(group_col).orderBy(*order_by)
    return (
        top_n_per_group(with_totals, [group_col], order_by, n + 1)
        .withColumn(rank, F.row_number().over(rank_window) - 1)
        .withColumn("group_total", F.first(measure_col).over(rank_window))
        .filter(F.col("_is_total") == 0)
        .drop("_is_total")
    )
