"""Exact counts of distinct constraint names per MTU, without shuffling every row.

A name is normally published once per MTU, so `count_distinct` gains nothing from partial
aggregation and shuffles every row, including its long name. Since the same names recur every
hour, each task instead encodes a name's hours as a bitmap and shuffles the name once per 64-hour
block. Duplicates set the same bit, so they are counted only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.functions import hour_sets
from gridmargin.functions.times import HOUR, add_microseconds
from gridmargin.operators.frames import alias_columns
from gridmargin.operators.spreading import spread
from gridmargin.schema import NAME_COL, TIME_COL


def aggregate_with_name_count(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Group by `keys` and MTU, computing `aggregates` and the distinct name count `n_cnecs`.

    Every row must have a non-null timestamp and name.
    """
    with_slots = rows.withColumns(
        {
            "_block": hour_sets.block_start(TIME_COL),
            "_slot": hour_sets.slot_in_block(TIME_COL),
        }
    )
    # Compute both the per-name slot bitmaps and the per-MTU aggregates in a single pass.
    partials = with_slots.groupingSets(
        [[*keys, NAME_COL, "_block"], [*keys, TIME_COL]],
        *keys,
        NAME_COL,
        "_block",
        TIME_COL,
    ).agg(
        hour_sets.slot_bitmap(F.col("_slot")).alias("_slots"),
        *alias_columns(**aggregates),
    )

    # Repartition by block before exploding the bitmaps, or each task would hold nearly every MTU.
    block = F.coalesce("_block", hour_sets.block_start(TIME_COL))
    partials = spread(partials.withColumn("_block", block), [*keys, "_block"])

    is_name_row = F.col("_is_name")
    all_slots = F.sequence(F.lit(0), F.lit(hour_sets.BLOCK_HOURS - 1))
    return (
        partials.withColumn("_is_name", F.isnull(TIME_COL))
        .withColumn("_slot", F.explode_outer(F.when(is_name_row, all_slots)))
        .filter(~is_name_row | hour_sets.has_slot("_slots", "_slot"))
        .withColumn(
            TIME_COL,
            F.coalesce(TIME_COL, add_microseconds("_block", F.col("_slot") * HOUR)),
        )
        .groupBy(*keys, "_block", TIME_COL)
        .agg(
            F.count_if(is_name_row).alias("n_cnecs"),
            *[
                F.max(F.when(~is_name_row, F.col(name))).alias(name)
                for name in aggregates
            ],
        )
        .drop("_block")
    )
