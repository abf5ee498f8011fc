"""Shuffles whose number of tasks follows the input, so that a task's share does not grow."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridmargin.functions.times import DAY, period_index
from gridmargin.schema import TIME_COL

# Long names recur every hour, so a row is some 25 times larger in memory than in Parquet.
FILE_BYTES_PER_TASK = 4 * 2**20

DAY_KEY = "_day"


def is_large(rows: DataFrame) -> bool:
    """Whether `rows` come from more data than a task should sort or aggregate. Starts no job."""
    return _estimate_input_bytes(rows) > 2 * FILE_BYTES_PER_TASK


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shuffle `rows` by `keys`, into more tasks the larger the files that they come from."""
    if not is_large(rows):
        return rows.repartition(*keys)
    n_tasks = math.ceil(_estimate_input_bytes(rows) / FILE_BYTES_PER_TASK)
    return rows.repartition(
        max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def repartition_by_day(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """The rows, and keys that form the same groups as `keys`. Both may have gained `DAY_KEY`.

    Groups within one MTU are many and small. Reducing them before the shuffle saves little, and
    makes a task hold all that it has read. So large inputs are shuffled first, a day at a time,
    which keeps recurring names together and so compresses well. Other groups are left alone.
    """
    if TIME_COL not in keys or not is_large(rows):
        return rows, list(keys)
    daily = [*(key for key in keys if key != TIME_COL), DAY_KEY]
    day = period_index(rows[TIME_COL].try_cast("timestamp"), DAY)
    return spread(rows.withColumn(DAY_KEY, day), daily), [*daily, TIME_COL]


def _estimate_input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        one.relation().sizeInBytes()
        for one in sources
        if one.nodeName() == "LogicalRelation"
    )
    # A source that does not know its size reports the largest number.
    return sum(size for size in sizes if size < 2**63 - 1)
