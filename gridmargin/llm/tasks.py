"""Run NumPy kernels over DataFrames in batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmargin.llm.arrays import lengths_to_offsets, find_runs
from gridmargin.storage import files
from gridmargin.storage.scratch import new_scratch_path

# Kernels use a few dozen bytes of memory per byte of text, so batches this size fit in CPU cache.
TEXT_BATCH_BYTES = 2**18

# A kernel maps one batch to any number of batches, each a mapping from column name to values.
Columns = Mapping[str, object]
Kernel = Callable[[pa.RecordBatch], Iterable[Columns]]

_contexts_with_library = WeakSet()


def map_texts(
    df: DataFrame, kernel: Kernel, schema: str, column: str = "text"
) -> DataFrame:
    """Apply `kernel` to batches of whole rows with about `TEXT_BATCH_BYTES` in `column`."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_batches(batches, column):
            yield from kernel(batch)

    return map_partitions(df, process_partition, schema)


def text_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    n_bytes: int = TEXT_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `n_bytes` in `column` each. Longer rows are never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, length in zip(*find_runs(byte_offsets // n_bytes)):
            yield batch.slice(start, length)


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Kernel,
    schema: str,
    batch_load: int,
    weight_column: str | None = None,
) -> DataFrame:
    """Apply `kernel` to batches of whole groups, sorted by the integer `key`.

    Unlike `applyInArrow`, this passes many small groups in one call. `batch_load` is the target row
    count per batch, or the target sum of `weight_column` if given. The caller must bound group size.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            group_starts, _ = find_runs(buffer[key].to_numpy())
            cumulative_load = (
                lengths_to_offsets(buffer[weight_column].to_numpy())[group_starts]
                if weight_column
                else group_starts
            )
            batch_starts = group_starts[find_runs(cumulative_load // batch_load)[0]]
            for start, end in pairwise(batch_starts):
                yield from kernel(buffer.slice(start, end - start))
            buffer = buffer.slice(batch_starts[-1])
        if buffer is not None:
            yield from kernel(buffer)

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function from this package that yields columns keyed by name."""
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def to_int_arrays(lists: pa.Array) -> list[np.ndarray]:
    """Convert each row of a list column to a NumPy array, treating null lists as empty."""
    values = lists.flatten().to_numpy()
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, so they do not need it installed."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("gridmargin", resources.files("gridmargin"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{new_scratch_path(spark, 'library')}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    context.addPyFile(fs.makeQualified(hadoop_path).toString())
    _contexts_with_library.add(context)
