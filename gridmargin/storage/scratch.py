"""Intermediate data in the cluster's shared checkpoint folder, which survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridmargin.storage import files

# Recomputing a plan with only these nodes costs no more than reading a materialized copy.
_SCAN_NODES = {
    "LogicalRelation",
    "LocalRelation",
    "Project",
    "Filter",
    "Generate",
    "Union",
}

_copies_in_scope: ContextVar[list[str] | None] = ContextVar(
    "copies_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A single-process session without one gets a temporary folder. On a cluster that would put each
    executor's files on its own disk, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="gridmargin-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, grouped by application ID for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/gridmargin-{app_id}/{label}-{uuid4().hex}"


def materialize(df: DataFrame, **parquet_options: str) -> DataFrame:
    """Write `df` to the shared folder and return a DataFrame that reads from the copy.

    This truncates the lineage, and Parquet gives downstream steps column pruning and accurate sizes
    for join planning. The copy is only cleaned up if it is created within `temporary_copies`.
    """
    path = new_scratch_path(df.sparkSession, "step")
    if (temp_paths := _copies_in_scope.get()) is not None:
        temp_paths.append(path)
    df.write.options(**parquet_options).parquet(path)
    return files.read_parquet(df.sparkSession, [path], df.schema)


def materialize_unless_scan(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse, unless its plan has only cheap nodes like scans and filters."""
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() not in _SCAN_NODES:
            return materialize(df)
        children = node.children()
        stack += [children.apply(index) for index in range(children.size())]
    return df


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the copies that `materialize` created within the block.

    DataFrames built in the block may depend on those copies, so write results out before exiting.
    """
    temp_paths: list[str] = []
    token = _copies_in_scope.set(temp_paths)
    try:
        yield
    finally:
        _copies_in_scope.reset(token)
        for path in temp_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
