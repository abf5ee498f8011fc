"""Corpus-wide grouping operations that tolerate heavy key skew."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.operators.components import connected_components_single_graph
from gridmargin.operators.skew import lookup_join
from gridmargin.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage and let Spark clean up its shuffle files.

    This limits a job's peak disk usage to that of its largest step, not the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def find_unique_key_positions(
    df: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Collect each `position` with a globally unique key into `output_col`, grouped by `doc_id`.

    Finding unique keys rather than duplicates avoids a join back to the input: a unique key's
    aggregate identifies its only row, and hot keys are partially aggregated before the shuffle.
    """
    return store(
        df.groupBy(keys)
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("position").alias("position"),
        )
        .filter(F.col("n") == 1)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias(output_col))
    )


def split_skewed_groups(
    df: DataFrame,
    key: str,
    is_skewed: Column,
    refinements: Iterable[Callable[[DataFrame], DataFrame]],
    spread_by: Column | str,
) -> DataFrame:
    """Split skewed groups using finer-grained keys until none remain or `refinements` run out.

    `is_skewed` is an aggregate expression evaluated per group. Each refinement receives the rows
    of groups that are still skewed, and must ensure that rows needing comparison still share a key.
    """
    unskewed_dfs = []
    for refine in refinements:
        skew_flags = df.groupBy(key).agg(is_skewed.alias("is_crowded"))
        hot_keys = store(skew_flags.filter("is_crowded").select(key))
        if hot_keys.isEmpty():
            break
        unskewed_dfs.append(lookup_join(df, hot_keys, [key], "left_anti", spread_by))
        df = store(refine(lookup_join(df, hot_keys, [key], "left_semi", spread_by)))
    return reduce(DataFrame.unionByName, unskewed_dfs, df)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the (`a`, `b`) edge list with the smallest node in its `component`."""
    return store(connected_components_single_graph(edges, "a", "b"))
