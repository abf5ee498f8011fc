"""Connected components of many graphs at once, such as one per MTU.

Graphs that fit in one task are labelled in memory, in batches, after a single shuffle. Larger
graphs use iterative joins with the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gridmargin.operators import skew
from gridmargin.operators.frames import alias_columns, explode_structs, make_struct
from gridmargin.storage.scratch import materialize


def connected_components(
    edges: DataFrame, graph_keys: list[str], src_col: str, dst_col: str
) -> DataFrame:
    """Label each `node` of each graph with its `component`: the smallest node connected to it.

    `edges` holds undirected edges between the non-null nodes in `src_col` and `dst_col`.
    `graph_keys` identifies each edge's graph. Duplicate edges and self-loops are allowed.
    """
    normalized = _normalize_edges(edges, graph_keys, src_col, dst_col)
    regular, oversized = skew.split_oversized_groups(
        normalized, graph_keys, spread_by=F.struct("low", "high")
    )
    labels = _label_with_numpy(regular, graph_keys, normalized.count())
    return (
        labels
        if oversized is None
        else labels.unionByName(_label_with_joins(oversized, graph_keys))
    )


def connected_components_single_graph(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Compute the connected components of a single graph, using joins regardless of its size."""
    return _label_with_joins(_normalize_edges(edges, [], src_col, dst_col), [])


def _normalize_edges(
    edges: DataFrame, graph_keys: list[str], src_col: str, dst_col: str
) -> DataFrame:
    endpoints = [
        F.least(src_col, dst_col).alias("low"),
        F.greatest(src_col, dst_col).alias("high"),
    ]
    return materialize(edges.select(*graph_keys, *endpoints).distinct())


def _label_with_numpy(
    edges: DataFrame, graph_keys: list[str], n_edges: int
) -> DataFrame:
    """Hash whole graphs into buckets of bounded size and label each bucket with NumPy."""
    schema = edges.select(
        *graph_keys, *alias_columns(node=F.col("low"), component=F.col("low"))
    ).schema
    arrow_schema = to_arrow_schema(schema)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_bucket(bucket: pa.Table) -> pa.Table:
        endpoints = pa.concat_tables(
            pa.table(
                [*bucket.select(graph_keys).columns, bucket[endpoint]],
                [*graph_keys, "node"],
            )
            for endpoint in ("low", "high")
        )
        sort_keys = [(name, "ascending") for name in endpoints.column_names]
        sort_indices = pc.sort_indices(endpoints, sort_keys).to_numpy()
        endpoints = endpoints.take(sort_indices)
        change_masks = [
            pc.not_equal(column[1:], column[:-1]).to_numpy()
            for column in endpoints.columns
        ]
        is_new_node = np.append(True, np.any(change_masks, axis=0))
        node_ids = np.empty(len(endpoints), np.int64)
        node_ids[sort_indices] = np.cumsum(is_new_node) - 1
        nodes = endpoints.filter(is_new_node)

        # Union-find: merge each root into its smallest adjacent root, then compress paths.
        low, high = np.split(node_ids, 2)
        root = np.arange(len(nodes))
        while (is_unmerged := root[low] != root[high]).any():
            low = root[low[is_unmerged]]
            high = root[high[is_unmerged]]
            np.minimum.at(root, np.maximum(low, high), np.minimum(low, high))
            while (root != root[root]).any():
                root = root[root]
        return nodes.append_column("component", nodes["node"].take(root)).cast(
            arrow_schema
        )

    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(4 * parallelism, math.ceil(n_edges / skew.MAX_GROUP_ROWS))
    return (
        edges.withColumn("_bucket", F.pmod(F.xxhash64(*graph_keys), F.lit(n_buckets)))
        .groupBy("_bucket")
        .applyInArrow(label_bucket, schema)
    )


def _label_with_joins(edges: DataFrame, graph_keys: list[str]) -> DataFrame:
    """Label nodes by relinking edges until each component is a star rooted at its smallest node."""
    nodes = edges.select(
        *graph_keys, F.explode(F.array("low", "high")).alias("node")
    ).distinct()
    star_edges = edges.where(F.col("low") != F.col("high"))
    while not _is_star_forest(star_edges, graph_keys):
        star_edges = materialize(
            _small_star(materialize(_large_star(star_edges, graph_keys)), graph_keys)
        )
    roots = star_edges.withColumnRenamed("high", "node")
    return nodes.join(roots, [*graph_keys, "node"], "left").select(
        *graph_keys, "node", F.coalesce("low", "node").alias("component")
    )


def _find_min_neighbours(edges: DataFrame, graph_keys: list[str]) -> DataFrame:
    return materialize(
        edges.groupBy(*graph_keys, "high").agg(F.min("low").alias("smallest"))
    )


def _large_star(edges: DataFrame, graph_keys: list[str]) -> DataFrame:
    """Relink each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges, graph_keys).withColumnRenamed(
        "high", "low"
    )
    joined = skew.lookup_join(
        edges, min_neighbours, [*graph_keys, "low"], "left", spread_by="high"
    )
    return joined.select(
        *graph_keys, F.coalesce("smallest", "low").alias("low"), "high"
    ).distinct()


def _small_star(edges: DataFrame, graph_keys: list[str]) -> DataFrame:
    """Relink each node's smaller neighbours, and the node itself, to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges, graph_keys)
    joined = skew.lookup_join(
        edges, min_neighbours, [*graph_keys, "high"], spread_by="low"
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        *graph_keys, F.col("smallest").alias("low"), new_high.alias("high")
    ).distinct()


def _is_star_forest(edges: DataFrame, graph_keys: list[str]) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = [
        make_struct(node=F.col("low"), is_leaf=False),
        make_struct(node=F.col("high"), is_leaf=True),
    ]
    return (
        edges.select(*graph_keys, explode_structs(endpoints))
        .groupBy(*graph_keys, "node")
        .agg((F.bool_or("is_leaf") & (F.count("*") > 1)).alias("is_tangled"))
        .where("is_tangled")
        .isEmpty()
    )
