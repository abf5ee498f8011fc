"""Find 64-bit fingerprints within a Hamming distance by joining on pigeonhole blocks.

If the bits are split into `max_distance + 1` blocks, any two fingerprints within that distance
match exactly on at least one block. This holds for any split, so a skewed bucket can be split again
on different bits without losing a pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.arrays import (
    hamming_distance,
    mix64,
    find_runs,
    build_spanning_forest,
)
from gridmargin.llm.grouping import split_skewed_groups
from gridmargin.llm.tasks import Columns, map_groups

# Maximum number of fingerprints compared pairwise within a bucket.
MAX_BUCKET_FINGERPRINTS = 1024


def block_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Return enough close pairs `a`, `b` of distinct fingerprints to preserve connectivity."""
    n_blocks = max_distance + 1

    def assign_buckets(level: int, df: DataFrame) -> DataFrame:
        blocks = F.array(
            *(
                F.lit(block).cast("long")
                for block in _build_block_masks(level, n_blocks)
            )
        )
        mask = F.col("mask").bitwiseOR(F.col("block"))
        bucket = F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask))
        return df.withColumn("block", F.explode(blocks)).select(
            "fingerprint", mask.alias("mask"), bucket.alias("bucket")
        )

    # Each level fixes some of the free bits. After this many, too few remain to fill a bucket.
    n_levels = 3 * n_blocks
    buckets = split_skewed_groups(
        assign_buckets(
            0, prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
        ),
        "bucket",
        F.count("*") > MAX_BUCKET_FINGERPRINTS,
        [
            lambda df, level=level: assign_buckets(level, df).distinct()
            for level in range(1, n_levels)
        ],
        spread_by="fingerprint",
    )
    kernel = partial(_find_close_fingerprints, max_distance)
    return map_groups(
        buckets, "bucket", kernel, "a long, b long", 8 * MAX_BUCKET_FINGERPRINTS
    )


def _build_block_masks(level: int, n_blocks: int) -> list[int]:
    """Return masks that partition the 64 bits evenly, using a different permutation per level."""
    bits = np.argsort(mix64(np.arange(64 * level, 64 * (level + 1), dtype=np.uint64)))
    return [
        int(np.bitwise_or.reduce(1 << bits[block::n_blocks]))
        for block in range(n_blocks)
    ]


def _find_close_fingerprints(
    max_distance: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    buckets = batch["bucket"].to_numpy()
    hashes = batch["fingerprint"].to_numpy()
    left, right = [hashes[:0]], [hashes[:0]]
    for shift in range(1, find_runs(buckets)[1].max()):
        matches = np.flatnonzero(
            hamming_distance(hashes[:-shift], hashes[shift:]) <= max_distance
        )
        matches = matches[buckets[matches] == buckets[matches + shift]]
        left.append(hashes[matches])
        right.append(hashes[matches + shift])
    links = build_spanning_forest(np.concatenate(left), np.concatenate(right))
    yield {"a": np.minimum(*links), "b": np.maximum(*links)}
