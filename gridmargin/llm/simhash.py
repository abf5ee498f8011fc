"""Detect near-duplicate documents using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within a given Hamming distance share a variant within half that distance of both.
Each fingerprint therefore emits that ball of variants (2,081 for a distance of 3), and fingerprints
that collide on a variant are verified.

Variants are partitioned by bit prefix (the `stem` column). All variants of a fingerprint with the
same prefix are shuffled as one row and expanded afterwards, which greatly reduces shuffle size.
Prefixes shared by too many variants are extended. Fingerprints are deduplicated first, so few of
them share a complete variant, regardless of skew in the corpus.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.arrays import (
    hamming_distance,
    majority_bits,
    find_runs,
    build_spanning_forest,
)
from gridmargin.llm.corpus import select_texts_unique_by_id, exclude_documents
from gridmargin.llm.grouping import (
    find_connected_components,
    split_skewed_groups,
    store,
)
from gridmargin.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    to_utf8_bytes,
)
from gridmargin.operators.skew import salted_join

SHINGLE_SEED = 42

# Maximum number of variants that may share a prefix and therefore be sorted together.
MAX_STEM_VARIANTS = 2**20

_MIN_PREFIX_BITS = 10
_PREFIX_STEP_BITS = 12
_PREFIXES_PER_TASK = 2**21
_PREFIX_SCHEMA = (
    "fingerprint long, variant long, free_bits int, stem long, n_variants long"
)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents that are connected by fingerprints at most `max_distance` bits apart.

    Returns one row per document with its `fingerprint` (a signed 64-bit integer) and `component_id`
    (the smallest id in its group). Text is split on ASCII whitespace, and A to Z are lowercased.
    A text shorter than a shingle is treated as one shingle. Null and empty texts have fingerprint
    zero and are grouped like any other. Rows with a null id are dropped and the rest are
    deduplicated by id, as described in `corpus`.
    """
    kernel = partial(_compute_fingerprints, shingle_words)
    fingerprints = store(
        map_texts(
            select_texts_unique_by_id(docs), kernel, "doc_id long, fingerprint long"
        )
    )
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )

    components = find_connected_components(
        ball_links(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = components.join(distinct_fingerprints, "fingerprint")
    min_doc_ids = members.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    components_with_ids = salted_join(
        components, min_doc_ids, ["component"], spread_by="fingerprint"
    )
    groups = distinct_fingerprints.join(
        components_with_ids, "fingerprint", "left"
    ).select("fingerprint", F.coalesce("first_id", "doc_id").alias("component_id"))
    return salted_join(fingerprints, groups, ["fingerprint"], spread_by="doc_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, unchanged."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_documents(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def ball_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints at most `max_distance` bits apart.

    The edges are a subset of all such pairs that produces the same connected components.
    """
    radius = math.ceil(max_distance / 2)
    n_fingerprints = prints.count()
    n_variants = n_fingerprints * len(_bit_flip_masks(64, radius))
    prefix_bits = max(
        _MIN_PREFIX_BITS, (4 * n_variants // MAX_STEM_VARIANTS).bit_length()
    )

    def add_prefix_bits(n_bits: int, df: DataFrame) -> DataFrame:
        return map_partitions(
            df, partial(_extend_prefixes, radius, n_bits), _PREFIX_SCHEMA
        )

    # Each fingerprint is only a few bytes but expands to many rows, so size tasks by their output.
    n_tasks = (
        1
        + n_fingerprints
        * len(_bit_flip_masks(prefix_bits, radius))
        // _PREFIXES_PER_TASK
    )
    initial_variants = prints.repartition(n_tasks, "fingerprint").select(
        "fingerprint",
        F.col("fingerprint").alias("variant"),
        F.lit(64).alias("free_bits"),
    )
    prefixes = split_skewed_groups(
        store(add_prefix_bits(prefix_bits, initial_variants)),
        "stem",
        F.sum("n_variants") > MAX_STEM_VARIANTS,
        repeat(
            partial(add_prefix_bits, _PREFIX_STEP_BITS),
            math.ceil((64 - prefix_bits) / _PREFIX_STEP_BITS),
        ),
        spread_by="fingerprint",
    )
    kernel = partial(_verify_collisions, radius, max_distance)
    return map_groups(
        prefixes, "stem", kernel, "a long, b long", MAX_STEM_VARIANTS // 8, "n_variants"
    )


def _compute_fingerprints(
    shingle_words: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    hashes = []
    for text in to_utf8_bytes(batch["text"]):
        words = text.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words))))
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)
        )
        hashes.append(np.fromiter(digests, np.uint64))
    counts = np.array([len(doc_hashes) for doc_hashes in hashes])
    yield {
        "doc_id": batch["doc_id"],
        "fingerprint": majority_bits(np.concatenate(hashes), counts),
    }


@cache
def _bit_flip_masks(n_bits: int, radius: int) -> np.ndarray:
    """Return all masks with at most `radius` of the lowest `n_bits` bits set."""
    bits = [1 << bit for bit in range(n_bits)]
    masks = [
        sum(set_bits)
        for size in range(radius + 1)
        for set_bits in combinations(bits, size)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _group_partial_variants(
    radius: int, batch: pa.RecordBatch
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Group rows by free bits and remaining flips; yield both with the fingerprints and variants."""
    fingerprints, variants, free_bits = (
        batch[name].to_numpy() for name in ("fingerprint", "variant", "free_bits")
    )
    remaining_flips = radius - hamming_distance(fingerprints, variants)
    for n_free_bits in np.unique(free_bits).tolist():
        for flips in range(radius + 1):
            in_group = (free_bits == n_free_bits) & (remaining_flips == flips)
            yield n_free_bits, flips, fingerprints[in_group], variants[in_group]


def _extend_prefixes(
    radius: int, n_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Extend each row's prefix by `n_bits`, yielding every extension within the Hamming radius."""
    for batch in batches:
        for (
            n_free_bits,
            remaining_flips,
            fingerprints,
            variants,
        ) in _group_partial_variants(radius, batch):
            remaining_bits = max(0, n_free_bits - n_bits)
            masks = (
                _bit_flip_masks(n_free_bits - remaining_bits, remaining_flips)
                << remaining_bits
            )
            ball_sizes = np.array(
                [
                    len(_bit_flip_masks(remaining_bits, flips))
                    for flips in range(remaining_flips + 1)
                ]
            )
            variant_counts = ball_sizes[remaining_flips - hamming_distance(masks, 0)]
            chunk_size = max(1, 2**17 // len(masks))
            for start in range(0, len(fingerprints), chunk_size):
                extended_variants = variants[start : start + chunk_size, None] ^ masks
                yield {
                    "fingerprint": np.repeat(
                        fingerprints[start : start + chunk_size], len(masks)
                    ),
                    "variant": extended_variants.ravel(),
                    "free_bits": np.full(extended_variants.size, remaining_bits),
                    "stem": extended_variants.ravel()
                    >> remaining_bits
                    << remaining_bits,
                    "n_variants": np.tile(variant_counts, len(extended_variants)),
                }


def _verify_collisions(
    radius: int, max_distance: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Link colliding fingerprints to the one nearest their shared variant, if within `max_distance`.

    This preserves connectivity: a matching pair shares a variant within half the distance, rounded
    down, of one of the two, so the fingerprint nearest that variant matches all others sharing it.
    """
    variants, fingerprints = [], []
    for (
        n_free_bits,
        remaining_flips,
        group_fingerprints,
        partial_variants,
    ) in _group_partial_variants(radius, batch):
        masks = _bit_flip_masks(n_free_bits, remaining_flips)
        variants.append((partial_variants[:, None] ^ masks).ravel())
        fingerprints.append(np.repeat(group_fingerprints, len(masks)))
    variants = np.concatenate(variants)
    fingerprints = np.concatenate(fingerprints)

    order = np.argsort(variants)
    duplicate_idx = np.flatnonzero(np.diff(variants[order]) == 0)
    collision_idx = order[np.union1d(duplicate_idx, duplicate_idx + 1)]
    variants = variants[collision_idx]
    fingerprints = fingerprints[collision_idx]

    fingerprints = fingerprints[
        np.lexsort((fingerprints, hamming_distance(variants, fingerprints), variants))
    ]
    starts, sizes = find_runs(variants)
    nearest = np.repeat(fingerprints[starts], sizes)
    is_match = hamming_distance(nearest, fingerprints) <= max_distance
    yield dict(
        zip("ab", build_spanning_forest(nearest[is_match], fingerprints[is_match]))
    )
