"""Pack documents into training sequences using best-two-fit bin packing.

The algorithm is from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
Document chunks are hash-partitioned into pools of a few tens of thousands, and each pool is packed
using only the chunk lengths. Every pool follows the length distribution of the corpus, so
partitioning wastes only about one sequence per pool.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.arrays import expand_lengths, lengths_to_offsets, find_runs
from gridmargin.llm.corpus import select_texts_unique_by_id
from gridmargin.llm.grouping import store
from gridmargin.llm.tasks import Columns, map_groups, map_partitions
from gridmargin.llm.tokens import TextEncoder, checksums

POOL_PIECES = 2**15


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, capacity: int = 2048, with_ids: bool = True
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, heuristically minimizing their count.

    Only documents longer than `capacity` are split, into full-size chunks and a remainder. Returns
    one row per chunk, keyed by `doc_id` and `piece`, with its `start` in the document, `length`,
    `ids_crc32`, `sequence_id`, `offset` in that sequence and, if `with_ids` is set, its token `ids`.

    Null or empty text yields one chunk containing only the end token. Chunks of equal length are
    assigned in key order, so the result does not depend on the partitioning. Rows with a null id
    are dropped and the rest are deduplicated by id (see `corpus`).
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    chunk_docs = partial(_chunk_documents, encoder, capacity)
    chunks_df = store(
        map_partitions(
            select_texts_unique_by_id(docs),
            chunk_docs,
            schema + ", ids array<int>" * with_ids,
        )
    )
    n_pools = max(1, math.ceil(chunks_df.count() / POOL_PIECES))
    pool_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_pools))
    assignments_df = map_groups(
        chunks_df.select(pool_id.alias("pool"), "doc_id", "piece", "length"),
        "pool",
        partial(_pack_pools, capacity),
        "doc_id long, piece int, sequence_id long, offset long",
        batch_load=POOL_PIECES,
    )
    metadata_columns = [name for name in chunks_df.columns if name != "ids"]
    return chunks_df.join(assignments_df, ["doc_id", "piece"]).select(
        *metadata_columns, "sequence_id", "offset", *["ids"] * with_ids
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack items into bins and return the item lengths in each bin.

    Each bin is filled greedily with the longest item that fits until none does. Its shortest item
    is then replaced by the best-fitting pair of unpacked items if that leaves less free space.
    """
    unpacked = _LengthMultiset(lengths)
    bins = []
    while unpacked.distinct:
        bin_items, free_space = [], capacity
        while length := unpacked.longest_within(free_space):
            bin_items.append(unpacked.take(length))
            free_space -= length
        # Swapping out a bin's only item gains nothing, as it would need its own bin later.
        if free_space and len(bin_items) > 1:
            pair = unpacked.tightest_pair(free_space + bin_items[-1])
            if sum(pair) > bin_items[-1]:
                unpacked.put_back(bin_items.pop())
                bin_items += map(unpacked.take, pair)
        bins.append(bin_items)
    return bins


class _LengthMultiset:
    """A multiset of positive lengths."""

    def __init__(self, lengths: np.ndarray):
        self._counts = np.bincount(lengths)
        self.distinct = np.flatnonzero(self._counts).tolist()

    def longest_within(self, free_space: int) -> int | None:
        n_fitting = bisect_right(self.distinct, free_space)
        return self.distinct[n_fitting - 1] if n_fitting else None

    def tightest_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum that fits in `free_space`, or an empty tuple.

        Ties go to the most balanced pair, which saves short lengths for small gaps.
        """
        available = np.flatnonzero(self._counts[:free_space])
        shorter = available[2 * available <= free_space][::-1]
        longer = available[
            np.searchsorted(available, free_space - shorter, "right") - 1
        ]
        sums = np.where(
            (shorter < longer) | (self._counts[shorter] > 1), shorter + longer, 0
        )
        if not sums.any():
            return ()
        return int(longer[sums.argmax()]), int(shorter[sums.argmax()])

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.distinct[bisect_left(self.distinct, length)]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.distinct, length)
        self._counts[length] += 1


def _chunk_documents(
    encoder: TextEncoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for doc_ids, token_ids in encoder.encode(batches):
        doc_indices, chunk_indices = expand_lengths(
            -(-token_ids.value_lengths().to_numpy() // capacity)
        )
        starts = token_ids.offsets.to_numpy()[doc_indices] + chunk_indices * capacity
        chunks = pa.ListArray.from_arrays(
            np.append(starts, len(token_ids.values)), token_ids.values
        )
        yield {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": chunks.value_lengths(),
            "ids_crc32": checksums(chunks),
            "ids": chunks,
        }


def _pack_pools(capacity: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    for start, size in zip(*find_runs(batch["pool"].to_numpy())):
        sort_keys = [(name, "ascending") for name in ("length", "doc_id", "piece")]
        pool = batch.slice(start, size).sort_by(sort_keys)
        bins = best_two_fit(pool["length"].to_numpy(), capacity)
        slot_lengths = np.concatenate(bins)
        slot_bins, rank_in_bin = expand_lengths(
            np.array([len(bin_items) for bin_items in bins])
        )
        slot_offsets = lengths_to_offsets(slot_lengths)[:-1]
        slots = np.argsort(slot_lengths, kind="stable")
        yield {
            "doc_id": pool["doc_id"],
            "piece": pool["piece"],
            "sequence_id": (pool["pool"].to_numpy() << 32) + slot_bins[slots],
            "offset": slot_offsets[slots] - slot_offsets[slots - rank_in_bin[slots]],
        }
