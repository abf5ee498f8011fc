"""Find repeated byte strings using the LCP interval tree of an enhanced suffix array.

The suffix array is built in independent blocks. Suffixes are partitioned by anchor (minimizer): the
substring with the smallest hash in their first `min_bytes` bytes. Suffixes with a common prefix of
that length have the same anchor, so each relevant interval and all its occurrences fall in one
block. Adjacent suffixes usually share an anchor and are shuffled together as a segment.

1. Count the anchors and filter out segments with a unique anchor, which cannot contain a repeat.
2. Deduplicate segments, so that a passage is sorted once regardless of how many copies it has.
3. In each block, sort the suffixes and scan the intervals for maximal repeats (`suffix_array`).
   Segments in oversized blocks are instead split with longer anchors and return to step 2.
4. Join each repeat back to every copy of the segments that contain it.

A repeat longer than a segment is found as a chain of overlapping fragments.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.llm import suffix_array
from gridmargin.llm.arrays import (
    SpanHasher,
    expand_lengths,
    find_gaps,
    merge_spans,
    lengths_to_offsets,
    sliding_min,
)
from gridmargin.llm.corpus import select_texts_unique_by_id
from gridmargin.llm.grouping import find_unique_key_positions, store
from gridmargin.llm.tasks import (
    Columns,
    to_int_arrays,
    map_groups,
    map_texts,
    to_utf8_bytes,
)
from gridmargin.operators.skew import lookup_join, salted_join

# Maximum number of distinct segments per suffix array block.
MAX_BLOCK_SEGMENTS = 500

_SEGMENT_KEY = ["anchor", "digest"]
_SEGMENTS_PER_BATCH = 50_000
_REPEAT_GROUP_KEY = ["first_doc_id", "first_start", "length"]


def remove_later_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove all but the first occurrence of every repeat of at least `min_bytes` UTF-8 bytes.

    The first occurrence has the smallest `doc_id`, then the smallest start. Occurrences may overlap
    but never cross documents, and all are detected on the original input.

    Returns one row per document with `n_bytes`, `n_removed`, the removed `spans` (byte offsets, end
    exclusive) and the remaining bytes in `kept`, which is binary because a span may end inside a
    character. Null and empty texts have zero bytes. Rows with a null id are dropped and the rest
    are deduplicated by id, as described in `corpus`.
    """
    texts = select_texts_unique_by_id(docs)
    is_first = (F.col("doc_id") == F.col("first_doc_id")) & (
        F.col("start") == F.col("first_start")
    )
    duplicate_spans = store(
        _find_occurrences(texts, min_bytes, with_nested=False)
        .filter(~is_first)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list("start").alias("starts"),
            F.collect_list(F.col("start") + F.col("length")).alias("ends"),
        )
    )
    return map_texts(
        texts.join(duplicate_spans, "doc_id", "left"),
        _remove_spans,
        "doc_id long, n_bytes long, n_removed long, "
        "spans array<struct<start: int, end: int>>, kept binary",
    )


def find_repeat_groups(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return one row per occurrence of each repeat of at least `min_bytes` bytes.

    Groups are keyed by `first_doc_id`, `first_start` and `length`; each row also has `n_occurrences`
    and the occurrence's `doc_id` and `start`. Fragments that occur at the same locations are merged,
    so a group extends as far as all its occurrences match. The exception is a repeat containing a
    more frequent one of at least `min_bytes`, which may be reported as the parts on either side.
    Null texts and null or duplicate ids are handled as in `remove_later_repeats`.
    """
    occurrences = _find_occurrences(
        select_texts_unique_by_id(docs), min_bytes, with_nested=True
    )
    occurrences = store(occurrences.drop(*_SEGMENT_KEY, "offset"))
    relative_position_hash = F.xxhash64("doc_id", F.col("start") - F.col("first_start"))
    fragments = occurrences.groupBy(_REPEAT_GROUP_KEY).agg(
        F.bit_xor(relative_position_hash).alias("places")
    )

    end = F.col("first_start") + F.col("length")
    window = Window.partitionBy("first_doc_id", "places").orderBy(
        "first_start", "length"
    )
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    chains = (
        fragments.withColumn("opens", F.col("first_start") > prev_max_end)
        .withColumn("chain", F.count_if("opens").over(window))
        .groupBy("first_doc_id", "places", "chain")
        .agg(
            F.min(F.struct("first_start", "length")).alias("head"),
            F.max(end).alias("end"),
        )
        .select("first_doc_id", "head.*", "end")
    )
    return salted_join(
        occurrences, chains, _REPEAT_GROUP_KEY, spread_by=F.struct("doc_id", "start")
    ).select(
        "first_doc_id",
        "first_start",
        (F.col("end") - F.col("first_start")).alias("length"),
        "n_occurrences",
        "doc_id",
        "start",
    )


def _find_occurrences(texts: DataFrame, min_bytes: int, with_nested: bool) -> DataFrame:
    """Find the occurrences of maximal repeats across all blocks.

    If `with_nested` is false, skip occurrences made redundant by an enclosing duplicate span.
    """
    if min_bytes < 3:
        raise ValueError("min_bytes must be at least 3")
    # An anchor of `min_bytes` spans its whole segment, so the last split leaves no oversized blocks.
    anchor_lengths = [2 * min_bytes // 5, min_bytes - min_bytes // 8, min_bytes]
    kernel = partial(_extract_anchors, min_bytes, anchor_lengths[0])
    anchors = map_texts(texts, kernel, "doc_id long, position int, anchor long")
    root_segments = texts.join(
        find_unique_key_positions(anchors, ["anchor"], "lone"), "doc_id", "left"
    ).select(
        *[F.lit(0).cast("long").alias(name) for name in (*_SEGMENT_KEY, "start")],
        "doc_id",
        F.lit(1).alias("copies"),
        F.col("text").alias("body"),
        "lone",
    )
    return _find_repeats(root_segments, min_bytes, anchor_lengths, with_nested)


def _find_repeats(
    parents: DataFrame, min_bytes: int, anchor_lengths: list[int], with_nested: bool
) -> DataFrame:
    """Find repeats in texts or segments, with their `offset` in each and position in its first copy."""
    anchor_bytes, *remaining_anchor_lengths = anchor_lengths
    position = F.struct("doc_id", "start")
    segments = map_texts(
        parents.select(*_SEGMENT_KEY, "doc_id", "start", "copies", "body", "lone"),
        partial(_extract_segments, min_bytes, anchor_bytes),
        "parent_anchor long, parent_digest long, parent_offset int, "
        "doc_id long, start long, copies long, anchor long, body binary",
        column="body",
    )
    segments = store(segments.withColumn("digest", F.xxhash64("body")))

    is_oversized = F.lit(bool(remaining_anchor_lengths)) & (
        F.count_distinct("digest") > MAX_BLOCK_SEGMENTS
    )
    oversized_blocks = store(
        segments.groupBy("anchor").agg(is_oversized.alias("crowded")).filter("crowded")
    )
    distinct_segments = store(
        lookup_join(segments, oversized_blocks, ["anchor"], "left", position)
        .groupBy(*_SEGMENT_KEY, "body", "crowded")
        .agg(F.sum("copies").alias("copies"), F.min(position).alias("first"))
        .select(*_SEGMENT_KEY, "body", "crowded", "copies", "first.*")
    )
    repeats = map_groups(
        distinct_segments.filter(F.isnull("crowded")),
        "anchor",
        partial(_find_block_repeats, min_bytes, with_nested),
        "anchor long, digest long, offset int, length int, n_occurrences long, "
        "first_doc_id long, first_start long",
        batch_load=MAX_BLOCK_SEGMENTS,
    )
    if not oversized_blocks.isEmpty():
        segments_to_split = distinct_segments.filter("crowded").withColumn(
            "lone", F.array().cast("array<int>")
        )
        child_repeats = _find_repeats(
            segments_to_split, min_bytes, remaining_anchor_lengths, with_nested
        )
        repeats = repeats.unionByName(child_repeats.drop("doc_id", "start"))

    return salted_join(
        segments.drop("body"), store(repeats), _SEGMENT_KEY, spread_by=position
    ).select(
        F.col("parent_anchor").alias("anchor"),
        F.col("parent_digest").alias("digest"),
        (F.col("parent_offset") + F.col("offset")).alias("offset"),
        *_REPEAT_GROUP_KEY,
        "n_occurrences",
        "doc_id",
        (F.col("start") + F.col("offset")).alias("start"),
    )


def _segment_bounds(
    texts: list[bytes], min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start, end and anchor of each suffix run sharing an anchor position."""
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    hashes = SpanHasher(np.frombuffer(b"".join(texts), np.uint8)).windows(anchor_bytes)
    anchors = sliding_min(hashes, min_bytes - anchor_bytes + 1)

    is_boundary = np.zeros(text_offsets[-1] + 1, bool)
    prev_anchors = anchors[:-1]
    is_boundary[1 : len(anchors)] = (anchors[1:] != prev_anchors) | (
        hashes[: len(prev_anchors)] == prev_anchors
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    text_idx = np.searchsorted(text_offsets, starts, "right") - 1
    ends = np.minimum(boundaries[1:] + min_bytes - 1, text_offsets[text_idx + 1])

    has_min_length = ends - starts >= min_bytes
    text_idx = text_idx[has_min_length]
    starts = starts[has_min_length]
    ends = ends[has_min_length]
    return (
        text_idx,
        starts - text_offsets[text_idx],
        ends - text_offsets[text_idx],
        anchors[starts].view(np.int64),
    )


def _extract_anchors(
    min_bytes: int, anchor_bytes: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    text_idx, starts, _, anchors = _segment_bounds(
        to_utf8_bytes(batch["text"]), min_bytes, anchor_bytes
    )
    yield {
        "doc_id": batch["doc_id"].take(text_idx),
        "position": starts,
        "anchor": anchors,
    }


def _extract_segments(
    min_bytes: int, anchor_bytes: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Split each `body` into segments, skipping those whose start is listed in `lone`."""
    bodies = to_utf8_bytes(batch["body"])
    text_idx, starts, ends, anchors = _segment_bounds(bodies, min_bytes, anchor_bytes)
    text_offsets = lengths_to_offsets([len(body) for body in bodies])
    has_unique_anchor = np.zeros(text_offsets[-1], bool)
    for text_offset, unique_starts in zip(text_offsets, to_int_arrays(batch["lone"])):
        has_unique_anchor[text_offset + unique_starts] = True
    candidate_idx = np.flatnonzero(~has_unique_anchor[text_offsets[text_idx] + starts])
    for chunk in np.array_split(
        candidate_idx, len(candidate_idx) // _SEGMENTS_PER_BATCH + 1
    ):
        parents = batch.drop_columns(["body", "lone"]).take(text_idx[chunk])
        spans = zip(
            text_idx[chunk].tolist(), starts[chunk].tolist(), ends[chunk].tolist()
        )
        yield {
            "parent_anchor": parents["anchor"],
            "parent_digest": parents["digest"],
            "parent_offset": starts[chunk],
            "doc_id": parents["doc_id"],
            "start": parents["start"].to_numpy() + starts[chunk],
            "copies": parents["copies"],
            "anchor": anchors[chunk],
            "body": [bodies[i][start:end] for i, start, end in spans],
        }


def _find_block_repeats(
    min_bytes: int, with_nested: bool, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield each maximal repeat in a batch of blocks, once per distinct segment and offset."""
    batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    suffixes = suffix_array.sort_suffixes(to_utf8_bytes(batch["body"]), min_bytes)
    suffixes = suffix_array.drop_uniform_trees(suffixes)
    # Segments are in corpus order and shorter than this stride, so positions sort in corpus order.
    stride = 2 * min_bytes
    positions = suffixes.segment * stride + suffixes.offset
    copy_counts = batch["copies"].to_numpy()[suffixes.segment]
    intervals = list(suffix_array.maximal_intervals(suffixes, copy_counts, positions))
    length, first_rank, last_rank, count, min_position = (
        np.array(intervals, np.int64).reshape(-1, 5).T
    )

    repeat_idx, rank_offset = expand_lengths(last_rank - first_rank + 1)
    positions = positions[first_rank[repeat_idx] + rank_offset]
    if not with_nested:
        is_duplicate = positions > min_position[repeat_idx]
        keep_mask = _mark_outermost_spans(positions, length[repeat_idx], is_duplicate)
        keep_mask |= _mark_outermost_spans(
            positions,
            length[repeat_idx],
            copy_counts[first_rank[repeat_idx] + rank_offset] > 1,
        )
        repeat_idx = repeat_idx[keep_mask]
        positions = positions[keep_mask]

    segment_idx, offset = np.divmod(positions, stride)
    first_segment_idx, first_offset = np.divmod(min_position[repeat_idx], stride)
    yield {
        "anchor": batch["anchor"].take(segment_idx),
        "digest": batch["digest"].take(segment_idx),
        "offset": offset,
        "length": length[repeat_idx],
        "n_occurrences": count[repeat_idx],
        "first_doc_id": batch["doc_id"].take(first_segment_idx),
        "first_start": batch["start"].to_numpy()[first_segment_idx] + first_offset,
    }


def _mark_outermost_spans(
    starts: np.ndarray, lengths: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidate spans that are not contained in another candidate."""
    order = np.lexsort((-lengths, starts))
    order = order[is_candidate[order]]
    running_max_end = np.maximum.accumulate(starts[order] + lengths[order])
    is_outermost = np.zeros(len(starts), bool)
    is_outermost[order] = np.diff(running_max_end, prepend=0) > 0
    return is_outermost


def _remove_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
    result = {"n_bytes": [], "n_removed": [], "spans": [], "kept": []}
    spans = map(
        merge_spans, to_int_arrays(batch["starts"]), to_int_arrays(batch["ends"])
    )
    for text, (starts, ends) in zip(to_utf8_bytes(batch["text"]), spans):
        remaining_bytes = b"".join(
            [text[gap] for gap in find_gaps(starts, ends, len(text))]
        )
        result["n_bytes"].append(len(text))
        result["n_removed"].append(len(text) - len(remaining_bytes))
        result["spans"].append(list(zip(starts.tolist(), ends.tolist())))
        result["kept"].append(remaining_bytes)
    yield result | {"doc_id": batch["doc_id"]}
