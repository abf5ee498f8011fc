"""Remove repeated passages using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences include every
residue. Wherever two copies of a passage start, both reach a cover position at the same offset of
less than `period` words. It is therefore enough to hash a short anchor at those positions, 5 of
every 21 by default:

1. Hash the anchors and count them across the corpus.
2. Extend each shared anchor left and right into every window of `min_words` words that contains it.
3. Match extensions by 128-bit digest, and merge overlapping matches into passages.

Anchors and extensions are counted rather than compared pairwise, so a passage may have any number
of copies.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations, count
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from gridmargin.llm.arrays import expand_lengths, find_gaps, merge_spans
from gridmargin.llm.corpus import select_texts_unique_by_id
from gridmargin.llm.grouping import find_unique_key_positions
from gridmargin.llm.tasks import Columns, to_int_arrays, map_texts, to_utf8_bytes

# Up to this period, an exhaustive search over residue sets takes less than a second.
_MAX_SEARCHED_PERIOD = 31


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, period: int = 21
) -> DataFrame:
    """Remove all occurrences of every sequence of `min_words` words that appears more than once.

    Words are split on ASCII whitespace and compared without normalization. Repeats within a document
    count, and all are detected on the original input. A longer `period` hashes fewer but shorter
    anchors.

    Returns one row per document with `n_words`, `n_removed`, the removed `spans` (word offsets, end
    exclusive) and `text`, the remaining words joined by single spaces. Null and empty texts have no
    words. Rows with a null id are dropped and the rest are deduplicated by id, as described in
    `corpus`.
    """
    if not 1 <= period <= min_words:
        raise ValueError("the period must lie between 1 and min_words")
    layout = _AnchorLayout(min_words, period, difference_cover(period))
    texts = select_texts_unique_by_id(docs)

    anchors = map_texts(
        texts, partial(_extract_anchors, layout), "doc_id long, position int, key long"
    )
    texts = texts.join(
        find_unique_key_positions(anchors, ["key"], "lone_anchors"), "doc_id", "left"
    )

    extensions = map_texts(
        texts,
        partial(_extend_anchors, layout),
        "doc_id long, position int, high long, low long",
    )
    texts = texts.join(
        find_unique_key_positions(extensions, ["high", "low"], "unmatched"),
        "doc_id",
        "left",
    )
    return map_texts(
        texts,
        partial(_remove_matches, layout),
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start: int, end: int>>, text string",
    )


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover modulo `period`, of minimum size for small periods."""
    if period > _MAX_SEARCHED_PERIOD:
        step = isqrt(period - 1) + 1
        return tuple(
            sorted({*range(step), *(k * step % period for k in range(step + 1))})
        )
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        residues
        for residues in candidates
        if len({(a - b) % period for a in residues for b in residues}) == period
    )


@dataclass(frozen=True)
class _AnchorLayout:
    """Positions and lengths of the anchors and their extensions within a text."""

    min_words: int
    period: int
    cover: tuple[int, ...]

    @property
    def anchor_words(self) -> int:
        return self.min_words - self.period + 1

    def anchor_starts(self, n_words: int) -> np.ndarray:
        if n_words < self.min_words:
            return np.empty(0, np.int64)
        starts = np.add.outer(np.arange(0, n_words, self.period), self.cover).ravel()
        return starts[starts <= n_words - self.anchor_words]

    def extension_starts(self, n_words: int, unique_anchors: np.ndarray) -> np.ndarray:
        """Return the start of each window of `min_words` words that contains a shared anchor."""
        shared_anchors = _exclude_positions(
            self.anchor_starts(n_words), unique_anchors, n_words
        )
        if not len(shared_anchors):
            return shared_anchors
        min_starts = np.maximum(shared_anchors - self.period + 1, 0)
        max_starts = np.minimum(shared_anchors, n_words - self.min_words)
        starts, ends = merge_spans(min_starts, max_starts + 1)
        span_idx, offset = expand_lengths(ends - starts)
        return starts[span_idx] + offset


def _exclude_positions(
    positions: np.ndarray, excluded: np.ndarray, n_words: int
) -> np.ndarray:
    keep_mask = np.ones(n_words, bool)
    keep_mask[excluded] = False
    return positions[keep_mask[positions]]


def _hash_windows(
    words: list[bytes],
    starts: np.ndarray,
    width: int,
    hash_fn: Callable[[bytes], bytes],
) -> bytes:
    """Return the concatenated digests of the windows of `width` words at `starts`."""
    if not len(starts):
        return b""
    padded_text = b" %b " % b" ".join(words)
    space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
    bounds = zip(space_offsets[starts].tolist(), space_offsets[starts + width].tolist())
    return b"".join([hash_fn(padded_text[start:end]) for start, end in bounds])


def _build_position_columns(batch: pa.RecordBatch, starts: list[np.ndarray]) -> dict:
    doc_ids = np.repeat(
        batch["doc_id"].to_numpy(), [len(doc_starts) for doc_starts in starts]
    )
    return {"doc_id": doc_ids, "position": np.concatenate(starts)}


def _extract_anchors(layout: _AnchorLayout, batch: pa.RecordBatch) -> Iterator[Columns]:
    starts, digests = [], []
    for words in map(bytes.split, to_utf8_bytes(batch["text"])):
        starts.append(layout.anchor_starts(len(words)))
        digests.append(
            _hash_windows(words, starts[-1], layout.anchor_words, xxhash.xxh3_64_digest)
        )
    yield _build_position_columns(batch, starts) | {
        "key": np.frombuffer(b"".join(digests), np.int64)
    }


def _extend_anchors(layout: _AnchorLayout, batch: pa.RecordBatch) -> Iterator[Columns]:
    starts, digests = [], []
    for text, unique_anchors in zip(
        to_utf8_bytes(batch["text"]), to_int_arrays(batch["lone_anchors"])
    ):
        words = text.split()
        starts.append(layout.extension_starts(len(words), unique_anchors))
        digests.append(
            _hash_windows(words, starts[-1], layout.min_words, xxhash.xxh3_128_digest)
        )
    digest_halves = np.frombuffer(b"".join(digests), np.int64)
    yield _build_position_columns(batch, starts) | {
        "high": digest_halves[0::2],
        "low": digest_halves[1::2],
    }


def _remove_matches(layout: _AnchorLayout, batch: pa.RecordBatch) -> Iterator[Columns]:
    result = {"n_words": [], "n_removed": [], "spans": [], "text": []}
    unique_positions = zip(
        to_int_arrays(batch["lone_anchors"]), to_int_arrays(batch["unmatched"])
    )
    for text, (unique_anchors, unmatched) in zip(
        to_utf8_bytes(batch["text"]), unique_positions
    ):
        words = text.split()
        matches = _exclude_positions(
            layout.extension_starts(len(words), unique_anchors), unmatched, len(words)
        )
        starts, ends = merge_spans(matches, matches + layout.min_words)
        remaining_passages = [
            b" ".join(words[gap]) for gap in find_gaps(starts, ends, len(words))
        ]
        result["n_words"].append(len(words))
        result["n_removed"].append(int((ends - starts).sum()))
        result["spans"].append(list(zip(starts.tolist(), ends.tolist())))
        result["text"].append(b" ".join(remaining_passages))
    yield result | {"doc_id": batch["doc_id"]}
