"""Detect benchmark items in a corpus, including variants with different numbers, names and units.

Each text has two token views (see `canonical`): verbatim and template. In both, token windows
(n-grams) are hashed and joined to the benchmark's windows. Matches that place an item at the same
document offset form an alignment, which maps item slots to document slots. The slots are consistent
if each item value always has the same replacement and distinct names remain distinct.

A bounded-size bitmap filter of benchmark windows prunes non-matching windows before the shuffle,
and text shared by many items is joined only once (see `benchmark_index`).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.llm import canonical
from gridmargin.llm.arrays import SpanHasher, mix64, lengths_to_offsets
from gridmargin.llm.benchmark_index import ALIGNMENT_KEY, match_windows
from gridmargin.llm.corpus import (
    select_texts_unique_by_id,
    sanitize_text,
    exclude_documents,
)
from gridmargin.llm.grouping import store
from gridmargin.llm.tasks import Columns, map_texts
from gridmargin.llm.words import TokenizedTexts
from gridmargin.operators.skew import lookup_join

# The bitmap filter uses 8 to 64 MB. Saturation affects performance but not correctness.
_FILTER_BITS = range(26, 30)

_WINDOW_SCHEMA = (
    "id long, is_template boolean, key long, position int, values array<long>"
)
_ITEM_WINDOW_SCHEMA = f"{_WINDOW_SCHEMA}, kinds array<int>, n_tokens int, template long, slot_pattern long"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for benchmark leak detection.

    An alignment with consistent slots is a leak if at least `min_same_tokens` tokens match exactly
    or it covers at least `min_coverage` of the item. Each window has `window` tokens, at most half
    of which may be slots. Shorter items use a single window. Items with fewer than
    `min_item_tokens` tokens are skipped because they would match by chance.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_same_tokens: int = 10
    min_coverage: float = 0.6


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) found in it.

    Each row has the item's `coverage` and `n_changed_slots`, which is zero for a verbatim match.
    Text shared by several items is reported once. Duplicate items and re-parameterised templates
    are attributed to the smallest id. An instruction shared by many items is attributed to the
    shortest of them, unless the document matches more of an item than just the instruction.

    Items without text never match. Rows of `docs` with a null id are dropped and the rest are
    deduplicated by id, as described in `corpus`.
    """
    return _detect_leaks(select_texts_unique_by_id(docs), benchmark, rules)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each document's `contaminated` flag, `n_items` and best match from `find_leaks`.

    Matches are ranked by highest coverage, then fewest changed slots, then smallest `item_id`.
    Null and empty texts are never flagged.
    """
    texts = select_texts_unique_by_id(docs)
    leak = F.struct("item_id", "coverage", "n_changed_slots")
    sort_key = F.struct(-F.col("coverage"), "n_changed_slots", "item_id")
    leak_summary = (
        _detect_leaks(texts, benchmark, rules)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), F.min_by(leak, sort_key).alias("best"))
    )
    return (
        texts.select("doc_id")
        .join(leak_summary, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents reported by `find_leaks` and return the rest unchanged."""
    return exclude_documents(docs, find_leaks(docs, benchmark, rules))


def _detect_leaks(
    texts: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    items = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").cast("long").alias("id")
    )
    column_mapping = {
        "id": "item_id",
        "position": "item_position",
        "values": "item_values",
    }
    item_windows = map_texts(
        items, partial(_extract_item_windows, rules), _ITEM_WINDOW_SCHEMA
    )
    item_windows = store(item_windows.withColumnsRenamed(column_mapping))
    widths = [
        width for (width,) in item_windows.select(F.size("kinds")).distinct().collect()
    ]
    bitmap = texts.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_windows)
    )
    windows = map_texts(
        texts, partial(_extract_document_windows, widths, bitmap), _WINDOW_SCHEMA
    )

    matches = match_windows(windows.withColumnRenamed("id", "doc_id"), item_windows)
    is_leak = (F.col("n_same") >= rules.min_same_tokens) | (
        F.col("coverage") >= rules.min_coverage
    )
    leaks = _aggregate_alignments(matches).filter(F.col("is_consistent") & is_leak)
    n_changed = F.min_by(
        "n_changed_slots", F.struct(-F.col("coverage"), "n_changed_slots")
    )
    return (
        lookup_join(
            leaks,
            _compute_item_digests(item_windows),
            ["digest"],
            "left",
            spread_by="doc_id",
        )
        .groupBy("doc_id", F.coalesce("copied_id", "item_id").alias("item_id"))
        .agg(F.max("coverage").alias("coverage"), n_changed.alias("n_changed_slots"))
    )


def _window_digest() -> Column:
    return F.xxhash64("template", "is_template", "n_tokens", "item_position", "key")


def _compute_item_digests(item_windows: DataFrame) -> DataFrame:
    """Compute the `digest` that maps a verbatim copy to a specific item of its template."""
    return (
        item_windows.filter(~F.col("is_template"))
        .groupBy("item_id", "template", "n_tokens")
        .agg(F.bit_xor(_window_digest()).alias("digest"))
        .groupBy("digest")
        .agg(F.min("item_id").alias("copied_id"))
    )


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Aggregate window matches per alignment, keeping the largest contributing `item_id`."""
    tokens = matches.select(
        *ALIGNMENT_KEY,
        "item_id",
        "item_position",
        _window_digest().alias("digest"),
        F.posexplode(F.arrays_zip("kinds", "item_values", "values")).alias(
            "step", "token"
        ),
    )
    kind, expected, actual = (
        F.col("token")[name] for name in ("kinds", "item_values", "values")
    )
    position = F.col("item_position") + F.col("step")
    is_slot = kind != canonical.WORD
    is_name = kind == canonical.NAME

    def count_distinct_if(value: Column, condition: Column) -> Column:
        """Count distinct values where `condition` holds. The item length bounds the set size."""
        return F.size(F.collect_set(F.when(condition, value)))

    binding = F.xxhash64(expected, actual)
    slots_consistent = count_distinct_if(binding, is_slot) == count_distinct_if(
        expected, is_slot
    )
    names_distinct = count_distinct_if(binding, is_name) == count_distinct_if(
        actual, is_name
    )
    return tokens.groupBy(ALIGNMENT_KEY).agg(
        F.max("item_id").alias("item_id"),
        F.bit_xor(F.when(F.col("step") == 0, F.col("digest"))).alias("digest"),
        (F.size(F.collect_set(position)) / F.col("n_tokens")).alias("coverage"),
        count_distinct_if(position, expected == actual).alias("n_same"),
        count_distinct_if(position, expected != actual).alias("n_changed_slots"),
        (slots_consistent & names_distinct).alias("is_consistent"),
    )


def _build_bitmap_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by key prefix, with a bit set for each benchmark window."""
    target_bits = (256 * item_windows.count()).bit_length()
    n_bits = min(max(target_bits, _FILTER_BITS[0]), _FILTER_BITS[-1])
    prefixes = item_windows.select(
        F.shiftrightunsigned("key", 64 - n_bits).alias("slot")
    )
    nonzero_words = (
        prefixes.groupBy(F.shiftright("slot", 6).cast("int").alias("index"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(2 ** (n_bits - 6), "<i8")
    bitmap[nonzero_words["index"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap.view(np.uint8)


class _TokenView:
    """Verbatim or template tokens for a batch of texts, with methods to extract their windows."""

    def __init__(self, ids: pa.Array, words: TokenizedTexts, is_template: bool):
        self._ids, self._is_template = ids, is_template
        self.tokens = (canonical.as_template if is_template else canonical.as_written)(
            words
        )
        self.hasher = SpanHasher(self.tokens.symbols)
        self.lengths = np.bincount(self.tokens.owners, minlength=len(ids))

    def telling(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Filter `starts` to windows that lie within a single text and are at most half slots."""
        text_idx, kinds, _ = self.tokens
        n_words = (kinds[starts[:, None] + np.arange(width)] == canonical.WORD).sum(
            axis=1
        )
        return starts[
            (2 * n_words >= width) & (text_idx[starts] == text_idx[starts + width - 1])
        ]

    def windows(self, starts: np.ndarray, width: int) -> Columns:
        text_idx, kinds, values = self.tokens
        token_idx = (starts[:, None] + np.arange(width)).ravel()
        offsets = np.arange(len(starts) + 1) * width
        return {
            "id": self._ids.take(text_idx[starts]),
            "is_template": np.full(len(starts), self._is_template),
            "key": self.hasher.spans(starts, starts + width).view(np.int64),
            "position": starts - lengths_to_offsets(self.lengths)[text_idx[starts]],
            "values": pa.ListArray.from_arrays(
                offsets, values[token_idx].view(np.int64)
            ),
            "kinds": pa.ListArray.from_arrays(
                offsets, kinds[token_idx].astype(np.int32)
            ),
            "n_tokens": self.lengths[text_idx[starts]],
        }

    def digests(self) -> np.ndarray:
        """Hash each text's symbols together with its pattern of repeated slot values."""
        offsets = lengths_to_offsets(self.lengths)
        hasher = SpanHasher(mix64(self.tokens.symbols) + self.tokens.slot_pattern)
        return hasher.spans(offsets[:-1], offsets[1:]).view(np.int64)


def _build_token_views(ids: pa.Array, texts: pa.Array) -> list[_TokenView]:
    words = TokenizedTexts(texts.to_pylist())
    return [_TokenView(ids, words, is_template) for is_template in (False, True)]


def _extract_item_windows(rules: LeakRules, batch: pa.RecordBatch) -> Iterator[Columns]:
    verbatim_view, template_view = _build_token_views(batch["id"], batch["text"])
    template_hashes = template_view.digests()
    for view in (verbatim_view, template_view):
        text_idx = view.tokens.owners
        pattern_hasher = SpanHasher(view.tokens.slot_pattern)
        widths = np.minimum(view.lengths, rules.window)[text_idx]
        for width in range(min(rules.min_item_tokens, rules.window), rules.window + 1):
            starts = np.flatnonzero(widths == width)
            starts = view.telling(starts[starts + width <= len(widths)], width)
            yield {
                **view.windows(starts, width),
                "template": template_hashes[text_idx[starts]],
                "slot_pattern": pattern_hasher.spans(starts, starts + width).view(
                    np.int64
                ),
            }


def _extract_document_windows(
    widths: list[int], bit_table: Broadcast, batch: pa.RecordBatch
) -> Iterator[Columns]:
    bitmap = bit_table.value
    n_bits = (8 * len(bitmap) - 1).bit_length()
    for view in _build_token_views(batch["doc_id"], batch["text"]):
        for width in widths:
            prefixes = (view.hasher.windows(width) >> (64 - n_bits)).view(np.int64)
            starts = np.flatnonzero(bitmap[prefixes >> 3] >> (prefixes & 7) & 1)
            yield view.windows(view.telling(starts, width), width)
