"""License detection by template matching, using the Dice coefficient over word bigrams.

A license can be a whole document, a header or a single line in a long page, so the candidate
passages are the full text, each paragraph, each line, and each span of in-vocabulary bigrams.

The coefficient is `2 * shared / (a + b)` for multisets of `a` and `b` bigrams. To reach a threshold
`t`, `b` must be at least `a * t / (2 - t)` and at most `2 * known / t - a`, where `known` counts the
passage's bigrams that occur in any template. Templates are sorted by size, so these bounds select a
contiguous range of candidates, which is empty for nearly all ordinary prose.
"""

import pickle
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gridmargin.llm.arrays import SpanHasher, lengths_to_offsets, lookup_sorted
from gridmargin.llm.corpus import select_texts
from gridmargin.llm.license_templates import TERMS, LicenseTemplate, default_templates
from gridmargin.llm.tasks import Columns, map_texts
from gridmargin.llm.words import TokenizedTexts
from gridmargin.operators.skew import MAX_BROADCAST_BYTES

# Consecutive unknown bigrams allowed in a span: none, one changed word, or a copyright holder's name.
_SPAN_GAPS = (0, 2, 10)

_FLOAT_TOLERANCE = 1e-9


class LicenseMatch(NamedTuple):
    """A passage at character offsets [`start`, `end`) that matches a template of `license`."""

    license: str
    terms: str
    dice: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Detect license texts and notices in each row, ignoring case, punctuation and line wrapping.

    Returns each row's `doc_id`, its non-overlapping `matches` sorted by position, and the
    `license`, `terms` and `dice` of the best match. Matches are ranked by shared bigram count times
    Dice coefficient, with ties going to the most restrictive license. Those three columns are null
    if nothing matches, as with null or empty text. Rows are scanned independently, so null and
    duplicate ids are preserved. No shuffle is required.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    index = TemplateIndex(
        default_templates() if templates is None else templates, min_dice
    )
    if len(pickle.dumps(index)) > MAX_BROADCAST_BYTES:
        raise ValueError("the templates are too large to be sent to every executor")
    return map_texts(
        select_texts(docs),
        partial(_scan, docs.sparkSession.sparkContext.broadcast(index)),
        "doc_id long, license string, terms string, dice double, matches "
        "array<struct<license: string, terms: string, dice: double, start: int, end: int>>",
    )


class TemplateIndex:
    """An index of templates, stored as multisets of bigram ids and sorted by bigram count."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float):
        def hash_bigrams(text: str) -> np.ndarray:
            return SpanHasher(TokenizedTexts([text]).hashes).windows(2)

        def count_bigrams(text: str) -> Counter:
            return Counter(lookup_sorted(self._vocabulary, hash_bigrams(text)).tolist())

        self._min_dice = min_dice
        self._templates = sorted(
            templates, key=lambda template: len(hash_bigrams(template.text))
        )
        template_hashes = [hash_bigrams(template.text) for template in self._templates]
        self._sizes = np.array([len(hashes) for hashes in template_hashes])
        self._vocabulary = np.unique(
            np.concatenate([hash_bigrams(""), *template_hashes])
        )
        self._bags = [count_bigrams(template.text) for template in self._templates]
        self._namings = [
            set(count_bigrams(template.naming)) for template in self._templates
        ]

    def matches(self, texts: list[str]) -> list[list[LicenseMatch]]:
        """Return the non-overlapping matches for each text, highest score first."""
        words = TokenizedTexts(texts)
        bigram_ids = lookup_sorted(
            self._vocabulary, SpanHasher(words.hashes).windows(2)
        )
        bigram_ids[np.diff(words.owners) != 0] = -1
        scored_by_text = [[] for _ in texts]
        for first, last, candidates in self._candidates(words, bigram_ids >= 0):
            bigram_counts = Counter(bigram_ids[first:last].tolist())
            text_idx = words.owners[first]
            span = (
                np.array([words.starts[first], words.ends[last]])
                - words.text_starts[text_idx]
            )
            for template_idx in candidates:
                if self._namings[template_idx] <= bigram_counts.keys():
                    n_shared = (bigram_counts & self._bags[template_idx]).total()
                    dice = 2 * n_shared / int(last - first + self._sizes[template_idx])
                    if dice >= self._min_dice:
                        template = self._templates[template_idx]
                        match = LicenseMatch(
                            template.license, template.terms, dice, *span.tolist()
                        )
                        scored_by_text[text_idx].append(
                            (-n_shared * dice, -TERMS.index(match.terms), match)
                        )
        return [
            _remove_overlaps([match for *_, match in sorted(scored)])
            for scored in scored_by_text
        ]

    def _candidates(
        self, words: TokenizedTexts, in_vocab: np.ndarray
    ) -> Iterator[tuple[int, int, range]]:
        """Yield each passage's first and last word index and the template range within its size bounds."""
        first, last = _find_candidate_passages(words, in_vocab)
        n_bigrams = last - first
        in_vocab_cumsum = lengths_to_offsets(in_vocab)
        threshold = self._min_dice
        min_size = n_bigrams * threshold / (2 - threshold)
        max_size = (
            2 * (in_vocab_cumsum[last] - in_vocab_cumsum[first]) / threshold - n_bigrams
        )
        low = np.searchsorted(self._sizes, min_size - _FLOAT_TOLERANCE)
        high = np.searchsorted(self._sizes, max_size + _FLOAT_TOLERANCE)
        candidates = np.unique(
            np.column_stack([first, last, low, high])[low < high], axis=0
        )
        for first_word, last_word, *bounds in candidates.tolist():
            yield first_word, last_word, range(*bounds)


def _find_candidate_passages(
    words: TokenizedTexts, in_vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word index of each multi-word text, paragraph, line and span."""
    next_words = np.searchsorted(words.starts, np.flatnonzero(words.codes == ord("\n")))
    line_starts, n_newlines = np.unique(next_words, return_counts=True)
    first_indices, last_indices = [], []
    for starts in (line_starts[:0], line_starts[n_newlines > 1], line_starts):
        boundaries = np.union1d(words.bounds, starts)
        first_indices.append(boundaries[:-1])
        last_indices.append(boundaries[1:] - 1)

    in_vocab_indices = np.flatnonzero(in_vocab)
    is_new_text = np.diff(words.owners[in_vocab_indices], prepend=-1) != 0
    for max_gap in _SPAN_GAPS:
        is_span_start = is_new_text | (
            np.diff(in_vocab_indices, prepend=0) > max_gap + 1
        )
        first_indices.append(in_vocab_indices[is_span_start])
        last_indices.append(in_vocab_indices[np.roll(is_span_start, -1)] + 1)
    first = np.concatenate(first_indices)
    last = np.concatenate(last_indices)
    return first[first < last], last[first < last]


def _remove_overlaps(ranked_matches: list[LicenseMatch]) -> list[LicenseMatch]:
    is_covered = np.zeros(max((match.end for match in ranked_matches), default=0), bool)
    selected = []
    for match in ranked_matches:
        if not is_covered[match.start : match.end].any():
            is_covered[match.start : match.end] = True
            selected.append(match)
    return selected


def _scan(index: Broadcast, batch: pa.RecordBatch) -> Iterator[Columns]:
    matches_by_doc = index.value.matches(batch["text"].to_pylist())
    best_match_columns = {
        name: [
            getattr(matches[0], name) if matches else None for matches in matches_by_doc
        ]
        for name in ("license", "terms", "dice")
    }
    sorted_matches = [
        sorted(matches, key=lambda match: match.start) for matches in matches_by_doc
    ]
    yield best_match_columns | {"doc_id": batch["doc_id"], "matches": sorted_matches}
