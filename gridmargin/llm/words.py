"""Vectorized tokenization of text batches into case-folded words."""

import unicodedata
from functools import cache, cached_property
from itertools import pairwise

import numpy as np

from gridmargin.llm.arrays import SpanHasher, lengths_to_offsets

_SPACE = ord(" ")

# Unicode has no letters or digits at or above this code point.
_FIRST_UNUSED_CODE = 0x34000


class TokenizedTexts:
    """Texts split into words: runs of letters, marks and digits. Other characters are delimiters.

    Words are indexed across the whole batch. `starts` and `ends` are their offsets into `codes`,
    the concatenated code points of the texts. Text `i` contains the words from `bounds[i]` up to,
    but not including, `bounds[i + 1]`.
    """

    def __init__(self, texts: list[str]):
        self.codes = to_code_points("".join([f"{text}\n" for text in texts]))
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self._folded = _build_case_fold_table().take(self.codes, mode="clip")
        boundaries = np.flatnonzero(np.diff(self._folded != _SPACE, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self._hasher.spans(self.starts, self.ends + 1)

    def stem_hashes(self, n_chars: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and hashes of the first `n_chars` characters, skipping shorter words."""
        word_idx = np.flatnonzero(self.ends - self.starts >= n_chars)
        starts = self.starts[word_idx]
        return word_idx, self._hasher.spans(starts, starts + n_chars)

    def start_with(self, category: str) -> np.ndarray:
        """Return a mask of words whose original first character is in the Unicode `category`."""
        return _build_category_mask(category).take(self.codes[self.starts], mode="clip")

    def normal_forms(self) -> list[str]:
        """Normalize each text to its case-folded words, joined by single spaces."""
        mask = self._folded != _SPACE
        mask[self.ends] = True
        normalized = self._folded[mask].tobytes().decode("utf-32-le")
        offsets = lengths_to_offsets(self.ends - self.starts + 1)[self.bounds].tolist()
        return [
            normalized[start : max(start, end - 1)] for start, end in pairwise(offsets)
        ]

    @cached_property
    def _hasher(self) -> SpanHasher:
        return SpanHasher(self._folded)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def word_set(words: str) -> np.ndarray:
    """Return the sorted, distinct hashes of `words`, for use with `arrays.lookup_sorted`."""
    return np.unique(TokenizedTexts([words]).hashes)


@cache
def _build_category_mask(*prefixes: str) -> np.ndarray:
    categories = (unicodedata.category(chr(code)) for code in range(_FIRST_UNUSED_CODE))
    return np.array([category.startswith(prefixes) for category in categories])


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that case-folds word characters and maps all others to a space."""
    table = np.full(_FIRST_UNUSED_CODE, _SPACE, "<u4")
    for code in np.flatnonzero(_build_category_mask("L", "M", "N")).tolist():
        folded = chr(code).casefold()
        table[code] = ord(folded if len(folded) == 1 else chr(code).lower()[0])
    return table
