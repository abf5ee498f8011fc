"""Encode texts with a `tokenizers` file, caching by word so cost scales with distinct words."""

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridmargin.llm.arrays import lengths_to_offsets
from gridmargin.llm.tasks import text_batches, to_utf8_bytes
from gridmargin.operators.skew import MAX_BROADCAST_BYTES

_BATCH_BYTES = 4 * 2**20
_MAX_CACHED_WORDS = 800_000
_MAX_CACHED_WORD_BYTES = 32

# Tokenizer throughput peaks at roughly this many bytes per call.
_CALL_BYTES = 2**11

# UTF-8 byte lookup tables. Texts are split between a letter and punctuation, and before a space or
# newline unless the next byte could start more whitespace or a special token.
_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?"))
_IS_BLANK = np.isin(_BYTES, list(b" \n"))
_STARTS_WORD = (_BYTES > ord(" ")) & ~np.isin(_BYTES, list(b"<[\xc2\xe1\xe2\xe3"))

# If this text encodes identically whole and word by word, splitting is assumed safe for any text.
_PROBE_TEXT = " It's  the\n\n best \t tests,   in\nthe world 's 1 000 x... Σ \u0301e 中 文 ok?!\nNo \n"


class TextEncoder:
    """A serializable tokenizer for Spark tasks that appends `end_id` to every text.

    `path` is read on the driver; relative paths are resolved against `$TOKENIZER_DIR`.
    No other special tokens are added. Special token strings within a text are encoded as those
    tokens, as in the `tokenizers` library, unless `specials_as_text` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        specials_as_text: bool = False,
    ):
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.stat().st_size > MAX_BROADCAST_BYTES:
            raise ValueError(f"{file} is too large to be sent to every executor")
        self._definition = spark.sparkContext.broadcast(file.read_text("utf-8"))
        self._specials_as_text = specials_as_text
        self.end_id = end_id

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Encode batches of `doc_id` and `text`, yielding arrays of document ids and token ids."""
        cache = _word_cache(self._definition.value, self._specials_as_text)
        for batch in text_batches(batches, n_bytes=_BATCH_BYTES):
            ids, offsets = cache.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], self.end_id)
            yield batch["doc_id"], pa.ListArray.from_arrays(
                offsets + np.arange(len(offsets)), ids
            )
            # Each batch reallocates the cache, and Arrow would otherwise retain the freed memory.
            pa.default_memory_pool().release_unused()


def checksums(ids: pa.ListArray) -> list[int]:
    """Compute the CRC-32 of each id list, serialized as little-endian unsigned 32-bit integers."""
    values = ids.flatten().to_numpy().astype("<i4", copy=False)
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy()).tolist()
    return [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)]


class _WordCache:
    """Encodes texts word by word, using a bounded cache of each word's token ids."""

    def __init__(self, tokenizer_json: str, specials_as_text: bool):
        # Disable tokenizer parallelism by default, since each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._n_uses = np.zeros(0, np.int32)
        vocabulary = [
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(self._tokenizer.get_vocab().values()) + 1)
        ]
        self._starts_word = np.array(
            [token.startswith(("Ġ", "▁")) for token in vocabulary]
        )
        self._ends_word = np.array([token.endswith("</w>") for token in vocabulary])
        probe = pa.array([_PROBE_TEXT])
        ids_by_word = self._tokenize(_split_into_words(probe)[0])
        self._allows_cuts = ids_by_word.flatten() == self._tokenize(probe).flatten()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._allows_cuts:
            words, offsets = _split_into_words(texts)
            words = words.dictionary_encode()
            ids = self._look_up(words.dictionary).take(words.indices)
        else:
            ids = self._tokenize(texts)
            offsets = np.arange(len(texts) + 1)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[offsets],
        )

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        input_idx = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        misses = np.delete(np.arange(len(unique_words)), input_idx[hits])
        is_alpha = np.array(
            pc.match_substring_regex(unique_words.take(misses), r"^ \pL+$")
        )
        alpha_idx = misses[is_alpha]
        other_idx = misses[~is_alpha]
        misses = np.concatenate([alpha_idx, other_idx])
        new_words = unique_words.take(misses)
        cached_ids = self._ids.take(hits)
        new_ids = pa.concat_arrays(
            [
                self._tokenize_words(unique_words.take(alpha_idx)),
                self._tokenize(unique_words.take(other_idx)),
            ]
        )

        self._n_uses[hits] += 1
        is_cacheable = pc.less_equal(
            pc.binary_length(new_words), _MAX_CACHED_WORD_BYTES
        )
        self._remember(new_words.filter(is_cacheable), new_ids.filter(is_cacheable))
        order = np.argsort(np.concatenate([input_idx[hits], misses]))
        return pa.concat_arrays([cached_ids, new_ids]).take(order)

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Add words to the cache, first evicting the least frequently used half if it is full."""
        if len(self._words) > _MAX_CACHED_WORDS:
            retained_idx = np.argsort(self._n_uses, kind="stable")[
                -_MAX_CACHED_WORDS // 2 :
            ]
            self._words, self._ids = self._words.take(retained_idx), self._ids.take(
                retained_idx
            )
            self._n_uses = self._n_uses[retained_idx] // 2
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])
        self._n_uses = np.pad(self._n_uses, (0, len(words)))

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self._ids[:0]]
        for batch in text_batches(
            [pa.record_batch({"text": texts})], n_bytes=_CALL_BYTES
        ):
            chunks.append(
                pa.array(self._call(batch["text"].to_pylist()), self._ids.type)
            )
        return pa.concat_arrays(chunks)

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize space-prefixed alphabetic words in bulk, at half the cost of `_tokenize`.

        Words are concatenated, and their ids are split on the vocabulary's word boundary markers.
        """
        ids = []
        for batch in text_batches(
            [pa.record_batch({"text": words})], n_bytes=_CALL_BYTES
        ):
            ids += self._call(["".join(batch["text"].to_pylist())])[0]
        ids = np.array(ids, np.int32)
        is_boundary = np.append(self._starts_word[ids], True) | np.append(
            True, self._ends_word[ids]
        )
        if is_boundary.sum() != len(words) + 1:
            return self._tokenize(words)
        return pa.ListArray.from_arrays(np.flatnonzero(is_boundary), ids)

    def _call(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


_word_cache = lru_cache(maxsize=1)(_WordCache)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe token boundaries; return the words and the offsets delimiting each text."""
    content = b"".join(to_utf8_bytes(texts))
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(content, np.uint8)
    candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
    before = data[candidates - 1]
    current = data[candidates]
    after = data[candidates + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        _IS_BLANK[current] & _STARTS_WORD[after]
        | _IS_LETTER[before] & _IS_PUNCTUATION[current]
    )
    # Don't split at a text's last byte, because the lookahead there reads from the next text.
    is_boundary[text_starts - 1] = False
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )
    return words, np.searchsorted(offsets, text_starts)
