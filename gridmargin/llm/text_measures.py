"""Text quality counts as built-in expressions. Text must be non-null; words split on ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

REPEAT_WORDS = 5

_WORD_CHAR = r"[^\x20\x09-\x0D]"


def n_words(text: Column) -> Column:
    return _count_matches(text, f"{_WORD_CHAR}+")


def word_chars(text: Column) -> Column:
    """Count non-whitespace code points."""
    return F.length(F.regexp_replace(F.replace(text, F.lit(" ")), r"[\x09-\x0D]", ""))


def n_symbols(text: Column) -> Column:
    """Count symbols typical of markup, tables and spam."""
    return _count_matches(text, "[#*$%&|<>]")


def n_dup_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR))
    return _evaluate_once(
        lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )


def n_repeat_words(text: Column) -> Column:
    """Count words in duplicate n-grams of length `REPEAT_WORDS`, including the first occurrence."""
    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(f"{_WORD_CHAR}+"), 0), _n_in_repeated_windows
    )


def n_lettered_words(text: Column) -> Column:
    """Count words that contain at least one letter."""
    return _count_matches(text, rf"\p{{L}}{_WORD_CHAR}*")


def n_capitalised_runs(text: Column) -> Column:
    """Count runs of two or more uppercase letters."""
    return _count_matches(text, r"\p{Lu}{2,}")


def n_outbursts(text: Column) -> Column:
    """Count runs of two or more exclamation or question marks."""
    return _count_matches(text, "[!?]{2,}")


def n_garbled_chars(text: Column) -> Column:
    """Count control and replacement characters, which indicate decoding errors."""
    return _count_matches(text, r"[\x00-\x08\x0E-\x1F\ufffd]")


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda references it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _n_in_repeated_windows(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        ngram_text = F.array_join(F.slice(words, start, REPEAT_WORDS), " ")
        return F.struct(ngram_text.alias("wording"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous, following = (
                F.get(ngrams, index + offset)["wording"] for offset in (-1, 1)
            )
            return (ngram["wording"] == previous) | (ngram["wording"] == following)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The first start has no predecessor, so its gap is null, which `least` ignores.
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    n_ngrams = F.size(words) - REPEAT_WORDS + 1
    ngrams = F.sort_array(F.transform(F.sequence(F.lit(1), n_ngrams), build_ngram))
    return F.when(
        n_ngrams > 1,
        _evaluate_once(
            _evaluate_once(ngrams, find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)
