"""Labeling functions (voters) for weak supervision. Each flags a text as toxic or abstains."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridmargin.llm.arrays import lookup_sorted, find_runs
from gridmargin.llm.words import TokenizedTexts, word_set

# A text's terms are its words plus their prefixes of these lengths, which match inflected forms.
STEM_LENGTHS = range(4, 9)

# Lexicons by category. They overlap and are noisy; the label model accounts for both.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons imbecile stupid dumb dimwit cretin brainless",
    "contempt": "loser losers pathetic worthless useless clown clowns coward fool fools",
    "disgust": "disgusting repulsive revolting vile filthy gross sickening",
    "dehumanising": "scum trash garbage filth vermin parasite parasites subhuman",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch crap",
    "hatred": "hate despise loathe detest",
    "german_insults": "dummkopf trottel vollidiot arschloch abschaum versager",
    "french_insults": "imbécile crétin abruti connard ordure salaud",
    "spanish_insults": "idiota imbécil estúpido gilipollas cabrón basura escoria",
}

# Regular expressions (RE2 syntax) that match hostile phrasing.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)?(?: such| so)?(?: an?)? (?:idiot|moron|loser|stupid)",
    "threat": r"(?i)\bi(?:'ll| will|'m going to| am going to) (?:kill|hurt|destroy|beat) you\b",
    "death_wish": r"(?i)\b(?:kill yourself|go die|drop dead|hope you die)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody likes you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|[i1]d[i1]0t)",
    "shouted_abuse": r"\b(?:IDIOT|MORON|STUPID|LOSER|SHUT UP|HATE YOU)\b",
}


class HashedTerms:
    """Hashed word and stem features for a batch of texts.

    Each term is a hash whose lowest bit marks whether it requires at least two occurrences in a
    text, so that a model can distinguish a single use of a word from repeated use.
    """

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts.to_pylist())
        stems = [words.stem_hashes(n_chars) for n_chars in STEM_LENGTHS]
        self._owners = np.concatenate(
            [words.owners, *(words.owners[idx] for idx, _ in stems)]
        )
        self._hashes = _clear_repeat_bit(
            np.concatenate([words.hashes, *(hashes for _, hashes in stems)])
        )

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all distinct (text index, term hash) pairs as parallel arrays."""
        return _encode_term_counts(self._owners, self._hashes)

    def among(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (text index, vocabulary index) pairs for terms in the sorted `vocabulary`."""
        in_vocab = lookup_sorted(_clear_repeat_bit(vocabulary), self._hashes) >= 0
        text_idx, terms = _encode_term_counts(
            self._owners[in_vocab], self._hashes[in_vocab]
        )
        vocab_idx = lookup_sorted(vocabulary, terms)
        return text_idx[vocab_idx >= 0], vocab_idx[vocab_idx >= 0]


def _clear_repeat_bit(hashes: np.ndarray) -> np.ndarray:
    return hashes & ~np.uint64(1)


def _encode_term_counts(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, term_idx = np.unique(hashes, return_inverse=True)
    packed_pairs = np.sort(term_idx << 32 | text_idx)
    starts, counts = find_runs(packed_pairs)
    term_idx, text_idx = np.divmod(packed_pairs[starts], 2**32)
    terms = unique_hashes[term_idx]
    return np.append(text_idx, text_idx[counts > 1]), np.append(
        terms, terms[counts > 1] | 1
    )


@dataclass(frozen=True)
class Voters:
    """Labeling functions keyed by name: lexicons (as sorted term hashes) and regex patterns."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @classmethod
    def of(
        cls,
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
    ) -> "Voters":
        hashed = {
            name: _clear_repeat_bit(word_set(words)) for name, words in lexicons.items()
        }
        return cls(hashed, dict(patterns))

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask of the voters that match each text, with bits in `names` order."""
        votes = np.zeros(len(texts), np.int64)
        vocabulary = np.unique(np.concatenate([word_set(""), *self.lexicons.values()]))
        text_idx, vocab_idx = HashedTerms(texts).among(vocabulary)
        for bit, lexicon in enumerate(self.lexicons.values()):
            votes[text_idx[np.isin(vocabulary[vocab_idx], lexicon)]] |= 1 << bit
        for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            is_match = pc.match_substring_regex(texts, pattern)
            votes[is_match.to_numpy(zero_copy_only=False)] |= 1 << bit
        return votes
