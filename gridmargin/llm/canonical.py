"""Convert texts to token sequences, either verbatim or as templates with typed slots."""

from typing import NamedTuple

import numpy as np

from gridmargin.llm.arrays import mix64, lookup_sorted
from gridmargin.llm.words import TokenizedTexts, word_set

# Token kinds. All except WORD are slots, whose values change when a question is re-parameterised.
WORD, NUMBER, NAME, UNIT = range(4)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice
"""

# Units of length, area, volume, mass, time, money and energy. Only recognised after a number.
UNIT_WORDS = """
    mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre
    centimetres meter meters metre metres kilometer kilometers kilometre kilometres inch inches
    foot feet ft yard yards mile miles mph kph acre acres hectare hectares
    ml l liter liters litre litres milliliter milliliters cup cups pint pints gallon gallons
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ms sec second seconds min minute minutes h hr hour hours day days week weeks month months
    year years cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
    percent degree degrees watt watts kw mw kwh mwh volt volts joule joules calorie calories
"""

# Words never treated as names even when capitalised, e.g. at the start of a sentence.
COMMON_OPENERS = """
    a an the this that these those each every all some any no both there here
    i you he she it we they my your his her its our their
    what which who whom whose when where why how if then so and but or because since while although
    is are was were do does did has have had can could will would should
    in on at to of for from with by as after before during over under between
    find calculate compute determine solve suppose assume let given consider
    der die das ein eine und le la les un une et de el los las una y en
"""


class Tokens(NamedTuple):
    """Tokens for a batch of texts, as parallel arrays of text index, token kind and value hash."""

    owners: np.ndarray
    kinds: np.ndarray
    values: np.ndarray

    @property
    def symbols(self) -> np.ndarray:
        """The match key of each token: the value hash for a word, or the kind for a slot."""
        return np.where(self.kinds == WORD, self.values, self.kinds)

    @property
    def slot_pattern(self) -> np.ndarray:
        """Each slot's token offset from its value's first occurrence in the text; 0 for words."""
        slots = np.flatnonzero(self.kinds != WORD)
        slot_keys = self.values[slots] ^ mix64(self.owners[slots].astype(np.uint64))
        _, first_indices, inverse = np.unique(
            slot_keys, return_index=True, return_inverse=True
        )
        pattern = np.zeros(len(self.kinds), np.uint64)
        pattern[slots] = slots - slots[first_indices[inverse]]
        return pattern


def as_written(words: TokenizedTexts) -> Tokens:
    """Return one token per word, ignoring case and punctuation."""
    return Tokens(words.owners, np.full(len(words), WORD, np.uint8), words.hashes)


def as_template(words: TokenizedTexts) -> Tokens:
    """Return tokens like `as_written`, but with numbers, names and units marked as slots.

    A name is a capitalised word not in `COMMON_OPENERS`. Slots of the same kind separated by a
    single character are merged, as in `1,200.50`, `twenty-five` and `Mary Ann`.
    """

    def in_word_list(word_list: str, indices: np.ndarray | slice) -> np.ndarray:
        return lookup_sorted(word_set(word_list), words.hashes[indices]) >= 0

    has_previous = np.diff(words.owners, prepend=-1) == 0
    kinds = np.full(len(words), WORD, np.uint8)
    capitalised = np.flatnonzero(words.start_with("Lu"))
    kinds[capitalised[~in_word_list(COMMON_OPENERS, capitalised)]] = NAME
    is_number = words.start_with("N") | in_word_list(NUMBER_WORDS, slice(None))
    kinds[is_number] = NUMBER
    after_number = np.flatnonzero(np.roll(is_number, 1) & has_previous)
    kinds[after_number[in_word_list(UNIT_WORDS, after_number)]] = UNIT

    is_continuation = has_previous & (kinds != WORD) & (kinds == np.roll(kinds, 1))
    is_continuation &= words.starts - np.roll(words.ends, 1) == 1
    starts = np.flatnonzero(~is_continuation)
    return Tokens(
        words.owners[starts], kinds[starts], np.add.reduceat(words.hashes, starts)
    )
