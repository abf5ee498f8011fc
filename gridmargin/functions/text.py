"""String column expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with Unicode's White_Space property. Spark's default trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    # Trimming by a character set is slow, so skip it when both ends are visible ASCII.
    ends = (text, F.substring(text, -1, 1))
    is_trimmed = (F.least(*ends) >= "!") & (F.greatest(*ends) < "\x7f")
    return F.when(is_trimmed, F.col(text) if isinstance(text, str) else text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def first_whole_word(text: Column | str, words: Iterable[str]) -> Column:
    """Return the first match of `words` with no adjacent letter, digit or underscore, or null."""
    alternation = "|".join(re.escape(word) for word in words)
    # The leading lookahead rejects most positions cheaply. The lookbehind spans two code units
    # because Java needs both to recognise a letter that is stored as a surrogate pair.
    pattern = f"(?={alternation})(?<!{_WORD_CHARACTER}{{1,2}})({alternation})(?!{_WORD_CHARACTER})"
    return empty_to_null(F.regexp_extract(text, pattern, 1))
