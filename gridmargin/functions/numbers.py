"""Numeric column expressions.

Spark orders NaN above every number, so a NaN margin would pass any threshold. This module treats
NaN as a missing value and converts it to null.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridmargin.functions.text import empty_to_null

# Spark's cast also accepts "1d", "0x1p3" and "Infinity", which are not numbers in our sources.
_DECIMAL = r"(?U:\A\s*+)([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)(?U:\s*+\z)"

# Fast path for the common format, which needs no trimming and cannot overflow.
_PLAIN_DECIMAL = r"\A-?\d{1,18}+(?:\.\d*+)?\z"


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Return null for null input."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    return F.when(is_finite(number), number)


def nan_to_null(number: Column | str) -> Column:
    return F.nanvl(number, F.lit(None).cast("double"))


def canonical(number: Column | str) -> Column:
    """Normalize NaN to null and -0.0 to 0.0."""
    return nan_to_null(number) + 0.0


def parse_number(text: Column, decimal_comma: bool = False) -> Column:
    """Parse a decimal string as a finite double, returning null if invalid.

    With `decimal_comma`, every comma is treated as a decimal point, so a value with a thousands
    separator such as "1.234,5" fails to parse instead of being silently misread.
    """
    if decimal_comma:
        text = F.replace(text, F.lit(","), F.lit("."))
    fallback = finite_or_null(
        empty_to_null(F.regexp_extract(text, _DECIMAL, 1)).try_cast("double")
    )
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double")).otherwise(
        fallback
    )


def as_number(df: DataFrame, name: str, decimal_comma: bool = False) -> Column:
    """Convert a numeric or string column to double, with null for NaN and unparseable values."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_number(F.col(name), decimal_comma)
    return nan_to_null(F.col(name).cast("double"))


def safe_divide(numerator: Column, divisor: Column) -> Column:
    """Divide, returning infinity with the numerator's sign for a zero divisor and null for 0/0."""
    return nan_to_null(
        F.when(divisor == 0, numerator * math.inf).otherwise(
            F.try_divide(numerator, divisor)
        )
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return F.try_divide(F.try_multiply(F.lit(100.0), part), total)


def integer_divide(numerator: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating towards zero, without converting to double."""
    return F.call_function("div", numerator, F.lit(divisor))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning zero if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, value).otherwise(0))


def clamp(number: Column | str) -> Column:
    """Clamp a non-null number to [0, 1]."""
    return F.least(F.greatest(number, F.lit(0.0)), F.lit(1.0)) + 0.0
