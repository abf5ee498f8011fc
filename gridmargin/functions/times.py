"""Date and timestamp expressions in UTC.

Spark's calendar functions use the session time zone. These expressions use microseconds since
the epoch instead, so results are the same in every session.
"""

import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from gridmargin.functions.numbers import integer_divide
from gridmargin.functions.text import WHITE_SPACE

# Durations in microseconds.
SECOND = 1_000_000
QUARTER_HOUR = 900 * SECOND
HOUR = 3600 * SECOND
DAY = 24 * HOUR

# Spark's cast alone is too lenient: it parses "12:00" as noon today and "2025" as 2025-01-01.
_DATE_AND_MINUTE = r"\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d"
_PLAIN_TIME = rf"\A{_DATE_AND_MINUTE}:[0-5]\dZ?\z"
_SECONDS = r":[0-5]\d(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"

# Time layout tokens. Year, day and hour accept either upper or lower case.
_LAYOUT_FIELD = re.compile(
    "(?P<year>YYYY|yyyy)|(?P<month>MM)|(?P<day>DD|dd)|(?P<hour>hh|HH)|(?P<minute>mm)|(?P<second>ss)"
)

# Field patterns for valid dates and times. A cast could also validate them, but it is slower than
# a regex match and creates an exception for every invalid string.
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_REAL_DATES = (
    {"year": r"\d{4}", "month": "0[1-9]|1[0-2]", "day": r"0[1-9]|1\d|2[0-8]"},
    {"year": r"\d{4}", "month": "0[13-9]|1[0-2]", "day": "29|30"},
    {"year": r"\d{4}", "month": "0[13578]|1[02]", "day": "31"},
    {"year": _LEAP_YEAR, "month": "02", "day": "29"},
)
_REAL_TIME_OF_DAY = {
    "hour": r"[01]\d|2[0-3]",
    "minute": r"[0-5]\d",
    "second": r"[0-5]\d",
}


def timestamp_literal(value: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(value.isoformat() + ("" if value.tzinfo else "Z")).cast("timestamp")


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without time zone as UTC."""
    since_epoch = timestamp_ntz - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_micros((since_epoch.cast("decimal(18,6)") * SECOND).cast("long"))


def parse_time(text: Column, layouts: Sequence[str] = ()) -> Column:
    """Parse a string as a timestamp, returning null if invalid.

    The built-in ISO formats are a date, a space or `T`, hours and minutes, then optional seconds
    with up to six decimals and an optional `Z`, `+HH:MM` or `-HH:MM`. The default offset is UTC.
    Other strings are parsed as UTC using the first match in `layouts`, e.g. `DD.MM.YYYY hh:mm:ss`.
    """

    def matches_suffix(suffix: str) -> Column:
        return text.rlike(rf"(?U:\A\s*+){_DATE_AND_MINUTE}{suffix}(?U:\s*+\z)")

    # The cast accepts an offset only after seconds, and uses the session time zone without one.
    stripped = F.btrim(text, F.lit(WHITE_SPACE))
    normalized = (
        F.when(matches_suffix(_SECONDS), F.concat(stripped, F.lit("Z")))
        .when(matches_suffix(_SECONDS + _OFFSET), stripped)
        .when(
            matches_suffix(_OFFSET),
            F.overlay(stripped, F.lit(":00"), len("YYYY-MM-DD HH:MM") + 1, 0),
        )
        .when(matches_suffix(""), F.concat(stripped, F.lit(":00Z")))
    )
    is_plain = text.rlike(_PLAIN_TIME)
    parsed = F.when(is_plain, _parse_plain_time(text)).otherwise(
        normalized.try_cast("timestamp")
    )
    return (
        F.coalesce(parsed, F.when(~is_plain, _parse_layout(text, layouts)))
        if layouts
        else parsed
    )


def time_layout_index(text: Column, layouts: Sequence[str]) -> Column:
    """Return the 1-based index of the layout `parse_time` uses: 0 for ISO, null for no match."""
    matches = [
        F.isnotnull(parse_time(text)),
        *(_matches_layout(text, layout) for layout in layouts),
    ]
    return F.coalesce(
        *(F.when(is_match, index) for index, is_match in enumerate(matches))
    )


def _parse_layout(text: Column, layouts: Sequence[str]) -> Column:
    """Parse a timestamp using the first matching layout, returning null if none match."""
    candidates = (
        F.when(_matches_layout(text, layout), _as_plain_time(text, layout))
        for layout in layouts
    )
    return F.coalesce(*candidates).try_cast("timestamp")


def _matches_layout(text: Column, layout: str) -> Column:
    """Check whether the entire trimmed string is a valid date and time in the layout."""
    alternation = "|".join(
        _layout_pattern(layout, date | _REAL_TIME_OF_DAY) for date in _REAL_DATES
    )
    return F.btrim(text, F.lit(WHITE_SPACE)).rlike(rf"\A(?:{alternation})\z")


def _layout_pattern(layout: str, field_patterns: Mapping[str, str]) -> str:
    """Build a regex for a zero-padded, 24-hour layout. The layout may omit time-of-day fields."""
    names = [field.lastgroup for field in _LAYOUT_FIELD.finditer(layout)]
    if len(set(names)) < len(names) or not {"year", "month", "day"} <= set(names):
        raise ValueError(
            f"a time layout needs YYYY, MM and DD, and no field twice: {layout!r}"
        )
    return _LAYOUT_FIELD.sub(
        lambda field: f"(?:{field_patterns[field.lastgroup]})", re.escape(layout)
    )


def _as_plain_time(text: Column, layout: str) -> Column:
    """Reformat a string that matches the layout as `YYYY-MM-DD hh:mm:ssZ`."""
    pattern = _LAYOUT_FIELD.sub(
        lambda field: "(" + r"\d" * len(field[0]) + ")", re.escape(layout)
    )
    fields = enumerate(_LAYOUT_FIELD.finditer(layout), start=1)
    group_refs = {field.lastgroup: f"${index}" for index, field in fields}
    parts = (group_refs.get(name, "00") for name in _LAYOUT_FIELD.groupindex)
    return F.regexp_replace(
        text, rf"\A\D*{pattern}\D*", "{}-{}-{} {}:{}:{}Z".format(*parts)
    )


def _parse_plain_time(text: Column) -> Column:
    """Parse the most common format arithmetically, which is faster than a timestamp cast."""
    hours, minutes, seconds = (
        F.substring(text, pos, 2).try_cast("long") for pos in (12, 15, 18)
    )
    days = F.unix_date(text.try_cast("date"))
    return F.timestamp_seconds(((days * 24 + hours) * 60 + minutes) * 60 + seconds)


def as_utc(frame: DataFrame, name: str, layouts: Sequence[str] = ()) -> Column:
    """Convert a temporal or string column to a timestamp, assuming UTC if it has no time zone."""
    data_type = frame.schema[name].dataType
    if isinstance(data_type, TimestampType):
        return F.col(name)
    if isinstance(data_type, TimestampNTZType | DateType):
        return ntz_to_utc(F.col(name).cast("timestamp_ntz"))
    return parse_time(F.col(name).cast("string"), layouts)


def offset_in_period(time: Column | str, period: int) -> Column:
    """Return the microseconds elapsed since the last multiple of `period`."""
    return F.pmod(F.unix_micros(time), F.lit(period))


def period_index(time: Column | str, period: int) -> Column:
    """Return the index of the period containing the timestamp, counted from the epoch."""
    return integer_divide(F.unix_micros(time) - offset_in_period(time, period), period)


def add_microseconds(time: Column | str, duration: Column | int) -> Column:
    """Add `duration` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) + duration)


def utc_hour_of_day(time: Column | str) -> Column:
    return integer_divide(offset_in_period(time, DAY), HOUR).cast("int")


def utc_day(time: Column | str) -> Column:
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_day(time), "week")


def utc_month(time: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(time), "month")


def local_hour(time: Column | str, time_zone: str) -> Column:
    """Return the hour of day (0 to 23) in `time_zone`."""
    return utc_hour_of_day(F.from_utc_timestamp(time, time_zone))


def local_weekday(time: Column | str, time_zone: str) -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7) in `time_zone`."""
    return F.weekday(utc_day(F.from_utc_timestamp(time, time_zone))) + 1
