"""Tests for column expressions. The malformed timestamps and numbers are synthetic."""

import math
from calendar import monthrange
from datetime import UTC, date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmargin.functions import times
from gridmargin.functions.numbers import canonical, safe_divide, parse_number
from gridmargin.functions.text import WHITE_SPACE, first_whole_word, trimmed
from gridmargin.rules import Bands, parse_zones
from tests.builders import create_df
from tests.comparison import collect_tuples

batch_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def apply_to_values(spark, column_fn, values, data_type="string") -> dict:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_tuples(df.withColumn("result", column_fn(F.col("value")))))


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_time(spark):
    noon = datetime(2025, 3, 9, 12)
    expected = {
        "2025-03-09 12:00:00": noon,
        "2025-03-09T12:00:00Z": noon,
        "2025-03-09T12:00Z": noon,
        "\xa02025-03-09 12:00\t": noon,
        "2025-03-09T14:00+02:00": noon,
        "2025-03-09 08:30:00-03:30": noon,
        "2025-03-09 12:00:00.000001": noon + timedelta(microseconds=1),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29 00:00:00": datetime(2024, 2, 29),
        "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    }
    malformed = [
        *(
            "2025-02-29 00:00:00",
            "2025-13-40 00:00:00",
            "2025-03-09 24:00:00",
            "2025-03-09 12:60",
        ),
        *(
            "2025-03-09 12:00:60",
            "2025-03-09 12:00:00.1234567",
            "2025-03-09 12:00:00.",
            "12:00",
        ),
        *(
            "2025-03-09 12:00:00 UTC",
            "2025-03-09",
            "2025-3-9 12:00",
            "٢٠٢٥-03-09 12:00",
            "",
            None,
        ),
    ]
    expected |= dict.fromkeys(malformed)
    assert apply_to_values(spark, times.parse_time, expected) == expected


def test_parse_time_with_extra_formats(spark):
    expected = {"09/03/2025 02:30": datetime(2025, 3, 9, 2, 30), "soon": None}
    parsed = apply_to_values(
        spark, lambda text: times.parse_time(text, ["dd/MM/yyyy HH:mm"]), expected
    )
    assert parsed == expected


def assert_parses_with_layouts(spark, layouts, cases):
    expected_indices = {text: index for text, index, _ in cases}
    expected_timestamps = {text: ts for text, _, ts in cases}
    assert (
        apply_to_values(
            spark, lambda text: times.time_layout_index(text, layouts), expected_indices
        )
        == expected_indices
    )
    assert (
        apply_to_values(
            spark, lambda text: times.parse_time(text, layouts), expected_timestamps
        )
        == expected_timestamps
    )


def test_layout_parses_only_valid_calendar_dates(spark):
    def build_case(year, month, day):
        text = f"{day:02}.{month:02}.{year}"
        is_valid = 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]
        return (text, 1, datetime(year, month, day)) if is_valid else (text, None, None)

    cases = [build_case(2024, month, day) for month in range(14) for day in range(33)]
    cases += [build_case(year, 2, 29) for year in range(1600, 2401)]
    assert_parses_with_layouts(spark, ["DD.MM.YYYY"], cases)


@pytest.mark.usefixtures("either_ansi_mode")
def test_layouts_handle_ambiguous_and_malformed_input(spark):
    layouts = [
        "YYYY MM DD hh",
        "YYYY hh DD MM",
        "($) ssmmhh YYYYMMDD00",
        "YYYY-DD-MM hh:mm",
    ]
    cases = [
        ("\u3000 2025 02 28 03\n", 1, datetime(2025, 2, 28, 3)),
        ("2025 02 29 03", 2, datetime(2025, 3, 29, 2)),
        ("\t($) 595823 2025123100", 3, datetime(2025, 12, 31, 23, 58, 59)),
        ("2025-12-01 00:00", 0, datetime(2025, 12, 1)),
        ("2025-13-01 00:00", 4, datetime(2025, 1, 13)),
    ]
    malformed = [
        *(
            "2025 02 28 24",
            "($) 605823 2025123100",
            "($) 596023 2025123100",
            "٢٠٢٥ 02 28 03",
        ),
        *(
            "x2025 02 28 03",
            "2025 02 28 03x",
            "2025 02 28 030",
            "2025 2 28 03",
            " ",
            "",
            None,
        ),
    ]
    assert_parses_with_layouts(
        spark, layouts, cases + [(text, None, None) for text in malformed]
    )


@batch_settings
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
            st.integers(-720, 840),
        ),
        min_size=40,
    )
)
def test_formatted_timestamps_round_trip(spark, samples):
    expected = {
        ts.replace(tzinfo=UTC)
        .astimezone(timezone(timedelta(minutes=utc_offset)))
        .isoformat(): ts
        for ts, utc_offset in samples
    }
    expected |= {f"{ts:%F %T}": ts.replace(microsecond=0) for ts, _ in samples}
    assert apply_to_values(spark, times.parse_time, expected) == expected


@batch_settings
@given(st.lists(st.datetimes(datetime(1960, 1, 1), datetime(2036, 1, 1)), min_size=40))
def test_calendar_fields(spark, timestamps):
    def extract_fields(time_col):
        utc_dates = [
            times.utc_day(time_col),
            times.utc_week(time_col),
            times.utc_month(time_col),
        ]
        local_fields = [
            fn(time_col, "Europe/Berlin")
            for fn in (times.local_weekday, times.local_hour)
        ]
        return F.concat_ws(" ", *utc_dates, *local_fields)

    def compute_expected(ts):
        day = ts.date()
        local = ts.replace(tzinfo=UTC).astimezone(ZoneInfo("Europe/Berlin"))
        monday = day - timedelta(day.weekday())
        return f"{day} {monday} {day.replace(day=1)} {local.isoweekday()} {local.hour}"

    timestamps += [datetime(2025, 10, 26, 0, 30), datetime(2025, 10, 26, 1, 30)]
    assert apply_to_values(spark, extract_fields, timestamps, "timestamp") == {
        ts: compute_expected(ts) for ts in timestamps
    }


def test_timezone_naive_values_are_treated_as_utc(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 7)
    df = create_df(
        spark, "clock timestamp_ntz, day date", [(dst_gap_ts, date(2025, 3, 9))]
    )
    converted = df.select([times.as_utc(df, name).alias(name) for name in df.columns])
    assert collect_tuples(converted) == [(dst_gap_ts, datetime(2025, 3, 9))]


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_number(spark):
    prices = {
        "40,5": 40.5,
        "\xa0-3. ": -3.0,
        "+.5": 0.5,
        "1E3": 1000.0,
        "1" * 30: float("1" * 30),
    }
    prices |= dict.fromkeys(["1.030,00", "1d", "1f", "0x1p3", "NaN", "Infinity"])
    prices |= dict.fromkeys(["1e999", "9" * 400, "41.20 EUR", "-", ".", "١", "", None])
    assert (
        apply_to_values(
            spark, lambda text: parse_number(text, decimal_comma=True), prices
        )
        == prices
    )

    numbers = apply_to_values(
        spark, lambda text: canonical(parse_number(text)), ["40,5", "-0.00"]
    )
    assert numbers["40,5"] is None
    assert math.copysign(1, numbers["-0.00"]) == 1


@pytest.mark.usefixtures("either_ansi_mode")
def test_division_by_zero_preserves_numerator_sign(spark):
    cases = [
        (1, 0, math.inf),
        (-1, 0, -math.inf),
        (2, -0.0, math.inf),
        (0, 0, None),
        (3, 2, 1.5),
    ]
    cases += [
        (None, 0, None),
        (4, None, None),
        (math.inf, math.inf, None),
        (math.nan, 1, None),
    ]
    df = create_df(spark, "a double, b double, wanted double", cases)
    assert df.filter(
        ~safe_divide(F.col("a"), F.col("b")).eqNullSafe(F.col("wanted"))
    ).isEmpty()


def test_whitespace_matches_unicode_property():
    all_chars = "".join(map(chr, range(0x110000)))
    assert list(WHITE_SPACE) == regex.findall(r"\p{White_Space}", all_chars)


@batch_settings
@given(
    st.lists(
        st.text(WHITE_SPACE + "DK1!~Ø\x1c\u200b\U0001d400", max_size=4), min_size=60
    )
)
def test_trimming(spark, texts):
    assert apply_to_values(spark, trimmed, texts) == {
        text: text.strip(WHITE_SPACE) for text in texts
    }


def test_first_whole_word(spark):
    expected = {
        "DK1": "DK1",
        "L2 DK2-DK1": "DK2",
        "_DK1_ (DK2)": "DK2",
        "\U0001f600DK1": "DK1",
    }
    expected |= dict.fromkeys(
        ["DK1_GB_EXP", "ØDK1", "DK10", "dk1", "\U0001d400DK1", "", None]
    )
    assert (
        apply_to_values(
            spark, lambda name: first_whole_word(name, ["DK1", "DK2"]), expected
        )
        == expected
    )


def test_parse_zones():
    assert parse_zones("DK1, DK2,") == parse_zones([" DK1", "DK2"]) == ["DK1", "DK2"]
    assert parse_zones([]) == parse_zones("") == []
    assert parse_zones(None) is None


@pytest.mark.parametrize(
    ("edges", "labels"),
    [
        ([0, 0], ["a"]),
        ([1, 0], ["a"]),
        ([0, math.nan], ["a"]),
        ([0], []),
        ([0, 1, 2], ["a"]),
    ],
)
def test_invalid_bands_are_rejected(edges, labels):
    with pytest.raises(ValueError, match="band"):
        Bands(edges, labels)
