"""Tests for the scoring methods and reports on small inputs with hand-calculated results."""

import math

import pytest
from pyspark.sql import functions as F

from gridmargin.operators import convergence, reports
from gridmargin.operators.link import build_weighted_pairs, with_link_margin
from gridmargin.operators.margins import (
    credit_non_binding,
    non_redundant,
    compute_scoped_margins,
    with_margin_ratio,
)
from gridmargin.operators.prices import clean_prices
from gridmargin.operators.scoring import (
    compliant_share,
    weighted_share,
    worst_constraint,
)
from gridmargin.rules import Bands
from gridmargin.schema import MarginColumns, MissingColumnsError, PriceColumns
from tests.builders import MARGINS_SCHEMA, SCORES_SCHEMA, create_df, hour
from tests.comparison import assert_same_rows, collect_dicts, collect_tuples

T0, T1, T2 = hour(0), hour(1), hour(2)
HOME, INF = "TSO_DK", math.inf

EXPORTS_SCHEMA = (
    "row_id long, datetime_utc string, critical_branch_name string, "
    "fmax double, ram double, fref double, dk1 double, dk1_vl double"
)
EXPORT_ROWS = [
    (1, str(T0), "DK1_GB_EXP", 1000, 500, 800, 0, 0),
    (2, str(T0), "L1 DK1 N-1", 1000, 600, 10, 0.375, 0.125),
    (3, str(T0), "L2 DK2-DK1", 1000, 750, 20, 0, 0.125),
    (4, str(T1), "L1 DK1 N-1", 1000, 900, 10, 0.375, 0.125),
    (5, str(T0), "L3 DK1", 0, 50, 0, 0, 0),
    (6, str(T0), "L4_DK1_X", 1000, 100, 0, 0, 0),
]


@pytest.fixture(scope="module")
def constraints(spark):
    return create_df(
        spark,
        "row_id long, date_time_utc timestamp, bidding_zone_from string, cnec_name string, "
        "tso string, cnec_type string, fmax double, ram double, aac double, shadow_price double, "
        "non_redundant boolean",
        [
            (1, T0, "DK1", "A", HOME, "BRANCH", 1000, 600, 100, 0, True),
            (2, T0, "DK1", "B", HOME, "BRANCH", 1000, 900, 0, 5, True),
            (3, T1, "DK1", "B", HOME, "BRANCH", 1000, 400, 0, math.nan, True),
            (4, T1, "DK1", "A", HOME, "BRANCH", 500, 200, 0, 12.5, True),
            (5, T1, "DK1", "C", HOME, "BRANCH", 1000, 900, 0, 0, False),
            (6, T2, "DK1", "A", HOME, "BRANCH", 1000, 500, 0, 0, True),
            (7, T0, "DK2", "D", HOME, "BRANCH", 1000, 100, 0, 3, True),
            (8, T0, "DK2", "E", HOME, "BRANCH", 1000, 900, 0, 0, True),
            (9, T1, "DK2", "D", HOME, "BRANCH", 1000, 200, 0, -1, True),
            (10, T2, "DK2", "D", HOME, "BRANCH", 1000, 300, 0, 2, True),
            (11, T2, "DK2", "D", HOME, "BRANCH", 1000, 600, 0, 2, True),
            (12, T0, "SE4", "F", "OTHER", "BRANCH", 1000, 100, 0, 0, True),
            (13, T0, "DK1", "G", HOME, "OTHER", 1000, 100, 0, 0, True),
            (14, T0, "DK1", "H", HOME, "BRANCH", 0, 100, 0, 0, True),
            (15, T2, "DK1", "I", HOME, "BRANCH", None, 100, 0, None, True),
            (16, T2, " DK1 ", "J", HOME, "BRANCH", 1000, 100, 0, 1, True),
        ],
    )


@pytest.fixture(scope="module")
def margins(constraints):
    return compute_scoped_margins(constraints)


@pytest.fixture(scope="module")
def delivered_prices(spark):
    return create_df(
        spark,
        "row_id long, date_time_utc string, map_code string, price string",
        [
            (1, str(T0), "DK1", "50,00"),
            (2, str(T0), "DK2", "50.0"),
            (3, str(T0), " SE4", "50"),
            (4, str(T1), "DK1", "n/e"),
            (5, str(T1), "DK1", "40,5"),
            (6, str(T1), "DK1", "9"),
            (7, str(T1), "DK2", "40,5"),
            (8, str(T1), "SE4", "10"),
            (9, str(T1), "NO2", "7"),
            (10, str(T2), "DK1", "1030"),
            (11, str(T2), "DK2", "1.030,00"),
            (12, str(T2), "SE4", "1030"),
            (13, "junk", "DK1", "1"),
        ],
    )


def column(df, col_name: str) -> list:
    return [row[col_name] for row in collect_dicts(reports.sort_for_display(df))]


def collect_row_ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_tuples(df, "row_id")]


def create_exports_df(spark, rows):
    return create_df(spark, EXPORTS_SCHEMA, rows).withColumn(
        "file_name", F.lit("a.csv")
    )


def test_scope_filter_keeps_rows_with_null_fmax(constraints, margins):
    assert collect_row_ids(margins) == [*range(1, 12), 15, 16]
    assert collect_row_ids(margins.filter("ratio IS NULL")) == [15]
    assert collect_row_ids(compute_scoped_margins(constraints, operator="OTHER")) == [
        12
    ]
    assert collect_row_ids(compute_scoped_margins(constraints, cnec_type="OTHER")) == [
        13
    ]


def test_worst_constraint_trims_zones_and_breaks_ties_by_load_order(margins):
    worst_df = worst_constraint(margins)
    assert (
        column(worst_df, "worst_cnec")
        == column(worst_df, "cnec_name")
        == list("ABJDDD")
    )
    assert column(worst_df, "ratio") == [0.7, 0.4, 0.1, 0.1, 0.2, 0.3]
    assert column(worst_constraint(margins.drop("row_id")), "worst_cnec") == list(
        "AAJDDD"
    )


def test_compliant_share_goes_negative_on_duplicate_failing_rows(margins):
    assert column(compliant_share(margins), "score") == [1, 1 / 3, 0, 0.5, 0, -1]
    assert column(compliant_share(margins, threshold=0.4), "score") == [
        1,
        1,
        1,
        0.5,
        0,
        0,
    ]


def test_weighted_share_divides_by_total_weight(margins):
    assert column(weighted_share(margins), "score") == [1, 0.6, 0, 0.9, 0, 0]


def test_weighted_share_keeps_mtus_with_zero_total_weight(spark):
    rows = [
        ("DK1", T0, "A", 0.0, 0, None),
        ("DK1", T1, "A", 0.9, 900, 0),
        ("DK1", T1, "B", -0.9, -900, 0),
    ]
    shares_df = weighted_share(
        create_df(spark, f"{MARGINS_SCHEMA}, ram double, aac double", rows)
    )
    assert column(shares_df, "score") == [None, INF]


def test_non_binding_rows_are_credited_not_removed(margins):
    credited_df = credit_non_binding(margins)
    assert collect_row_ids(credited_df) == [*range(1, 12), 15]
    assert collect_row_ids(credited_df.filter("ratio <> 1")) == [2, 4, 7, 10, 11]
    assert column(worst_constraint(credited_df), "ratio") == [0.9, 0.4, 1, 0.1, 1, 0.3]
    assert column(compliant_share(credited_df), "score") == [1, 2 / 3, 1, 0.5, 1, -1]


@pytest.mark.parametrize(
    "method", [worst_constraint, compliant_share, weighted_share, credit_non_binding]
)
class TestEveryMethod:
    def test_accepts_zones_as_none_string_or_list(self, margins, method):
        all_zones_df = method(margins, None)
        assert_same_rows(
            method(margins, " DK2,"), all_zones_df.filter("bidding_zone = 'DK2'")
        )
        empty_df = method(margins, [])
        assert empty_df.isEmpty()
        assert empty_df.dtypes == method(margins).dtypes

    def test_error_lists_all_missing_columns(self, margins, method):
        with pytest.raises(
            MissingColumnsError, match="date_time_utc, cnec_name, ratio"
        ):
            method(margins.drop("ratio", "cnec_name", "date_time_utc"))

    def test_accepts_custom_column_names_and_string_values(self, margins, method):
        string_typed_df = margins.withColumns(
            {
                "at": F.date_format("date_time_utc", "yyyy-MM-dd'T'HH:mmXXX"),
                "share": F.col("ratio").cast("string"),
                "area": F.col("bidding_zone"),
            }
        ).drop("date_time_utc", "ratio", "bidding_zone")
        expected_df = method(margins)
        actual_df = method(
            string_typed_df,
            columns=MarginColumns(time="at", zone="area", ratio="share"),
        )
        assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_compliance_rate_is_zero_for_zone_with_no_compliant_mtus(margins):
    rates_df = reports.compute_compliance_rate(worst_constraint(margins), score="ratio")
    assert collect_tuples(rates_df) == [("DK1", 3, 1, 100 / 3), ("DK2", 3, 0, 0)]


def test_compliance_rate_counts_mtu_if_any_row_complies(margins):
    rates_df = reports.compute_compliance_rate(margins, score="ratio")
    assert collect_tuples(rates_df.drop("pct_compliant")) == [
        (" DK1 ", 1, 0),
        ("DK1", 3, 2),
        ("DK2", 3, 1),
    ]


def test_bands_are_left_closed_and_included_when_empty(margins):
    bands_df = reports.compute_band_distribution(
        worst_constraint(margins), score="ratio"
    )
    one_third_pct = 100 / 3
    assert column(bands_df, "pct_noncompliant") == [
        one_third_pct,
        one_third_pct,
        0,
        0,
        one_third_pct,
        2 * one_third_pct,
        0,
        0,
    ]
    assert column(bands_df, "pct_compliant") == [0, 0, 0, one_third_pct, 0, 0, 0, 0]


def test_band_divides_compliant_and_noncompliant_row_counts_by_mtu_count(spark):
    rows = [
        ("DK1", T0, 0.1),
        (" DK1", T0, 0.8),
        ("DK1", T0, 0.9),
        ("DK1", T1, INF),
        ("SE4", T0, 0),
    ]
    bands_df = reports.compute_band_distribution(
        create_df(spark, SCORES_SCHEMA, rows), bands=Bands([0, INF], ["any"])
    )
    assert collect_tuples(bands_df) == [("DK1", 0.7, 0, "any", 100, 50)]


def test_unparseable_prices_are_dropped_before_deduplication(delivered_prices):
    assert collect_row_ids(clean_prices(delivered_prices)) == [
        1,
        2,
        3,
        5,
        7,
        8,
        9,
        10,
        12,
    ]

    price_cols = PriceColumns(
        time="DateTime(UTC)", zone="MapCode", price="Price[Currency/MWh]"
    )
    renamed_df = delivered_prices.toDF(
        "row_id", price_cols.time, price_cols.zone, price_cols.price
    )
    assert collect_row_ids(clean_prices(renamed_df, "SE4", price_cols)) == [3, 8, 12]


def test_converged_periods_are_excluded_per_zone(spark, margins, delivered_prices):
    converged_df = convergence.find_converged_periods(
        clean_prices(delivered_prices),
        convergence.build_membership_lookup_from_mapping(spark),
    )
    assert collect_tuples(converged_df) == [
        ("DK1", T0, 2, 50),
        ("DK1", T1, 2, 40.5),
        ("DK2", T0, 3, 50),
    ]

    unconverged_df = convergence.exclude_converged(non_redundant(margins), converged_df)
    assert collect_row_ids(unconverged_df) == [6, 9, 10, 11, 15, 16]
    assert collect_row_ids(
        convergence.exclude_converged(unconverged_df, converged_df)
    ) == collect_row_ids(unconverged_df)


def test_link_margin(spark):
    link_margins_df = with_link_margin(create_exports_df(spark, EXPORT_ROWS))
    result_cols = (
        "row_id",
        "bidding_zone",
        "mncc",
        "ratio_with_mncc",
        "ratio_without_mncc",
    )
    assert collect_tuples(link_margins_df, *result_cols) == [
        (1, None, 0, 0.5, 0.5),
        (2, "DK1", 200, 0.8, 0.6),
        (3, "DK2", -100, 0.65, 0.75),
        (4, "DK1", None, None, 0.9),
        (5, "DK1", 0, INF, INF),
        (6, None, 0, 0.1, 0.1),
    ]
    recomputed_df = with_margin_ratio(link_margins_df, terms=("ram", "aac", "mncc"))
    assert recomputed_df.filter("NOT ratio <=> ratio_with_mncc").isEmpty()


def test_duplicate_forecast_double_counts_rows_in_its_period(spark):
    exports_df = create_exports_df(spark, [*EXPORT_ROWS, (7, *EXPORT_ROWS[0][1:])])
    assert with_link_margin(exports_df).count() == 13

    cols_without_mncc = MarginColumns(ratio="ratio_without_mncc")
    shares_df = compliant_share(
        build_weighted_pairs(exports_df), columns=cols_without_mncc, copies="copies"
    )
    assert column(shares_df, "score") == [0, 1, 1]
    assert_same_rows(
        shares_df,
        compliant_share(with_link_margin(exports_df), columns=cols_without_mncc),
    )
