"""Test queries against hand-computed results, covering ties, nulls and the 70% boundary."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from gridmargin.plans.catalog import QUERIES
from tests.builders import hour
from tests.comparison import assert_same_rows, collect_dicts
from tests.small_tables import (
    constraint_row,
    export_row,
    forecast_row,
    zone_group_rows,
    price_row,
    revision_row,
    target_row,
    file_line_rows,
    write_tables,
)

JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)
FEBRUARY = 31 * 24
JULY = 181 * 24
OCTOBER = 273 * 24
H0, H1, H2, H3, H4 = map(hour, range(5))

TWO_ZONE_GROUP = zone_group_rows("DK1", "DK1", "DK2")
TWO_METHOD_HOURS = [
    *(
        constraint_row(0, "A", 70, shadow_price=5),
        constraint_row(0, "B", 30, non_redundant=False),
    ),
    *(
        constraint_row(1, "A", 50, shadow_price=5),
        price_row(1, "DK1", 9),
        price_row(1, "DK2", "9,0"),
        *TWO_ZONE_GROUP,
    ),
]

# Query name -> (input rows, expected rows, optional filter predicate for large results).
CASES = {
    "ingest_summary": (
        [
            constraint_row(0, "A", 1),
            constraint_row(2, "A", 1, file_name="b"),
            price_row(0, "DK1", 1, date_time_utc="12:00"),
        ],
        [
            ("fb_domain", False, "a", 1, 1, 15, 0, H0, H0),
            ("fb_domain", False, "b", 1, 1, 15, 0, H2, H2),
            ("fb_domain", True, "ALL", 2, 2, 15, 0, H0, H2),
            ("spot_prices", False, "a", 1, 1, 6, 1, None, None),
            ("spot_prices", True, "ALL", 1, 1, 6, 1, None, None),
        ],
    ),
    "mtu_coverage_gaps": (
        [
            constraint_row(0, "A", 1),
            constraint_row(1, None, 1),
            constraint_row(3.25, "A", 1),
            constraint_row(1, "A", 1, " DK2"),
        ],
        [
            ("fb_domain", "DK1", H1, H2, 2),
            ("fb_domain", "DK2", H0, H0, 1),
            ("fb_domain", "DK2", H2, H3, 2),
        ],
    ),
    "repeated_constraint_audit": (
        [
            constraint_row(0, "A", 70),
            constraint_row(0, "a", 70),
            constraint_row(0, "A", 69, file_name="b"),
            constraint_row(0, "A", 70),
        ],
        [("DK1", H0, "A", 3, 2, 2, 1, 4, 0.69, 0.7, True)],
    ),
    "link_forecast_audit": (
        [
            *(export_row(h, None, 1) for h in range(5)),
            forecast_row(1, math.nan),
            forecast_row(2, 1),
            forecast_row(2, 2),
        ]
        + [
            forecast_row(3, 0.0),
            forecast_row(3, -0.0),
            forecast_row(4, 1),
            forecast_row(5, None),
        ],
        [
            ("a", str(H0), 1, 0, 0, "missing"),
            ("a", str(H1), 1, 1, 0, "no_flow"),
            ("a", str(H2), 1, 2, 2, "conflicting"),
            ("a", str(H3), 1, 2, 1, "repeated"),
        ],
    ),
    "reconcile_link_with_domain": (
        [
            constraint_row(0, "A", None),
            export_row(0, "A", math.nan),
            constraint_row(0, "B", 1),
            constraint_row(0, "B", 2),
            export_row(0, "B", 2),
        ]
        + [
            constraint_row(0, "C", 3, "SE4"),
            export_row(0, "C", 3),
            constraint_row(0, "D", 4),
            forecast_row(0, 1),
        ],
        [
            (H0, "B", "differs", 100.0, 1.0, 100.0, 2.0),
            (H0, "C", "only_link", None, None, 100.0, 3.0),
            (H0, "D", "only_domain", 100.0, 4.0, None, None),
        ],
    ),
    "validate_domain_rows": (
        [constraint_row(0, "A", -5), constraint_row(0, None, math.inf, "DK1\t", fmax=0)]
        + [constraint_row(0, "A", 1, " ", fmax=-1, tso=None)],
        [
            (2, "a", "padded_zone,no_name,zero_fmax,bad_ram"),
            (3, "a", "no_zone,no_tso,bad_fmax"),
        ],
    ),
    "validate_spot_rows": (
        [
            price_row(0, "DK1", "n/e"),
            price_row(0, "DK1", 1),
            price_row(0, " DK1", "1,0"),
            price_row(0, "DK1", 2),
            price_row(0, None, "x"),
        ],
        [
            (1, "a", "bad_price", None),
            (3, "a", "repeat", 2),
            (4, "a", "conflict", 2),
            (5, "a", "no_zone", None),
        ],
    ),
    "method_scores_side_by_side": (
        TWO_METHOD_HOURS,
        [
            ("DK1", H0, 0.3, 0.5, 0.7, 0.7, 1.0, 0.7),
            ("DK1", H1, 0.5, 0.0, 0.0, 0.5, 0.0, None),
        ],
    ),
    "method_agreement": (
        TWO_METHOD_HOURS,
        [
            ("DK1", "binding_share", "worst", 0, 1, 0, 1, 50.0),
            ("DK1", "binding_worst", "worst", 0, 1, 0, 1, 50.0),
            ("DK1", "compliant_share", "worst", 0, 0, 0, 2, 100.0),
            ("DK1", "unconverged_worst", "worst", 0, 1, 0, 0, 0.0),
            ("DK1", "weighted_share", "worst", 0, 1, 0, 1, 50.0),
        ],
        "method_b = 'worst'",
    ),
    "zone_ranking_by_method": (
        [
            constraint_row(0, "A", 70, "X"),
            constraint_row(0, "A", 80, "Y"),
            constraint_row(1, "A", 90, "Y"),
            constraint_row(0, "A", 69, "Z"),
        ],
        [
            ("worst", "X", 1, 1, 100.0, 1),
            ("worst", "Y", 2, 2, 100.0, 1),
            ("worst", "Z", 1, 0, 0.0, 3),
        ],
        "method_name = 'worst'",
    ),
    "threshold_sweep": (
        [
            constraint_row(0, "A", 35),
            constraint_row(0, "B", 70),
            constraint_row(0, "C", 90),
            constraint_row(0, "D", 90),
            constraint_row(0, "E", None),
        ],
        [
            ("DK1", 35, 1, 1, 1, 100.0, 100.0),
            ("DK1", 70, 1, 0, 1, 0.0, 100.0),
            ("DK1", 75, 1, 0, 0, 0.0, 0.0),
        ],
        "threshold_pct IN (35, 70, 75)",
    ),
    "compliance_rollup": (
        [
            constraint_row(FEBRUARY - 1, "A", 70),
            constraint_row(FEBRUARY, "A", 60),
            constraint_row(FEBRUARY, "A", 90, "ALL"),
        ],
        [
            ("month", JAN, True, "ALL", 1, 1, 100.0, 0.7),
            ("month", FEB, True, "ALL", 2, 1, 50.0, 0.6),
            ("year", JAN, True, "ALL", 3, 2, 200 / 3, 0.6),
        ],
        "all_zones AND grain IN ('month', 'year')",
    ),
    "compliance_by_market_hour": (
        [
            constraint_row(23, "A", 70),
            constraint_row(23.25, "A", 69),
            constraint_row(JULY, "A", 10),
        ],
        [("DK1", 4, 0, 2, 1, 50.0, 0.69), ("DK1", 2, 2, 1, 0, 0.0, 0.1)],
    ),
    "rolling_compliance": (
        [
            constraint_row(0, "A", 10),
            constraint_row(167, "A", 70),
            constraint_row(168, "A", 80),
        ],
        [
            ("DK1", H0, 0.1, 1, 0, 0.0, 0.1),
            ("DK1", hour(167), 0.7, 2, 1, 50.0, 0.1),
            ("DK1", hour(168), 0.8, 2, 2, 100.0, 0.7),
        ],
    ),
    "noncompliance_episodes": (
        [
            constraint_row(1, "Z", 10),
            constraint_row(0, "A", 10),
            constraint_row(2, "A", 70),
            constraint_row(3, "A", 20),
            constraint_row(4.25, "B", 30),
        ],
        [
            ("DK1", H0, H1, 2, 0.1, "Z"),
            ("DK1", H3, H3, 1, 0.2, "A"),
            ("DK1", hour(4.25), hour(4.25), 1, 0.3, "B"),
        ],
    ),
    "margin_duration_curve": (
        [
            constraint_row(0, "A", 90),
            constraint_row(1, "A", 70),
            constraint_row(2, "A", 70),
            constraint_row(3, "A", 10),
        ],
        [
            ("DK1", 25, 4, 0.9),
            ("DK1", 26, 4, 0.7),
            ("DK1", 75, 4, 0.7),
            ("DK1", 76, 4, 0.1),
        ],
        "pct_of_time IN (25, 26, 75, 76)",
    ),
    "compliance_against_targets": (
        [
            constraint_row(0, "A", 50),
            constraint_row(1, "A", 50),
            constraint_row(2, "A", 70),
            constraint_row(3, "A", 60),
        ]
        + [
            target_row(0, 2, 0.6),
            target_row(0, 1, 0.5),
            target_row(4, 2, 0.1),
            target_row(0, 9, math.nan),
        ],
        [("DK1", JAN, 4, 2, 2, 1, 50.0)],
    ),
    "compliance_as_published": (
        [
            constraint_row(1, "A", 70, published_at=H0),
            constraint_row(1, "B", 69, published_at=H1),
            constraint_row(2, "A", 70),
        ],
        [("DK1", 2, 2, 1, 1, 1, 1)],
    ),
    "border_compliance": (
        [constraint_row(h, "A", 70, "X", bidding_zone_to=" Y") for h in (0, 1)]
        + [
            constraint_row(0, "B", 69, "Y", bidding_zone_to=to_zone)
            for to_zone in ("X", "Y", None)
        ],
        [("X", "Y", JAN, 2, 1, 2, 0, 2, 1)],
    ),
    "time_weighted_compliance": (
        [
            constraint_row(0, "A", 70),
            constraint_row(1, "A", 70),
            constraint_row(1.25, "A", 69),
            constraint_row(2.5, "A", 69),
        ],
        [("DK1", JAN, 4, 2, 50.0, 1.75, 1.25, 500 / 7, 1.25)],
    ),
    "compliance_dependence": (
        [
            constraint_row(0, "A", 60, aac=10),
            constraint_row(1, "A", 40, fmax=50),
            constraint_row(2, "A", 90),
            constraint_row(2, "B", 90, fmax=-100),
        ],
        [("DK1", JAN, 3, 2, 200 / 3, 1, 1)],
    ),
    "operator_accountability": (
        [
            constraint_row(0, "A", 69),
            constraint_row(0, "B", 69, tso=None),
            constraint_row(1, "A", 69),
            constraint_row(1, "B", 70, tso=None),
        ],
        [("DK1", "TSO_DK", 2, 2, 1, 0.0), ("DK1", None, 2, 1, 0, 50.0)],
    ),
    "compliance_change_attribution": (
        [
            constraint_row(0, "A", 10),
            constraint_row(0, "A", 20),
            constraint_row(0, "B", 10),
            constraint_row(1, "B", 70),
        ]
        + [
            constraint_row(FEBRUARY, "B", 70),
            constraint_row(FEBRUARY, "C", 69),
            constraint_row(JULY, "C", 69),
        ],
        [
            ("DK1", FEB, "A", 25.0, 0.0, 25.0, "retired"),
            ("DK1", FEB, "B", 25.0, 0.0, 25.0, "continuing"),
            ("DK1", FEB, "C", 0.0, 100.0, -100.0, "new"),
        ],
    ),
    "report_restatements": (
        [
            constraint_row(0, "A", 70),
            constraint_row(0, "B", 69, published_at=hour(24)),
            constraint_row(0, "A", 9, published_at=hour(99)),
        ]
        + [revision_row(50, "UPSERT", constraint_row(0, "B", 70))]
        + [revision_row(80, "DELETE", constraint_row(0, name, None)) for name in "AB"],
        [
            ("DK1", JAN, hour(24), 1, 1, 100.0, 1, 0, 0, 0),
            ("DK1", JAN, hour(48), 1, 0, 0.0, 0, 0, 0, 1),
            ("DK1", JAN, hour(72), 1, 1, 100.0, 0, 0, 1, 0),
            ("DK1", JAN, hour(96), 0, 0, None, 0, 1, 0, 0),
        ],
    ),
    "limiting_constraint_ranking": (
        [
            constraint_row(0, "B", 10),
            constraint_row(0, "A", 10),
            constraint_row(1, "A", 69),
            constraint_row(2, "C", 70),
        ],
        [("DK1", 1, "A", 1, 0.69, 50.0), ("DK1", 2, "B", 1, 0.1, 50.0)],
    ),
    "shadow_price_ranking": (
        [
            constraint_row(0, "B", 70, shadow_price=3),
            constraint_row(1, "B", 69, shadow_price=1),
            constraint_row(0, "A", 9, shadow_price=4),
        ]
        + [
            constraint_row(0, "C", 9, shadow_price=99),
            constraint_row(0, "C", 9, shadow_price=math.nan),
        ],
        [("DK1", 1, "A", 1, 1, 4.0, 4.0, 50.0), ("DK1", 2, "B", 2, 1, 4.0, 3.0, 50.0)],
    ),
    "constraint_scorecard": (
        [
            constraint_row(0, "A", 1),
            constraint_row(0, "A", 70, shadow_price=1),
            constraint_row(1, "A", 50, non_redundant=None),
        ],
        [("DK1", "A", JAN, 2, 1, 1, 0, 1, 0.5, 0.6)],
    ),
    "shortfall_cost": (
        [
            constraint_row(0, "A", 50, shadow_price=2),
            constraint_row(0, "B", 60),
            constraint_row(0, "C", 5, fmax=-9),
            constraint_row(24, "A", 70),
        ],
        [
            ("DK1", JAN, 3, 2, 30.0, 20.0, 40.0),
            ("DK1", date(2025, 1, 2), 1, 0, 0.0, 0.0, 0.0),
        ],
    ),
    "element_compliance": (
        [
            constraint_row(*row, cne_name="L")
            for row in [(0, "B", 9), (0, "C", 9), (1, "A", 9), (2, "C", 70)]
        ]
        + [constraint_row(2, "D", 9)],
        [("L", 3, 3, 1, 100 / 3, "A")],
    ),
    "fmax_rating_history": (
        [
            constraint_row(0, "A", 1),
            constraint_row(2, "A", 1),
            constraint_row(3, "A", 1),
            constraint_row(3, "A", 1, fmax=0),
            constraint_row(4, "A", 1),
        ],
        [
            ("DK1", "A", H0, H3, 100.0, None, 2),
            ("DK1", "A", H3, H4, 0.0, 100.0, 1),
            ("DK1", "A", H4, None, 100.0, 0.0, 1),
        ],
    ),
    "margin_outliers": (
        [constraint_row(h, "A", 50 + h % 3) for h in range(23)]
        + [constraint_row(23, "A", 500), constraint_row(0, "B", 500)],
        [(24, "DK1", "A", hour(23), 5.0, 0.51, 0.01)],
    ),
    "single_fix_gain": (
        [
            constraint_row(0, "A", 9),
            constraint_row(0, "A", 9),
            constraint_row(1, "A", 9),
            constraint_row(1, "B", 69),
            constraint_row(2, "B", 70),
            constraint_row(3, "B", 70),
        ],
        [("DK1", "A", 2, 1, 50.0, 75.0), ("DK1", "B", 1, 0, 50.0, 50.0)],
    ),
    "co_failing_constraints": (
        [constraint_row(h, name, 9, cne_name="L") for h in (0, 1) for name in "AB"]
        + [constraint_row(0, name, 9) for name in "FEDC"]
        + [constraint_row(1, "F", 69), constraint_row(1, "C", 70)],
        [("DK1", "A", 1, "F", 2, 2, 1.0), ("DK1", "A", 2, "C", 1, 2, 0.5)]
        + [("DK1", "A", 3, "D", 1, 2, 0.5)],
        "cnec_name = 'A'",
    ),
    "constraint_registry": (
        [
            constraint_row(0, "Æ DK1", 1, "DK2 "),
            constraint_row(1, "Æ DK1", 1, "SE4", tso=None),
            constraint_row(0, "_/", 1),
            forecast_row(0, 1),
        ]
        + [
            export_row(0, "Æ/DK1", 1),
            export_row(1, "Æ/DK1", 1),
            export_row(0, " æ_dk1", 1),
        ],
        [("æ dk1", "Æ DK1", 3, "DK2", "TSO_DK", H0, H1, 2, 3, 1, 2)],
    ),
    "convergence_rate_monthly": (
        [
            *TWO_ZONE_GROUP,
            *(price_row(h, "DK1", 10) for h in range(4)),
            price_row(0, "DK2", 10),
            price_row(0, "DK2", 99),
        ]
        + [price_row(1, "DK2", 10.01), price_row(2, "DK2", 20), price_row(9, "DK2", 1)],
        [("DK1", JAN, 4, 3, 1, 2, 2, 3, 25.0, 10.01 / 3)],
    ),
    "convergence_group_sensitivity": (
        [constraint_row(0, "A", 70), price_row(0, "DK1", 1), price_row(0, "DK2", 1)],
        [("with_no2", JAN, 0, 1, 1, 100.0), ("without_no2", JAN, 1, 0, 0, None)],
    ),
    "unconverged_whole_hour": (
        [
            *zone_group_rows("DK1", "DK1"),
            constraint_row(0.25, "A", 9),
            price_row(0, "DK1", 1),
            constraint_row(OCTOBER, "A", 70),
            constraint_row(1, "A", 9),
        ]
        + [price_row(OCTOBER + quarter / 4, "DK1", 1) for quarter in range(3)],
        [("DK1", 1, 2, 1, 1, 50.0)],
    ),
    "price_correction_impact": (
        [
            *TWO_ZONE_GROUP,
            price_row(0, "DK1", 5),
            price_row(0, "DK2", 7),
            price_row(0, "DK2", 5, sequence_no="10"),
        ]
        + [
            price_row(0, "DK2", 8, sequence_no="9"),
            price_row(1, "DK1", 5),
            price_row(1, "DK2", 5),
            price_row(1, "DK2", 6),
        ],
        [
            ("DK1", H0, "now_converged", 2.0, 0.0),
            ("DK1", H1, "no_longer_converged", 0.0, 1.0),
        ],
    ),
    "price_spread_by_band": (
        [
            *TWO_ZONE_GROUP,
            constraint_row(0, "A", 70),
            constraint_row(1, "A", 70),
            constraint_row(2, "A", 20),
            price_row(2, "DK1", 1),
        ]
        + [
            price_row(0, "DK1", 1),
            price_row(0, "DK2", 1),
            price_row(1, "DK1", -1),
            price_row(1, "DK2", 3),
        ],
        [("DK1", 1, 1, 0, 0, None, None), ("DK1", 3, 2, 2, 1, 2.0, 4.0)],
    ),
    "link_mncc_impact": (
        [
            export_row(0, "A DK1", 60, 0.5),
            forecast_row(0, 20),
            export_row(1, "A DK1", 70, 0.5),
            forecast_row(1, -2),
            forecast_row(1, -2),
        ]
        + [export_row(2, "A DK1", 70)],
        [
            ("DK1", H0, 1, 1, 0, 1.0, 0.0, "gained"),
            ("DK1", H1, 1, 0, 2, -1.0, 1.0, "lost"),
        ],
    ),
    "link_effect_by_constraint": (
        [
            export_row(0, "A DK1", 60, 10),
            export_row(0, "B DK1", 60, 0),
            forecast_row(0, -7),
            forecast_row(0, 1),
            forecast_row(0, -1e308),
        ]
        + [forecast_row(0, None), export_row(0, "A DK1", 60, 10, fmax=0)],
        [
            ("DK1", "A DK1", "export", 1, 1, 0, 10.0, 10.0, 10.0),
            ("DK1", "B DK1", "import", 1, 0, 0, 0.0, 0.0, 0.0),
        ],
    ),
    "link_compliant_flow_range": (
        [
            export_row(0, "A DK1", 60, 0.5),
            export_row(0, "B DK1", 80, -0.25),
            export_row(0, "C DK1", 70),
            export_row(1, "C DK1", 69),
        ],
        [("DK1", H0, 20.0, 40.0, 0, True), ("DK1", H1, None, None, 1, False)],
    ),
    "link_flow_response_fit": (
        [forecast_row(h, h) for h in range(24)]
        + [export_row(h, "A DK1", 50 - 2 * h, 0.5) for h in range(24)]
        + [
            export_row(h, name, 70)
            for name, n in (("B DK1", 24), ("C DK1", 23))
            for h in range(n)
        ],
        [
            ("DK1", "A DK1", 24, -2.0, 50.0, 1.0, 0.5),
            ("DK1", "B DK1", 24, 0.0, 70.0, None, 0.0),
        ],
    ),
    "hub_exchange_limits": (
        file_line_rows(
            "link_file_lines",
            "Datetime_UTC,criticalBranch_name,fMax,ram,DK1,SE4",
            *(
                f"{H0},{row}"
                for row in ("B,100,10,0.5,0", "A,40,5,0.5,0.25", "C,9,1,0.5,0.5")
            ),
            *(f"{H0},{row}" for row in (" DK1_GB_EXP,9,1,1,0", "D,9,1,1,#N/A")),
        ),
        [(H0, "DK1", "SE4", 2, 20.0, "A", 112.0)],
    ),
    "load_further_columns": (
        file_line_rows(
            "spot_file_lines", "MapCode\t Unit\t\tUnit", 'DK1\t" 1,5"\t2\t3', "", "DK2"
        )
        + file_line_rows("link_file_lines", "ram, ram", "1,-0,surplus"),
        [
            ("spot_file_lines", "a.csv", 2, "Unit", " 1,5", None),
            ("spot_file_lines", "a.csv", 4, "Unit", None, None),
            ("link_file_lines", "a.csv", 2, " ram", "-0", 0.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently and yield their futures, keyed by query name."""
    items = [item for item in request.session.items if item.module is request.module]

    def run_case(name: str, data_dir) -> list[dict]:
        rows, _, *condition = CASES[name]
        result = QUERIES[name](spark, write_tables(data_dir, rows))
        return collect_dicts(result.filter(*condition) if condition else result)

    pool = ThreadPoolExecutor(6)
    names = [item.callspec.params["name"] for item in items]
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    actual = results[name].result()
    assert actual
    assert_same_rows(
        actual, [dict(zip(actual[0], row, strict=True)) for row in CASES[name][1]]
    )
