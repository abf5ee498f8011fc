"""Tests for invariants that the scoring methods and reports must satisfy for any input."""

import pytest
from pyspark.sql import functions as F

from gridmargin.operators.reports import (
    compute_band_distribution,
    compute_compliance_rate,
)
from gridmargin.operators.scoring import (
    compliant_share,
    weighted_share,
    worst_constraint,
)
from gridmargin.plans.tables import Tables
from gridmargin.schema import CONSTRAINT_MTU_KEY, ZONE_COL, ZONE_MTU_KEY
from tests.comparison import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def tables(spark, awkward_data):
    return Tables(spark, awkward_data)


@pytest.mark.parametrize("method", [worst_constraint, compliant_share, weighted_share])
def test_scores_are_independent_of_partitioning_and_row_order(tables, method):
    shuffled_df = tables.margins.repartition(7, "ram").sortWithinPartitions(
        F.desc("row_id")
    )
    assert_same_rows(method(shuffled_df, None), method(tables.margins, None))


def test_duplicate_rows_do_not_change_worst_constraint(tables):
    duplicated_df = tables.margins.union(tables.margins)
    assert_same_rows(worst_constraint(duplicated_df), worst_constraint(tables.margins))


def test_deduplicated_share_is_one_iff_worst_constraint_complies(tables):
    deduped_df = tables.margins.groupBy(CONSTRAINT_MTU_KEY).agg(
        F.max("ratio").alias("ratio")
    )
    joined_df = compliant_share(deduped_df, None).join(
        worst_constraint(deduped_df), ZONE_MTU_KEY, "full"
    )
    pairs = collect_tuples(joined_df, "score", "ratio")
    assert all(0 <= share <= 1 for share, _ in pairs)
    assert {(share == 1, ratio >= 0.7) for share, ratio in pairs} == {
        (True, True),
        (False, False),
    }


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.8])
def test_band_percentages_sum_to_compliance_rate(tables, threshold):
    totals_df = (
        compute_band_distribution(tables.scores, None, threshold)
        .groupBy(ZONE_COL)
        .agg(
            F.sum("pct_compliant").alias("good"), F.sum("pct_noncompliant").alias("bad")
        )
    )
    rates_df = compute_compliance_rate(tables.scores, threshold)
    assert_same_rows(
        totals_df, rates_df.selectExpr(ZONE_COL, "pct_compliant good", "100 - good bad")
    )
