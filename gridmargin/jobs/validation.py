"""Quarantine rows that the assessments would drop or that would distort them, recording why."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import is_finite
from gridmargin.functions.text import trimmed
from gridmargin.operators.prices import (
    PRICE_INPUTS,
    first_quote_aggregates,
    quote_rejection_reason,
    parse_quotes,
    filter_valid_quotes,
)
from gridmargin.operators.skew import lookup_join
from gridmargin.schema import NAME_COL, TIME_COL, ZONE_MTU_KEY, require_columns
from gridmargin.sources.provenance import PROVENANCE_COLUMNS
from gridmargin.storage.results import ResultFolder
from gridmargin.storage.scratch import materialize

_CHECKED_COLUMNS = (
    TIME_COL,
    "bidding_zone_from",
    NAME_COL,
    "tso",
    "cnec_type",
    "fmax",
    "ram",
    "aac",
)


def constraint_errors() -> Column:
    """Return a constraint row's validation errors as a comma-separated string, empty if valid."""

    def is_invalid_number(column: str) -> Column:
        return F.isnull(column) | ~is_finite(column)

    zone = trimmed("bidding_zone_from")
    checks = {
        "no_time": F.isnull(TIME_COL),
        "no_zone": F.isnull(zone) | (zone == ""),
        "padded_zone": (zone != F.col("bidding_zone_from")) & (zone != ""),
        "no_name": F.isnull(NAME_COL),
        "no_tso": F.isnull("tso"),
        "no_type": F.isnull("cnec_type"),
        "bad_fmax": is_invalid_number("fmax") | (F.col("fmax") < 0),
        "zero_fmax": F.col("fmax") == 0,
        "bad_ram": is_invalid_number("ram"),
        "bad_aac": is_invalid_number("aac"),
    }
    return F.concat_ws(
        ",", *[F.when(condition, error) for error, condition in checks.items()]
    )


def validate_constraints(
    constraints: DataFrame, output: str | None = None
) -> DataFrame:
    """Split constraints into the `accepted` and `quarantine` tables, and return the latter.

    Quarantined rows keep all their columns and gain a `reasons` column. Raises RuntimeError if the
    combined row count of the two stored tables differs from the input row count.
    """
    require_columns(
        constraints, [*PROVENANCE_COLUMNS, *_CHECKED_COLUMNS], "constraints"
    )
    with_reasons = constraints.withColumn("reasons", constraint_errors())
    results = ResultFolder(constraints.sparkSession, output)
    quarantine = results.write(
        "quarantine", with_reasons.filter(F.col("reasons") != "")
    )
    accepted = results.write(
        "accepted", with_reasons.filter(F.col("reasons") == "").drop("reasons")
    )

    n_input = constraints.count()
    n_stored = accepted.union(quarantine.drop("reasons")).count()
    if n_stored != n_input:
        raise RuntimeError(f"{n_input} rows were delivered, but {n_stored} were stored")
    return quarantine


def validate_prices(raw_prices: DataFrame, output: str | None = None) -> DataFrame:
    """Write all price rows dropped during cleaning to the `quarantine` table, and return it.

    Rows keep their original text and gain a `reason`. Duplicates are marked `repeat` (same price)
    or `conflict` (different price), and `kept_row_id` identifies the row that deduplication retains.
    """
    require_columns(raw_prices, [*PRICE_INPUTS, *PROVENANCE_COLUMNS], "prices")
    retained_quotes = materialize(
        filter_valid_quotes(parse_quotes(raw_prices))
        .groupBy(ZONE_MTU_KEY)
        .agg(*first_quote_aggregates(), F.count("*").alias("n_quotes"))
        .filter(F.col("n_quotes") > 1)
        .withColumnsRenamed({"price": "kept_price", "row_id": "kept_row_id"})
    )
    parsed = parse_quotes(
        raw_prices.withColumn("original", F.struct("*")), keep=["original"]
    )
    is_duplicate = F.isnull(quote_rejection_reason()) & (
        F.col("row_id") != F.col("kept_row_id")
    )
    duplicate_reason = F.when(
        F.col("price") == F.col("kept_price"), "repeat"
    ).otherwise("conflict")
    rejected = (
        lookup_join(parsed, retained_quotes, ZONE_MTU_KEY, "left")
        .select(
            "original.*",
            F.when(is_duplicate, duplicate_reason)
            .otherwise(quote_rejection_reason())
            .alias("reason"),
            F.when(is_duplicate, F.col("kept_row_id")).alias("kept_row_id"),
        )
        .filter(F.isnotnull("reason"))
    )
    return ResultFolder(raw_prices.sparkSession, output).write("quarantine", rejected)
