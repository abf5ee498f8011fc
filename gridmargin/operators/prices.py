"""Parse, validate and deduplicate raw prices to one row per zone and timestamp."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import as_number, canonical
from gridmargin.functions.text import trimmed
from gridmargin.functions.times import as_utc, time_layout_index
from gridmargin.operators.frames import with_columns_evaluated_once
from gridmargin.operators.picks import top_n_per_group
from gridmargin.rules import Zones, parse_zones
from gridmargin.schema import (
    PRICE_COLUMNS,
    TIME_COL,
    ZONE_COL,
    ZONE_MTU_KEY,
    PriceColumns,
    require_columns,
)

PRICE_INPUTS = (
    PRICE_COLUMNS.time,
    PRICE_COLUMNS.zone,
    PRICE_COLUMNS.price,
    PRICE_COLUMNS.order,
)

# Sort keys that determine the latest version of a price, in order of precedence.
RECENCY_COLUMNS = ("update_time_utc", "sequence_no", "row_id")


def parse_prices(
    delivered: DataFrame,
    columns: PriceColumns = PRICE_COLUMNS,
    time_layouts: Sequence[str] = (),
) -> DataFrame:
    """Parse the timestamp, price and sequence number columns that are present.

    Unparseable values become null and no rows are dropped. Prices may use a decimal comma, and
    timestamps may use any format in `time_layouts`.
    """
    parse_timestamp = partial(as_utc, layouts=time_layouts)
    parsers = {
        columns.time: parse_timestamp,
        columns.price: _parse_price,
        columns.update_time: parse_timestamp,
        columns.sequence: _parse_sequence_no,
    }
    return delivered.withColumns(
        {
            name: parse(delivered, name)
            for name, parse in parsers.items()
            if name in delivered.columns
        }
    )


def diagnose_time_parsing(
    delivered: DataFrame, time_layouts: Sequence[str]
) -> DataFrame:
    """Return each parsed row with its raw `time_text` and the matching format's `layout_no`.

    Use this to check timestamp formats against raw data, e.g. when day and month may be swapped.
    """
    require_columns(delivered, ["row_id", TIME_COL, "price"], "prices")
    time_text = F.col(TIME_COL).cast("string")
    with_diagnostics = delivered.withColumns(
        {
            "time_text": time_text,
            "layout_no": time_layout_index(time_text, time_layouts),
        }
    )
    parsed_cols = [
        name
        for name in (TIME_COL, "update_time_utc", "price")
        if name in delivered.columns
    ]
    return parse_prices(with_diagnostics, time_layouts=time_layouts).select(
        "row_id", "time_text", "layout_no", *parsed_cols
    )


def parse_quotes(
    delivered: DataFrame,
    columns: PriceColumns = PRICE_COLUMNS,
    with_recency: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each raw row into a trimmed zone, timestamp, price and `row_id`.

    Unparseable values become null. `with_recency` adds the update time and sequence number, which
    are null if absent from the input. `keep` lists additional columns to pass through.
    """
    required_cols = [columns.time, columns.zone, columns.price, columns.order, *keep]
    require_columns(delivered, required_cols, "prices")
    parsed_cols = {
        ZONE_COL: trimmed(columns.zone),
        TIME_COL: as_utc(delivered, columns.time),
        "price": _parse_price(delivered, columns.price),
    }
    if with_recency:
        missing_cols = {columns.update_time, columns.sequence} - set(delivered.columns)
        delivered = delivered.withColumns(
            {name: F.lit(None).cast("string") for name in missing_cols}
        )
        parsed_cols["update_time_utc"] = as_utc(delivered, columns.update_time)
        parsed_cols["sequence_no"] = _parse_sequence_no(delivered, columns.sequence)
    parsed = with_columns_evaluated_once(delivered, parsed_cols)
    return parsed.select(*parsed_cols, F.col(columns.order).alias("row_id"), *keep)


def quote_rejection_reason() -> Column:
    """Return a quote's first validation failure, or null if it is valid."""
    return (
        F.when(F.isnull(TIME_COL), "bad_time")
        .when(F.isnull(ZONE_COL), "no_zone")
        .when(F.isnull("price"), "bad_price")
    )


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Filter to quotes with a non-null timestamp, zone and price."""
    return quotes.filter(F.isnull(quote_rejection_reason()))


def first_quote_aggregates() -> list[Column]:
    """Return aggregate expressions for the `price` and `row_id` of the first delivered quote."""
    return [F.min_by("price", "row_id").alias("price"), F.min("row_id").alias("row_id")]


def deduplicate_quotes(usable_quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes by zone and timestamp, keeping the lowest `row_id`."""
    return usable_quotes.groupBy(ZONE_MTU_KEY).agg(*first_quote_aggregates())


def keep_current(usable_quotes: DataFrame) -> DataFrame:
    """Return the latest quote per zone and timestamp. Null recency values rank lowest."""
    return top_n_per_group(
        usable_quotes,
        ZONE_MTU_KEY,
        [F.desc_nulls_last(name) for name in RECENCY_COLUMNS],
    )


def clean_prices(
    delivered: DataFrame, zones: Zones = None, columns: PriceColumns = PRICE_COLUMNS
) -> DataFrame:
    """Return the first valid price delivered for each trimmed zone and timestamp.

    The `zones` filter is applied first to avoid parsing rows from other zones.
    """
    require_columns(
        delivered, [columns.time, columns.zone, columns.price, columns.order], "prices"
    )
    if zones is not None:
        delivered = delivered.filter(trimmed(columns.zone).isin(parse_zones(zones)))
    return deduplicate_quotes(filter_valid_quotes(parse_quotes(delivered, columns)))


def _parse_price(delivered: DataFrame, name: str) -> Column:
    return canonical(as_number(delivered, name, decimal_comma=True))


def _parse_sequence_no(delivered: DataFrame, name: str) -> Column:
    return canonical(as_number(delivered, name))
