"""Filter published constraints to the assessment scope and compute their margin `ratio`.

The ratio is the margin available for cross-zonal trade as a fraction of the maximum flow.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import as_number, safe_divide, is_finite
from gridmargin.functions.text import trimmed
from gridmargin.functions.times import as_utc
from gridmargin.rules import BRANCH, HOME_OPERATOR, HOME_ZONES, Zones, parse_zones
from gridmargin.schema import (
    MARGIN_COLUMNS,
    NAME_COL,
    TIME_COL,
    ZONE_COL,
    MarginColumns,
    require_columns,
)

MARGIN_INPUTS = (
    TIME_COL,
    "bidding_zone_from",
    NAME_COL,
    "cnec_type",
    "fmax",
    "ram",
    "aac",
)


def filter_to_scope(
    constraints: DataFrame,
    operator: str | None = HOME_OPERATOR,
    cnec_type: str = BRANCH,
) -> DataFrame:
    """Filter to in-service constraints of the given type and operator (None for all operators).

    A maximum flow of zero means out of service. Rows with a null maximum flow are kept because
    the shadow-price method can still score them.
    """
    required_cols = ["cnec_type", "fmax"] + ([] if operator is None else ["tso"])
    require_columns(constraints, required_cols, "constraints")
    is_in_service = ~as_number(constraints, "fmax").eqNullSafe(0.0)
    scoped = constraints.filter((F.col("cnec_type") == cnec_type) & is_in_service)
    return scoped if operator is None else scoped.filter(F.col("tso") == operator)


def with_margin_ratio(
    constraints: DataFrame, terms: Sequence[str] = ("ram", "aac")
) -> DataFrame:
    """Add `ratio`: the sum of `terms` divided by `fmax`, unclamped. Null if any input is null."""
    require_columns(constraints, [*terms, "fmax"], "constraints")
    margin = reduce(add, (as_number(constraints, term) for term in terms))
    return constraints.withColumn(
        "ratio", safe_divide(margin, as_number(constraints, "fmax"))
    )


def compute_scoped_margins(
    constraints: DataFrame,
    operator: str | None = HOME_OPERATOR,
    cnec_type: str = BRANCH,
    also_required: Sequence[str] = (),
) -> DataFrame:
    """Return in-scope rows with `ratio` and `bidding_zone`, as input to the assessment methods.

    Rows are not cleaned because each method applies its own rules. `also_required` lists columns
    needed downstream, so that a single error reports all missing columns.
    """
    operator_cols = [] if operator is None else ["tso"]
    require_columns(
        constraints, [*MARGIN_INPUTS, *operator_cols, *also_required], "constraints"
    )
    scoped = filter_to_scope(constraints, operator, cnec_type)
    return with_margin_ratio(scoped).withColumn(ZONE_COL, F.col("bidding_zone_from"))


def has_complete_key() -> Column:
    """Return whether a published row has a non-null timestamp, zone and name."""
    return (
        F.isnotnull(TIME_COL) & F.isnotnull("bidding_zone_from") & F.isnotnull(NAME_COL)
    )


def has_valid_margin() -> Column:
    """Return whether a row is an in-service physical constraint whose capacities are all finite."""
    all_finite = is_finite("ram") & is_finite("aac") & is_finite("fmax")
    return (F.col("cnec_type") == BRANCH) & all_finite & (F.col("fmax") != 0)


def margin_ratio() -> Column:
    """Return the margin ratio expression for rows that satisfy `has_valid_margin`."""
    return F.try_divide(F.col("ram") + F.col("aac"), "fmax")


def select_keyed_branches(constraints: DataFrame) -> DataFrame:
    """Return physical constraints that have a timestamp, zone and name, with the zone trimmed."""
    branches = constraints.filter((F.col("cnec_type") == BRANCH) & has_complete_key())
    return branches.withColumn(ZONE_COL, trimmed("bidding_zone_from"))


def compute_valid_margins(constraints: DataFrame) -> DataFrame:
    """Build the analysis input: complete, finite rows for all operators, with trimmed zones."""
    require_columns(constraints, MARGIN_INPUTS, "constraints")
    valid_branches = select_keyed_branches(constraints).filter(has_valid_margin())
    return valid_branches.withColumn("ratio", margin_ratio())


def non_redundant(margins: DataFrame) -> DataFrame:
    """Filter to the constraints that bound the flow-based domain."""
    require_columns(margins, ["non_redundant"], "constraints")
    return margins.filter(F.col("non_redundant"))


def filter_zones(df: DataFrame, zones: Zones) -> DataFrame:
    """Filter to the given zones. None keeps all rows, and an empty list keeps no rows."""
    zone_codes = parse_zones(zones)
    return df if zone_codes is None else df.filter(F.col(ZONE_COL).isin(zone_codes))


def prepare_method_input(
    margins: DataFrame,
    zones: Zones,
    columns: MarginColumns,
    numeric_fields: Sequence[str] = ("ratio",),
    trim_zone: bool = False,
) -> DataFrame:
    """Standardize column names and keep the rows in `zones` that have a timestamp, zone and name.

    `numeric_fields` lists the fields of `columns` to parse as numbers.
    """
    source_cols = {field: getattr(columns, field) for field in numeric_fields}
    required_cols = [columns.time, columns.zone, columns.name, *source_cols.values()]
    require_columns(margins, required_cols, "constraints")
    parsed = margins.withColumns(
        {
            ZONE_COL: trimmed(columns.zone) if trim_zone else F.col(columns.zone),
            TIME_COL: as_utc(margins, columns.time),
            NAME_COL: F.col(columns.name),
            **{
                field: as_number(margins, source)
                for field, source in source_cols.items()
            },
        }
    )
    return filter_zones(
        parsed.filter(
            F.isnotnull(ZONE_COL) & F.isnotnull(TIME_COL) & F.isnotnull(NAME_COL)
        ),
        zones,
    )


def credited_ratio(shadow_price: Column) -> Column:
    """Return `ratio` for a binding constraint (positive shadow price), otherwise exactly 1.0."""
    return F.when(shadow_price > 0, F.col("ratio")).otherwise(1.0)


def credit_non_binding(
    margins: DataFrame,
    zones: Zones = HOME_ZONES,
    columns: MarginColumns = MARGIN_COLUMNS,
) -> DataFrame:
    """Apply the shadow-price method: treat non-binding constraints as fully available.

    Non-binding rows are kept with a ratio of 1.0, even if the original was null or higher. Null
    shadow prices become 0. Zones are matched without trimming. The result can be passed to any
    scoring method.
    """
    prepared = prepare_method_input(margins, zones, columns, ("ratio", "shadow_price"))
    shadow_price = F.coalesce("shadow_price", F.lit(0.0))
    return prepared.withColumns(
        {"ratio": credited_ratio(shadow_price), "shadow_price": shadow_price}
    )
