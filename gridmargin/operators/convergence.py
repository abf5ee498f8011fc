"""Price convergence: periods in which a zone and its neighbours have exactly the same price.

More capacity would not have changed trade in these periods, so the price-convergence method
excludes them from the assessment.
"""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmargin.functions import hour_sets
from gridmargin.functions.text import trimmed
from gridmargin.functions.times import as_utc
from gridmargin.operators.frames import explode_structs, make_struct
from gridmargin.operators.skew import lookup_join
from gridmargin.rules import HOME_PRICE_GROUPS
from gridmargin.schema import (
    MARGIN_COLUMNS,
    TIME_COL,
    ZONE_COL,
    ZONE_MTU_KEY,
    MarginColumns,
    require_columns,
)
from gridmargin.storage.scratch import materialize

GROUP_INPUTS = ("assessed_zone", "member_zone")


def build_membership_lookup(
    groups: DataFrame, priced_zones: DataFrame | None = None
) -> DataFrame:
    """Build the price group lookup: `bidding_zone`, `member_zone`, `is_member` and `n_members`.

    A zone that is not a member of its own group still gets a row, with `is_member` false, so that
    its price can be looked up. `priced_zones` is a single-column DataFrame with the zone of every
    price row. If provided, groups are pruned unless the assessed zone or all members have prices.
    This avoids replicating a central zone's prices to hundreds of irrelevant groups.
    """
    require_columns(groups, GROUP_INPUTS, "zone groups")
    membership_structs = [
        make_struct(member_zone=F.col("member_zone"), is_member=True),
        make_struct(member_zone=F.col("assessed_zone"), is_member=False),
    ]
    zone_window = Window.partitionBy(ZONE_COL)
    members = (
        groups.dropna(subset=GROUP_INPUTS)
        .select(
            F.col("assessed_zone").alias(ZONE_COL), explode_structs(membership_structs)
        )
        .repartition(ZONE_COL)
        .groupBy(ZONE_COL, "member_zone")
        .agg(F.bool_or("is_member").alias("is_member"))
        .withColumn("n_members", F.count_if("is_member").over(zone_window))
    )
    if priced_zones is not None:
        zone_codes = (
            priced_zones.toDF("code")
            .select(trimmed("code").alias("member_zone"))
            .distinct()
        )
        is_priced = F.isnotnull("priced")
        has_own_price = F.bool_or(
            is_priced & (F.col("member_zone") == F.col(ZONE_COL))
        ).over(zone_window)
        all_members_priced = F.bool_and(is_priced | ~F.col("is_member")).over(
            zone_window
        )
        members = (
            members.join(
                zone_codes.withColumn("priced", F.lit(True)), "member_zone", "left"
            )
            .withColumn("is_relevant", has_own_price | all_members_priced)
            .filter("is_relevant")
            .select(members.columns)
        )
    return materialize(members)


def build_membership_lookup_from_mapping(
    spark: SparkSession, groups: Mapping[str, Iterable[str]] = HOME_PRICE_GROUPS
) -> DataFrame:
    """Build the price group lookup from a small mapping of assessed zones to their members."""
    members_by_zone = {zone: set(members) for zone, members in groups.items()}
    if not all(members_by_zone.values()):
        raise ValueError("every price group must have a member")
    rows = [
        {
            ZONE_COL: zone,
            "member_zone": code,
            "is_member": code in members,
            "n_members": len(members),
        }
        for zone, members in members_by_zone.items()
        for code in sorted(members | {zone})
    ]
    column_types = {
        ZONE_COL: "string",
        "member_zone": "string",
        "is_member": "bool",
        "n_members": "int64",
    }
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(column_types)))


def collect_group_members(
    groups: DataFrame, zones: Iterable[str]
) -> dict[str, list[str]]:
    """Collect the sorted group members for a small set of zones to the driver."""
    require_columns(groups, GROUP_INPUTS, "zone groups")
    selected_groups = groups.filter(F.col("assessed_zone").isin(list(zones))).dropna(
        subset=GROUP_INPUTS
    )
    members = F.sort_array(F.collect_set("member_zone"))
    return dict(selected_groups.groupBy("assessed_zone").agg(members).collect())


def join_member_prices(prices: DataFrame, members: DataFrame) -> DataFrame:
    """Join prices to the membership lookup, returning one row per price and assessed zone."""
    member_prices = prices.withColumnRenamed(ZONE_COL, "member_zone")
    return lookup_join(member_prices, members, ["member_zone"], spread_by=TIME_COL)


def price_spread(price: Column | str) -> Column:
    """Aggregate a group's prices to max minus min, or null unless every member has a price."""
    return F.when(F.count(price) == F.max("n_members"), F.max(price) - F.min(price))


def compute_group_spreads(
    prices: DataFrame, members: DataFrame, own_instants: bool = False
) -> DataFrame:
    """Compute `n_members`, `n_priced`, min `price` and `spread` per assessed zone and timestamp.

    `prices` must have one row per zone and timestamp. If `own_instants` is set, only timestamps
    at which the assessed zone itself has a price are returned.
    """
    member_price = F.when(F.col("is_member"), F.col("price"))
    spreads = (
        join_member_prices(prices, members)
        .groupBy(ZONE_MTU_KEY)
        .agg(
            F.max("n_members").alias("n_members"),
            F.count(member_price).alias("n_priced"),
            F.min(member_price).alias("price"),
            price_spread(member_price).alias("spread"),
            F.bool_or(F.col("member_zone") == F.col(ZONE_COL)).alias("has_own_price"),
        )
    )
    return (spreads.filter("has_own_price") if own_instants else spreads).drop(
        "has_own_price"
    )


def find_converged_periods(prices: DataFrame, members: DataFrame) -> DataFrame:
    """Return the timestamps at which all members of a zone's group have the same non-null price."""
    converged = compute_group_spreads(prices, members).filter(F.col("spread") == 0)
    return converged.select(*ZONE_MTU_KEY, "n_members", "price")


def exclude_converged(
    margins: DataFrame, converged: DataFrame, columns: MarginColumns = MARGIN_COLUMNS
) -> DataFrame:
    """Apply the price-convergence method: drop rows whose zone converged at their exact MTU.

    Zones are trimmed. All other rows are kept with all columns, even if the time or zone is null.
    Converged timestamps are packed into bitmaps so that the lookup can be broadcast even for
    thousands of zones, which avoids shuffling the constraint rows.
    """
    require_columns(margins, [columns.time, columns.zone], "constraints")
    normalized = margins.withColumns(
        {ZONE_COL: trimmed(columns.zone), TIME_COL: as_utc(margins, columns.time)}
    )
    spread_by = columns.order if columns.order in normalized.columns else F.struct("*")
    block = hour_sets.block_start(TIME_COL)
    slot = hour_sets.slot_in_block(TIME_COL)
    bitmaps = converged.groupBy(ZONE_COL, block.alias("_block")).agg(
        hour_sets.slot_bitmap(slot).alias("_converged")
    )
    return (
        lookup_join(
            normalized.withColumn("_block", block),
            bitmaps,
            [ZONE_COL, "_block"],
            "left",
            spread_by,
        )
        .filter(~hour_sets.has_slot("_converged", slot))
        .drop("_block", "_converged")
    )


def exclude_converged_scores(scores: DataFrame, converged: DataFrame) -> DataFrame:
    """Drop converged periods after scoring, so the anti join sees only one row per zone and MTU."""
    return scores.join(converged, ZONE_MTU_KEY, "left_anti")
