"""Connected components of the market and the grid for each period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.verdicts import below_threshold
from gridmargin.operators.components import connected_components
from gridmargin.operators.convergence import GROUP_INPUTS
from gridmargin.operators.frames import union_all
from gridmargin.operators.skew import lookup_join
from gridmargin.schema import NAME_COL, TIME_COL, ZONE_COL, ZONE_MTU_KEY
from gridmargin.storage.scratch import materialize


def find_equal_price_areas(prices: DataFrame, groups: DataFrame) -> DataFrame:
    """Find connected components of neighbouring zones with the same price at each timestamp.

    Zones are neighbours if either is in the other's price group. Each component is labelled with
    its smallest zone code. A zone with no equally priced neighbour forms its own component.
    """
    zone_prices = materialize(prices.select(*ZONE_MTU_KEY, "price"))
    zones = zone_prices.select(ZONE_COL).distinct()
    borders = (
        groups.filter(F.col("assessed_zone") != F.col("member_zone"))
        .select(
            F.least(*GROUP_INPUTS).alias(ZONE_COL),
            F.greatest(*GROUP_INPUTS).alias("neighbour"),
        )
        .distinct()
        .join(zones, ZONE_COL, "left_semi")
        .join(zones.toDF("neighbour"), "neighbour", "left_semi")
    )
    edges = lookup_join(zone_prices, borders, [ZONE_COL], spread_by=TIME_COL).join(
        zone_prices.withColumnRenamed(ZONE_COL, "neighbour"),
        ["neighbour", TIME_COL, "price"],
        "left_semi",
    )
    labels = connected_components(
        edges, [TIME_COL], ZONE_COL, "neighbour"
    ).withColumnRenamed("node", ZONE_COL)
    return (
        zone_prices.join(labels, ZONE_MTU_KEY, "left")
        .groupBy(TIME_COL, F.coalesce("component", ZONE_COL).alias("island_zone"))
        .agg(F.count("*").alias("n_zones"), F.min("price").alias("price"))
    )


def find_failing_corridors(margins: DataFrame) -> DataFrame:
    """Find groups of substations connected by lines below the target at each MTU."""
    endpoint_cols = ("substation_from", "substation_to")
    failing_lines = margins.filter(below_threshold("ratio")).dropna(
        subset=endpoint_cols
    )
    labels = materialize(
        connected_components(
            failing_lines, [TIME_COL], *endpoint_cols
        ).withColumnsRenamed(
            {"node": "substation_from", "component": "first_substation"}
        )
    )
    corridor_keys = [TIME_COL, "first_substation"]
    labelled_lines = lookup_join(failing_lines, labels, [TIME_COL, "substation_from"])
    return (
        union_all(
            [labelled_lines.select(*corridor_keys, NAME_COL, ZONE_COL, "ratio"), labels]
        )
        .groupBy(corridor_keys)
        .agg(
            F.count("substation_from").alias("n_substations"),
            F.count_distinct(NAME_COL).alias("n_cnecs"),
            F.count_distinct(ZONE_COL).alias("n_zones"),
            F.min("ratio").alias("min_ratio"),
        )
    )
