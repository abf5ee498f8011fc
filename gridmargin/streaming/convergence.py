"""Streaming jobs that compute price convergence and the scores of unconverged periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.operators.convergence import (
    find_converged_periods,
    compute_group_spreads,
    join_member_prices,
    build_membership_lookup,
    exclude_converged_scores,
)
from gridmargin.operators.margins import (
    MARGIN_INPUTS,
    non_redundant,
    compute_valid_margins,
)
from gridmargin.operators.prices import (
    PRICE_INPUTS,
    keep_current,
    deduplicate_quotes,
    parse_quotes,
    filter_valid_quotes,
)
from gridmargin.operators.skew import lookup_join
from gridmargin.schema import TIME_COL, ZONE_COL, ZONE_MTU_KEY
from gridmargin.sources.provenance import as_row_position
from gridmargin.storage.scratch import materialize_unless_scan
from gridmargin.storage.versioned import VersionedTable
from gridmargin.streaming.base import N_BUCKETS, StreamingJob, read_key_history


class _PriceGroupJob(StreamingJob):
    """Base class for jobs where a zone's result depends on its own rows and its group's prices."""

    def __init__(
        self,
        spark: SparkSession,
        groups: DataFrame,
        folder: str | None = None,
        n_buckets: int = N_BUCKETS,
    ):
        super().__init__(spark, folder, n_buckets)
        self.groups = groups

    def affected(
        self, history: VersionedTable, prices: VersionedTable
    ) -> tuple[DataFrame, DataFrame]:
        """Return the `history` rows and required prices for each zone and MTU the batch can affect.

        A new price affects only the zones whose group includes the priced zone.
        """
        if not (history.has_earlier or prices.has_earlier):
            return history.read_newest(), prices.read_newest()
        members = build_membership_lookup(self.groups)
        dependent_keys = join_member_prices(prices.read_newest(), members).select(
            ZONE_MTU_KEY
        )
        keys = (
            history.read_newest()
            .select(ZONE_MTU_KEY)
            .unionByName(dependent_keys)
            .distinct()
        )
        affected_df = materialize_unless_scan(
            read_key_history(history, materialize_unless_scan(keys))
        )
        price_keys = lookup_join(
            affected_df.select(ZONE_MTU_KEY), members, [ZONE_COL], spread_by=TIME_COL
        )
        price_keys = price_keys.select(
            F.col("member_zone").alias(ZONE_COL), TIME_COL
        ).distinct()
        return affected_df, materialize_unless_scan(
            read_key_history(prices, materialize_unless_scan(price_keys))
        )

    def store(self, updates: DataFrame, affected_df: DataFrame, batch: int) -> None:
        """Upsert `updates` for the zone-MTU keys in `affected_df`, deleting keys with no update."""
        result = self.table("result")
        keys = affected_df.select(ZONE_MTU_KEY).distinct()
        periods = result.periods_of(affected_df) if result.periods else []
        result.upsert(
            updates.join(keys, ZONE_MTU_KEY, "left_semi"), keys, periods, batch
        )


class PriceConvergence(_PriceGroupJob):
    """Track convergence status at each zone's price timestamps, using the latest publications."""

    NEEDS = {"prices": PRICE_INPUTS}

    def process(self, batch: int, prices: DataFrame) -> None:
        history = self.table("prices")
        history.append(
            keep_current(filter_valid_quotes(parse_quotes(prices, with_recency=True))),
            batch,
        )
        affected_df, publications = self.affected(history, history)

        members = build_membership_lookup(self.groups, publications.select(ZONE_COL))
        spread = F.col("spread")
        status = (
            F.when(spread == 0, "converged")
            .when(spread > 0, "split")
            .otherwise("incomplete")
        )
        statuses = compute_group_spreads(
            keep_current(publications), members, own_instants=True
        ).select(
            *ZONE_MTU_KEY, "n_members", "n_priced", status.alias("status"), "spread"
        )
        self.store(statuses, affected_df, batch)


class UnconvergedScores(_PriceGroupJob):
    """Maintain worst-constraint scores for periods that are not known to have converged.

    A score is retracted once all its group's prices have arrived and match, and is restored if a
    different price with a lower `row_id` arrives later. Either feed may run ahead of the other.
    """

    NEEDS = {"constraints": (*MARGIN_INPUTS, "non_redundant"), "prices": PRICE_INPUTS}

    def process(self, batch: int, constraints: DataFrame, prices: DataFrame) -> None:
        partial_scores = self.table("partial_scores")
        first_prices = self.table("prices")
        margins = non_redundant(compute_valid_margins(constraints)).groupBy(
            ZONE_MTU_KEY
        )
        partial_scores.append(
            margins.agg(F.count("*").alias("n_rows"), F.min("ratio").alias("score")),
            batch,
        )
        # Normalize `row_id`: the first batch fixes the table schema and may have no price files.
        prices = prices.withColumn("row_id", as_row_position(prices))
        first_prices.append(
            deduplicate_quotes(filter_valid_quotes(parse_quotes(prices))), batch
        )
        affected_df, known_prices = self.affected(partial_scores, first_prices)

        scores = affected_df.groupBy(ZONE_MTU_KEY).agg(
            F.sum("n_rows").alias("n_rows"), F.min("score").alias("score")
        )
        members = build_membership_lookup(self.groups, known_prices.select(ZONE_COL))
        converged = find_converged_periods(deduplicate_quotes(known_prices), members)
        self.store(exclude_converged_scores(scores, converged), affected_df, batch)
