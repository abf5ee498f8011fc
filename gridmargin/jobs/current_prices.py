"""Incrementally update the current prices table as new files and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.operators.prices import (
    PRICE_INPUTS,
    keep_current,
    quote_rejection_reason,
    parse_quotes,
    filter_valid_quotes,
)
from gridmargin.operators.skew import lookup_join
from gridmargin.schema import ZONE_MTU_KEY, require_columns
from gridmargin.sources.provenance import PROVENANCE_COLUMNS
from gridmargin.storage.scratch import materialize
from gridmargin.storage.versioned import VersionedTable, unpartitioned


class PriceStore:
    """The latest published version of each price, stored in `folder` with a log of applied files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.prices = VersionedTable(spark, f"{folder}/prices")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine", unpartitioned())
        self.applied_files = VersionedTable(
            spark, f"{folder}/applied_files", unpartitioned()
        )

    def apply_new_files(self, raw_prices: DataFrame, n_deliveries: int = 2) -> None:
        """Apply files that are not yet in the log, in up to `n_deliveries` batches.

        Files are range-partitioned by name, so a batch usually covers consecutive weeks. An
        interruption loses at most one batch of work.
        """
        require_columns(raw_prices, [*PRICE_INPUTS, *PROVENANCE_COLUMNS], "prices")
        pending_files = raw_prices.select("file_name").distinct()
        if self.applied_files.periods:
            pending_files = pending_files.join(
                self.applied_files.read(), "file_name", "left_anti"
            )
        file_batches = materialize(
            pending_files.repartitionByRange(n_deliveries, "file_name").withColumn(
                "delivery", F.spark_partition_id()
            )
        )
        last_batch_id = file_batches.agg(F.max("delivery")).first()[0] or 0
        for batch_id in range(last_batch_id + 1):
            file_names = file_batches.filter(F.col("delivery") == batch_id).select(
                "file_name"
            )
            self.apply(lookup_join(raw_prices, file_names, ["file_name"], "left_semi"))

    def apply(self, batch: DataFrame) -> None:
        """Merge one batch, quarantine its invalid rows and then log its files.

        All three steps are idempotent and the log is written last, so an interrupted batch is
        safely reprocessed.
        """
        with_original = batch.withColumn("original", F.struct("*"))
        parsed = parse_quotes(
            with_original, with_recency=True, keep=["file_name", "original"]
        )
        is_invalid = F.isnotnull(quote_rejection_reason())
        parsed = materialize(
            parsed.withColumn("original", F.when(is_invalid, F.col("original")))
        )

        self.prices.merge(
            filter_valid_quotes(parsed).drop("file_name", "original"),
            ZONE_MTU_KEY,
            keep_current,
        )
        rejected = parsed.filter(is_invalid).select(
            "original.*", quote_rejection_reason().alias("reason")
        )
        self.quarantine.append_new(rejected, list(PROVENANCE_COLUMNS))
        log_entries = parsed.groupBy("file_name").agg(
            F.count("*").alias("n_rows"), F.count_if(is_invalid).alias("n_ignored")
        )
        self.applied_files.append_new(log_entries, ["file_name"])
