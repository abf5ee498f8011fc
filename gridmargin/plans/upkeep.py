"""Table ingestion, validation and maintenance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.analyses import audits
from gridmargin.jobs import loading, validation
from gridmargin.jobs.backfill import ScoreHistory
from gridmargin.jobs.current_prices import PriceStore
from gridmargin.jobs.revisions import ConstraintStore, ScoreStore
from gridmargin.operators.frames import union_all
from gridmargin.operators.prices import parse_quotes, filter_valid_quotes
from gridmargin.plans.tables import Tables
from gridmargin.schema import TIME_COL, ZONE_MTU_KEY
from gridmargin.storage.scratch import new_scratch_path


def load_spot_folder(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load new price files with varying headers into a single typed table."""
    prices_df = loading.load_prices(Tables(spark, data).price_files, output)
    return prices_df.drop("row_id", "resolution_code").withColumnRenamed(
        "file_name", "file_path"
    )


def load_link_exports(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load new interconnector exports with varying columns into a single typed table."""
    exports_df = loading.load_link_exports(Tables(spark, data).link_files, output)
    return exports_df.drop("row_id").withColumnRenamed("file_name", "file_path")


def load_further_columns(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load all columns of the price and link files and return the values no assessment uses."""
    tables = Tables(spark, data)
    extra_value_dfs = loading.load_with_extra_columns(
        tables.price_files, tables.link_files, output
    )
    return union_all(
        df.select(F.lit(table).alias("source_table"), "*")
        for table, df in zip(
            ("spot_file_lines", "link_file_lines"), extra_value_dfs, strict=True
        )
    )


def ingest_summary(spark: SparkSession, data: str) -> DataFrame:
    """Summarize the files, rows, columns and time range of each of the three sources."""
    tables = Tables(spark, data)
    return audits.summarize_deliveries(
        {
            "fb_domain": (tables.constraints, TIME_COL),
            "spot_prices": (tables.delivered_prices, TIME_COL),
            "link_domain": (tables.link_exports, "datetime_utc"),
        }
    )


def validate_domain_rows(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Validate constraints and return the quarantined rows with all their rejection reasons."""
    quarantine_df = validation.validate_constraints(
        Tables(spark, data).constraints, output
    )
    return quarantine_df.select("row_id", "file_name", "reasons")


def validate_spot_rows(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return price rows rejected by cleaning, distinguishing duplicates from conflicting prices."""
    quarantine_df = validation.validate_prices(
        Tables(spark, data).delivered_prices, output
    )
    return quarantine_df.select("row_id", "file_name", "reason", "kept_row_id")


def merge_domain_revisions(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Merge corrections and withdrawals into the published constraints and return current rows."""
    tables = Tables(spark, data)
    store = ConstraintStore(spark, output or new_scratch_path(spark, "constraints"))
    store.add_published(tables.constraints)
    store.apply(tables.read("domain_revisions"))
    return store.current()


def rescore_after_revisions(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Recompute stored scores affected by revisions and flag changes in compliance status."""
    tables = Tables(spark, data)
    constraints_df = tables.constraints
    store = ScoreStore(spark, output or new_scratch_path(spark, "scores"))
    store.score_published(constraints_df)
    return store.rescore(constraints_df, tables.read("domain_revisions"))


def upsert_spot_prices(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert new price files and return the current prices. Corrections replace earlier rows."""
    store = PriceStore(spark, output or new_scratch_path(spark, "prices"))
    store.apply_new_files(Tables(spark, data).delivered_prices)
    return store.prices.read().select(
        *ZONE_MTU_KEY, "price", "update_time_utc", "row_id"
    )


def backfill_monthly_scores(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
    redo: bool = False,
) -> DataFrame:
    """Run a resumable, month-by-month backfill of the score history and return a summary."""
    history = ScoreHistory(spark, output or new_scratch_path(spark, "history"))
    history.backfill(Tables(spark, data).constraints, first_month, last_month, redo)
    return history.summary()


def mtu_coverage_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Find hours excluded from a zone's rates because its score or price is missing."""
    tables = Tables(spark, data)
    return audits.find_coverage_gaps(
        {
            "fb_domain": tables.margins,
            "spot_prices": filter_valid_quotes(parse_quotes(tables.delivered_prices)),
        }
    )


def repeated_constraint_audit(spark: SparkSession, data: str) -> DataFrame:
    """Find duplicate constraints within an MTU, which distort share-based scores."""
    return audits.find_duplicate_constraints(Tables(spark, data).margins)


def link_forecast_audit(spark: SparkSession, data: str) -> DataFrame:
    """Find periods whose forecast row is missing, empty or duplicated in an export."""
    return audits.find_forecast_issues(Tables(spark, data).link_exports)


def reconcile_link_with_domain(spark: SparkSession, data: str) -> DataFrame:
    """Find discrepancies between the interconnector exports and the published constraints."""
    tables = Tables(spark, data)
    return audits.find_link_discrepancies(tables.constraints, tables.link_exports)
