"""Data quality checks for gaps, duplicates and discrepancies that would distort the results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.functions.numbers import canonical, is_finite, nan_to_null
from gridmargin.functions.text import trimmed
from gridmargin.functions.times import HOUR, as_utc, period_index
from gridmargin.functions.verdicts import becomes_compliant
from gridmargin.operators.frames import (
    alias_columns,
    explode_structs,
    make_struct,
    union_all,
    with_columns_evaluated_once,
)
from gridmargin.operators.link import EXPORT_PERIOD, is_forecast
from gridmargin.operators.skew import lookup_join
from gridmargin.rules import HOME_LINK, Interconnector
from gridmargin.schema import NAME_COL, TIME_COL, ZONE_COL, ZONE_MTU_KEY
from gridmargin.sources.provenance import PROVENANCE_COLUMNS
from gridmargin.storage.scratch import materialize


def summarize_deliveries(sources: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return the row count, column count and time range of each file, plus a total per source.

    `sources` maps each source name to its DataFrame and timestamp column name.
    """
    per_file = union_all(
        df.select("file_name", as_utc(df, time_col).alias("time"))
        .groupBy("file_name")
        .agg(
            F.lit(source).alias("source_table"),
            F.lit(len(df.drop(*PROVENANCE_COLUMNS).columns)).alias("n_columns"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("time")).alias("n_without_time"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        for source, (df, time_col) in sources.items()
    )
    rollup_levels = [
        make_struct(is_total=False, name=F.col("file_name")),
        make_struct(is_total=True, name="ALL"),
    ]
    return (
        per_file.select("*", explode_structs(rollup_levels))
        .groupBy("source_table", "is_total", F.col("name").alias("file_name"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_rows").alias("n_rows"),
            F.max("n_columns").alias("n_columns"),
            F.sum("n_without_time").alias("n_without_time"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def find_coverage_gaps(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Find each zone's ranges of missing UTC hours within the time range of its source.

    `sources` maps each source name to a DataFrame with zone and timestamp columns. Each window
    partition sorts only one zone's distinct hours, so the time range bounds its size.
    """
    hours = union_all(
        df.select(
            ZONE_COL,
            *alias_columns(
                source_table=F.lit(source), hour=period_index(TIME_COL, HOUR)
            ),
        )
        for source, df in sources.items()
    ).distinct()
    window = Window.partitionBy("source_table", ZONE_COL).orderBy("hour")
    hour = F.col("hour")
    prev_hour = F.col("before")
    next_hour = F.col("after")
    adjacent_hours = {
        "before": F.lag(hour).over(window),
        "after": F.lead(hour).over(window),
    }
    boundaries = materialize(
        hours.withColumns(adjacent_hours).filter(
            ~prev_hour.eqNullSafe(hour - 1) | next_hour.isNull()
        )
    )
    source_ranges = boundaries.groupBy("source_table").agg(
        F.min(hour).alias("start"), F.max(hour).alias("end")
    )
    gaps = [
        make_struct(first=F.coalesce(prev_hour + 1, "start"), last=hour - 1),
        make_struct(first=hour + 1, last=F.when(next_hour.isNull(), F.col("end"))),
    ]
    gap_start, gap_end = F.col("first"), F.col("last")
    return (
        # Safe to broadcast: `source_ranges` has one row per source.
        boundaries.join(F.broadcast(source_ranges), "source_table")
        .select("source_table", ZONE_COL, explode_structs(gaps))
        .filter(gap_start <= gap_end)
        .select(
            "source_table",
            ZONE_COL,
            F.timestamp_micros(gap_start * HOUR).alias("first_hour"),
            F.timestamp_micros(gap_end * HOUR).alias("last_hour"),
            (gap_end - gap_start + 1).alias("n_hours"),
        )
    )


def find_duplicate_constraints(margins: DataFrame) -> DataFrame:
    """Find constraints published more than once per MTU; `n_versions` is 1 for exact duplicates.

    Duplicates are rare, so the first pass finds candidates by shuffling only a hash of each key.
    Hash collisions only add false positives, which the second pass removes using the full key.
    """
    key_cols = [*ZONE_MTU_KEY, NAME_COL]
    hashed = margins.withColumn("key_hash", F.xxhash64(*key_cols))
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter(F.col("count") > 1).drop("count")
    )
    return (
        lookup_join(hashed, materialize(duplicate_hashes), ["key_hash"], "left_semi")
        .groupBy(key_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("file_name").alias("n_files"),
            F.count_distinct(*map(canonical, ("fmax", "ram", "aac"))).alias(
                "n_versions"
            ),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
        )
        .filter(F.col("n_rows") > 1)
        .withColumn("verdict_differs", becomes_compliant("min_ratio", "max_ratio"))
    )


def find_forecast_issues(
    exports: DataFrame, link: Interconnector = HOME_LINK
) -> DataFrame:
    """Find periods in each export whose forecast is missing, empty, conflicting or duplicated."""
    flow = F.when(is_forecast(link) & is_finite("fref"), canonical("fref"))
    issue_type = (
        F.when(F.col("n_forecast_rows") == 0, "missing")
        .when(F.col("n_flows") == 0, "no_flow")
        .when(F.col("n_flows") > 1, "conflicting")
        .when(F.col("n_forecast_rows") > 1, "repeated")
    )
    return (
        exports.groupBy(EXPORT_PERIOD)
        .agg(
            F.count_if(~is_forecast(link)).alias("n_constraint_rows"),
            F.count_if(is_forecast(link)).alias("n_forecast_rows"),
            F.count_distinct(flow).alias("n_flows"),
        )
        .withColumn("problem", issue_type)
        .filter((F.col("n_constraint_rows") > 0) & F.isnotnull("problem"))
    )


def find_link_discrepancies(
    constraints: DataFrame, exports: DataFrame, link: Interconnector = HOME_LINK
) -> DataFrame:
    """Reconcile the published constraints with the exports, returning unmatched or differing rows.

    Each side uses the first delivered row per MTU and constraint name. A union followed by an
    aggregation deduplicates and matches both sides in a single shuffle.
    """
    exported = exports.filter(~is_forecast(link)).withColumnRenamed(
        "critical_branch_name", NAME_COL
    )
    sides = {
        "domain": constraints.filter(
            trimmed("bidding_zone_from").isin(list(link.zones))
        ),
        "link": with_columns_evaluated_once(
            exported, {TIME_COL: as_utc(exported, "datetime_utc")}
        ),
    }
    value_cols = ("fmax", "ram")
    combined = union_all(
        df.select(
            TIME_COL,
            NAME_COL,
            F.col("row_id").alias(f"{side}_row_id"),
            *[
                nan_to_null(col_name).alias(f"{side}_{col_name}")
                for col_name in value_cols
            ],
        )
        for side, df in sides.items()
    )

    def first_value(side: str, col_name: str) -> Column:
        return F.min_by(f"{side}_{col_name}", f"{side}_row_id")

    def values_match(col_name: str) -> Column:
        return first_value("domain", col_name).eqNullSafe(first_value("link", col_name))

    discrepancy_type = (
        F.when(F.count("link_row_id") == 0, "only_domain")
        .when(F.count("domain_row_id") == 0, "only_link")
        .when(~(values_match("fmax") & values_match("ram")), "differs")
    )
    value_aggs = [
        first_value(side, name).alias(f"{side}_{name}")
        for side in sides
        for name in value_cols
    ]
    return (
        combined.filter(F.isnotnull(TIME_COL) & F.isnotnull(NAME_COL))
        .groupBy(TIME_COL, NAME_COL)
        .agg(discrepancy_type.alias("finding"), *value_aggs)
        .filter(F.isnotnull("finding"))
    )
