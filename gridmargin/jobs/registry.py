"""Build a single constraint registry from the published rows and the interconnector exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import sum_if
from gridmargin.functions.text import WHITE_SPACE, first_whole_word, trimmed
from gridmargin.operators.frames import union_all
from gridmargin.rules import HOME_LINK, Interconnector
from gridmargin.schema import NAME_COL, TIME_COL, ZONE_COL, require_inputs
from gridmargin.storage.results import ResultFolder
from gridmargin.storage.scratch import materialize, temporary_copies


def name_key(name: Column | str) -> Column:
    """Normalize a name to lowercase words separated by single spaces, so its variants share a key."""
    return F.trim(F.regexp_replace(F.lower(name), f"[{WHITE_SPACE}_/]+", " "))


def build_registry(
    constraints: DataFrame,
    exports: DataFrame,
    output: str | None = None,
    link: Interconnector = HOME_LINK,
) -> DataFrame:
    """Write and return `registry`, with one row per `name_key`; `spellings` maps names to keys.

    Each constraint gets its most frequent name, zone and operator, with ties broken by the smallest
    value. `n_link_no_zone` counts export rows whose name contains no zone, and `n_link_other_zone`
    those whose zone differs from the published one. The link assessments drop the former and
    assign the latter to the wrong zone.
    """
    require_inputs(
        {
            "constraints": (
                constraints,
                [NAME_COL, "bidding_zone_from", "tso", TIME_COL],
            ),
            "link exports": (exports, ["critical_branch_name"]),
        }
    )
    results = ResultFolder(constraints.sparkSession, output)
    with temporary_copies(constraints.sparkSession):
        # Materialize first, or Spark pushes the filter down to the scan and parses every row's name.
        usages = materialize(_count_name_usages(constraints, exports, link)).filter(
            _is_constraint_name(link)
        )
        results.write("spellings", usages.select(NAME_COL, "name_key").distinct())
        return results.write("registry", _aggregate_registry(usages))


def _count_name_usages(
    constraints: DataFrame, exports: DataFrame, link: Interconnector
) -> DataFrame:
    """Count rows by spelling, zone and operator, so names are parsed only once per group."""
    published_counts = constraints.groupBy(
        NAME_COL, trimmed("bidding_zone_from").alias(ZONE_COL), "tso"
    ).agg(
        F.count("*").alias("n_rows"),
        F.lit(False).alias("is_export"),
        F.min(TIME_COL).alias("first_mtu"),
        F.max(TIME_COL).alias("last_mtu"),
    )
    export_counts = (
        exports.groupBy(F.col("critical_branch_name").alias(NAME_COL))
        .agg(F.count("*").alias("n_rows"), F.lit(True).alias("is_export"))
        .withColumn("named_zone", first_whole_word(NAME_COL, link.zones))
    )
    usages = union_all([published_counts, export_counts]).withColumn(
        "name_key", name_key(NAME_COL)
    )
    return usages.filter(F.isnotnull(NAME_COL))


def _is_constraint_name(link: Interconnector) -> Column:
    """Return a predicate that excludes empty name keys and the exports' forecast rows."""
    is_forecast = F.col("is_export") & (trimmed(NAME_COL) == link.forecast_name)
    return (F.col("name_key") != "") & ~is_forecast


def _aggregate_registry(usages: DataFrame) -> DataFrame:
    def get_most_frequent(column: str) -> DataFrame:
        counts = usages.dropna(subset=column).groupBy("name_key", column).sum("n_rows")
        return counts.groupBy("name_key").agg(
            F.min_by(column, F.struct(-F.col("sum(n_rows)"), column)).alias(column),
            F.count("*").alias(f"n_{column}"),
        )

    is_export = F.col("is_export")
    by_named_zone = usages.groupBy("name_key", "named_zone").agg(
        F.min("first_mtu").alias("first_mtu"),
        F.max("last_mtu").alias("last_mtu"),
        sum_if(~is_export, "n_rows").alias("n_domain_rows"),
        sum_if(is_export, "n_rows").alias("n_link_rows"),
    )
    for column in (NAME_COL, ZONE_COL, "tso"):
        by_named_zone = by_named_zone.join(
            get_most_frequent(column), "name_key", "left"
        )
    n_spellings = F.col(f"n_{NAME_COL}").alias("n_spellings")
    return by_named_zone.groupBy(
        "name_key", NAME_COL, n_spellings, ZONE_COL, "tso"
    ).agg(
        F.min("first_mtu").alias("first_mtu"),
        F.max("last_mtu").alias("last_mtu"),
        F.sum("n_domain_rows").alias("n_domain_rows"),
        F.sum("n_link_rows").alias("n_link_rows"),
        sum_if(F.isnull("named_zone"), "n_link_rows").alias("n_link_no_zone"),
        sum_if(F.col("named_zone") != F.col(ZONE_COL), "n_link_rows").alias(
            "n_link_other_zone"
        ),
    )
