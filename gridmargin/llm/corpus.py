"""Shared handling of document ids and text.

Operators that process each text independently return one row per input row, regardless of its id.
Operators that compare documents require ids: they drop rows with a null id and deduplicate by id,
keeping the row whose text sorts last. Duplicate rows therefore count once, and non-null text always
takes precedence over null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.grouping import store
from gridmargin.operators.skew import lookup_join


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text` for every row; null text becomes an empty string."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def select_texts_unique_by_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text`, deduplicated by id."""
    return deduplicate_by_id(select_texts(docs))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null id, with all columns. Text is shuffled only for duplicate ids."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = store(
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    sort_key = F.struct(F.col("row.text"), F.to_json("row"))
    unique_rows = lookup_join(rows, duplicate_ids, ["doc_id"], "left_anti", sort_key)
    deduplicated_rows = (
        lookup_join(rows, duplicate_ids, ["doc_id"], "left_semi", sort_key)
        .groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return unique_rows.unionByName(deduplicated_rows).select("row.*")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by id and drop the ids in `excluded_docs`, preserving all columns."""
    rows = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    ids = store(excluded_docs.select("doc_id"))
    return lookup_join(rows, ids, ["doc_id"], "left_anti", spread_by="doc_id").select(
        "row.*"
    )
