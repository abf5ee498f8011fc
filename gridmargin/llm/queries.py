"""Run each operator on a data folder's `documents` table, returning texts and ids as digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.llm.decontamination import flag_contaminated
from gridmargin.llm.licenses import scan_licenses
from gridmargin.llm.lines import remove_repeated_lines
from gridmargin.llm.packing import pack_documents
from gridmargin.llm.quality import BASE_RULES, fails_any_rule, evaluate_quality
from gridmargin.llm.repeats import remove_later_repeats
from gridmargin.llm.simhash import find_near_duplicate_groups
from gridmargin.llm.substrings import remove_repeated_passages
from gridmargin.llm.text_measures import (
    n_dup_lines,
    n_repeat_words,
    n_symbols,
    word_chars,
)
from gridmargin.llm.token_files import TokenFolder
from gridmargin.llm.tokens import TextEncoder
from gridmargin.llm.toxicity import fit_toxicity, score_toxicity
from gridmargin.storage import files

TOXIC_SCORE = 0.7


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(
        files.literal(f"{str(folder).rstrip('/')}/{name}.parquet")
    )


def create_packing_encoder(spark: SparkSession) -> TextEncoder:
    return TextEncoder(spark, "word_bpe_49k.json", end_id=0)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect license texts and notices in each document and report the primary license's terms."""
    return scan_licenses(read_table(spark, folder))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word spans that occur more than once and summarize the result per document."""
    return remove_repeated_passages(read_table(spark, folder), min_words=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the quality rules."""
    report = (word_chars, n_symbols, n_dup_lines, n_repeat_words)
    evaluated = evaluate_quality(read_table(spark, folder), report=report)
    return evaluated.select(
        "doc_id",
        "n_words",
        *(measure.__name__ for measure in report),
        fails_any_rule(evaluated, BASE_RULES).alias("base_failed"),
        "kept",
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder), shingle_words=3, max_distance=3
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate similar lines, keeping one per group, and summarize the result per document."""
    return remove_repeated_lines(read_table(spark, folder)).select(
        "doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_output(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the token files, then read back each document's location and checksum."""
    token_folder = TokenFolder(spark, output)
    token_folder.write(
        read_table(spark, folder), TextEncoder(spark, "byte_bpe_50k.json", end_id=2)
    )
    return token_folder.checksums()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a third of the labels held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different slot values."""
    return flag_contaminated(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    docs = read_table(spark, folder)
    return pack_documents(
        docs, create_packing_encoder(spark), capacity=2048, with_ids=False
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier and summarize the result per document."""
    return remove_later_repeats(read_table(spark, folder), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
