"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last preserve the input columns. The first stage drops null and empty texts; the second drops
rows with a null id and deduplicates by id. Every stage accepts an empty DataFrame.

Usage: `spark-submit corpus_pipeline.py DATA OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.llm.decontamination import drop_contaminated
from gridmargin.llm.lines import drop_repeated_lines
from gridmargin.llm.packing import pack_documents
from gridmargin.llm.quality import drop_low_quality
from gridmargin.llm.queries import create_packing_encoder, read_table
from gridmargin.llm.simhash import drop_near_duplicates
from gridmargin.session import build_session
from gridmargin.storage import files
from gridmargin.storage.results import ResultFolder
from gridmargin.storage.scratch import temporary_copies


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop documents with no remaining lines."""
    deduped = drop_repeated_lines(docs)
    if "n_chars" not in deduped.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the one with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their ids, into 2,048-token sequences."""
    return pack_documents(docs, create_packing_encoder(spark), capacity=2048)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage's result is written as Parquet under `output`, which defaults to a new directory in
    `spark.checkpoint.dir`. An interrupted run resumes after the last stage completed there.
    """
    results = ResultFolder(spark, output)
    input_paths = (f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark"))
    results.claim({path: files.fingerprint(spark, path) for path in input_paths})
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        if not results.has(name):
            with temporary_copies(spark):
                results.write(name, stage(spark, docs, sf_dir))
        docs = results.read(name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.data, args.output)
    for name, _ in STAGES:
        print(f"{name}: {ResultFolder(spark, args.output).read(name).count()} rows")


if __name__ == "__main__":
    main()
