"""Store token ids as Parquet list columns, with a layout optimized for selective reads.

A token folder contains two tables. `tokens` has one row per document, sorted by `doc_id` across
its files (shards): `doc_id`, `shard`, `shard_offset` (the token offset within the shard),
`n_tokens` and `ids`. `shards` records each shard's start offset in the global token stream.

Column pruning lets readers fetch lengths and offsets without scanning the token ids. Because
`doc_id` is sorted, reading a subset of documents or a token range skips files and row groups using
min/max statistics, and pages using the page index.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmargin.llm.corpus import select_texts_unique_by_id
from gridmargin.llm.tasks import Columns, map_partitions
from gridmargin.llm.tokens import TextEncoder, checksums
from gridmargin.operators.skew import lookup_join
from gridmargin.storage.results import ResultFolder


@dataclass(frozen=True)
class TokenLayout:
    """Parquet settings that control token id encoding and data-skipping granularity."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_documents: int = 64
    compression: str = "zstd"

    def parquet_options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.enable.dictionary": str(self.encoding == "dictionary").lower(),
            # The v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2" if self.encoding == "delta" else "v1",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_documents),
            # Row sizes vary widely, so check sizes often instead of relying on writer estimates.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
        }


class TokenFolder:
    """The token files at `path`; without one, in a new folder under `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._folder = ResultFolder(spark, path)
        self.path = self._folder.path

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        layout: TokenLayout = TokenLayout(),
        n_shards: int | None = None,
    ) -> None:
        """Tokenize all documents and write them to `n_shards` files (chosen by Spark if unset).

        Null and empty texts are stored as just the end token, and long texts are not split across
        rows. Rows with a null id are dropped and the rest deduplicated by id; see `corpus`.
        """
        partition_args = ["doc_id"] if n_shards is None else [n_shards, "doc_id"]
        partitioned = select_texts_unique_by_id(docs).repartitionByRange(
            *partition_args
        )
        encoded = map_partitions(
            partitioned.sortWithinPartitions("doc_id"),
            partial(_write_shard, encoder),
            "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>",
        )
        tokens = self._folder.write("tokens", encoded, **layout.parquet_options())
        shards = tokens.groupBy("shard").agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col(
            "n_tokens"
        )
        self._folder.write("shards", shards.withColumn("shard_start", shard_start))

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start` (the global token offset), `n_tokens` and `ids` per document."""
        shard_starts = self._folder.read("shards").select("shard", "shard_start")
        joined = lookup_join(
            self._folder.read("tokens"), shard_starts, ["shard"], spread_by="doc_id"
        )
        start = F.col("shard_start") + F.col("shard_offset")
        return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")

    def stretch(self, start: int, end: int) -> DataFrame:
        """Return `documents` sliced to the range [`start`, `end`) of the global token stream."""
        shards = self._folder.read("shards").withColumnRenamed("shard_start", "start")
        slice_start = F.greatest("start", F.lit(start))
        n_tokens = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start

        def prune_documents(
            df: DataFrame, min_id_col: str, max_id_col: str
        ) -> DataFrame:
            min_id, max_id = (
                df.filter(n_tokens > 0)
                .agg(F.min(min_id_col), F.max(max_id_col))
                .first()
            )
            return self.documents().filter(
                F.col("doc_id").between(F.lit(min_id), F.lit(max_id))
            )

        candidate_docs = prune_documents(shards, "first_doc_id", "last_doc_id")
        return prune_documents(candidate_docs, "doc_id", "doc_id").select(
            "doc_id",
            slice_start.alias("start"),
            n_tokens.alias("n_tokens"),
            F.slice("ids", slice_start - F.col("start") + 1, n_tokens).alias("ids"),
        )

    def checksums(self) -> DataFrame:
        """Return `documents` with `ids_crc32` in place of `ids`, for verifying a copy or rerun."""
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        return map_partitions(self.documents(), _compute_checksum_rows, schema)


def _write_shard(
    encoder: TextEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shard = TaskContext.get().partitionId()
    shard_offset = 0
    for doc_ids, ids in encoder.encode(batches):
        yield {
            "doc_id": doc_ids,
            "shard": [shard] * len(ids),
            "shard_offset": ids.offsets.to_numpy()[:-1].astype("int64") + shard_offset,
            "n_tokens": ids.value_lengths(),
            "ids": ids,
        }
        shard_offset += len(ids.values)


def _compute_checksum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        metadata = {name: batch[name] for name in ("doc_id", "start", "n_tokens")}
        yield metadata | {"ids_crc32": checksums(batch["ids"])}
