"""Exact and fuzzy line-level deduplication.

1. Normalize each line to its `form`: lowercase words without punctuation. Exact duplicates are
   collapsed first, so boilerplate counts as one form no matter how often it occurs.
2. Range-partition the forms by length into cells of bounded size. Each form is also replicated as
   a probe to the later cells whose lengths are close enough for a match.
3. Within each cell, a pigeonhole index (`piece_index`) generates all candidate pairs. A pair that
   is not yet connected gets an edge if its edit similarity meets the threshold.
4. Keep the first occurrence in each connected component.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.arrays import expand_lengths, lengths_to_offsets, find_runs
from gridmargin.llm.corpus import (
    select_texts_unique_by_id,
    deduplicate_by_id,
    sanitize_text,
)
from gridmargin.llm.grouping import find_connected_components, store
from gridmargin.llm.piece_index import PieceIndex, allowed_edits
from gridmargin.llm.tasks import Columns, map_partitions, map_texts
from gridmargin.llm.words import TokenizedTexts
from gridmargin.operators.frames import with_columns_evaluated_once

# Approximate upper bound on the number of characters indexed per task.
MAX_CELL_CHARS = 2**25

# Number of cells each form probes per shuffle. Bounds disk usage and rows per task.
_PROBES_PER_PASS = 4


def remove_repeated_lines(docs: DataFrame, min_similarity: float = 0.9) -> DataFrame:
    """Deduplicate similar lines, keeping the first in each cluster by `doc_id` and line number.

    Two lines match if and only if the edit distance between their normalized forms is at most
    `1 - min_similarity` times the length of the longer form.

    Returns `n_lines`, `n_removed` and the remaining `text` for each document. Text is split on line
    feeds. Lines without a letter or digit are always kept, and null or empty text counts as one such
    line. Rows with a null id are dropped and the rest are deduplicated by id (see `corpus`).
    """
    deduped_df = _with_kept_lines(select_texts_unique_by_id(docs), min_similarity)
    n_lines = F.size("lines").cast("long")
    return deduped_df.select(
        "doc_id",
        n_lines.alias("n_lines"),
        (n_lines - F.size("kept")).alias("n_removed"),
        "text",
    )


def drop_repeated_lines(docs: DataFrame, min_similarity: float = 0.9) -> DataFrame:
    """Return `docs` with its `text` column deduplicated as in `remove_repeated_lines`.

    A document is dropped if deduplication removes all of its lines that contain a letter or digit.
    """
    deduped_df = _with_kept_lines(deduplicate_by_id(docs), min_similarity)
    deduped_df = deduped_df.filter(
        F.col("has_words") | (F.size("kept") == F.size("lines"))
    )
    return deduped_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _with_kept_lines(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Return each input `row` with its `lines`, `kept` line numbers and deduplicated `text`."""
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    df = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        F.struct("*").alias("row"),
    )
    kept_lines_df = _select_kept_lines(df.select("doc_id", "text"), min_similarity)
    # Force a sort-merge join: line numbers compress so well that Spark would broadcast an oversized table.
    df = df.select("doc_id", "row").join(kept_lines_df.hint("merge"), "doc_id")
    df = with_columns_evaluated_once(
        df, {"lines": F.split(sanitize_text("row.text"), "\n")}
    )
    remaining_lines = F.transform(
        "kept", lambda line_number: F.col("lines")[line_number]
    )
    return df.withColumn("text", F.array_join(remaining_lines, "\n"))


def _select_kept_lines(texts_df: DataFrame, min_similarity: float) -> DataFrame:
    """Return each document's `kept` line numbers and whether any words remain (`has_words`)."""
    position = F.struct("doc_id", "line")
    is_blank = F.col("form") == ""
    lines_df = store(
        map_texts(
            texts_df, _extract_normalized_lines, "doc_id long, line int, form string"
        )
        .groupBy("form", F.when(is_blank, position).alias("blank_place"))
        .agg(F.min(position).alias("first"))
        .select(F.monotonically_increasing_id().alias("form_id"), "form", "first.*")
        .withColumns({"is_blank": is_blank, "n_chars": F.length("form")})
    )
    forms_df = lines_df.filter(~F.col("is_blank"))
    components_df = find_connected_components(
        _find_similar_pairs(forms_df, min_similarity)
    )

    clustered_df = forms_df.join(components_df, F.col("form_id") == F.col("node"))
    canonical_df = (
        clustered_df.groupBy("component")
        .agg(F.min(position).alias("first"))
        .select("first.*")
    )
    unmatched_df = forms_df.join(
        components_df, F.col("form_id") == F.col("node"), "left_anti"
    )
    non_blank_df = unmatched_df.select("doc_id", "line").unionByName(canonical_df)
    return store(
        non_blank_df.withColumn("is_blank", F.lit(False))
        .unionByName(lines_df.filter("is_blank").select("doc_id", "line", "is_blank"))
        .unionByName(texts_df.select("doc_id"), allowMissingColumns=True)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("line")).alias("kept"),
            (F.count_if(~F.col("is_blank")) > 0).alias("has_words"),
        )
    )


def _find_similar_pairs(forms_df: DataFrame, min_similarity: float) -> DataFrame:
    """Return enough edges (`a`, `b`) between ids of similar forms to preserve the connected components."""
    spark = forms_df.sparkSession
    # Safe to collect: forms totaling n characters have fewer than sqrt(2n) distinct lengths.
    histogram = sorted(forms_df.groupBy("n_chars").count().collect())
    if not histogram:
        return forms_df.selectExpr("form_id AS a", "form_id AS b")
    lengths, counts = np.array(histogram).T
    char_offsets = lengths_to_offsets(lengths * counts)
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    chars_per_cell = min(MAX_CELL_CHARS, int(char_offsets[-1]) // n_tasks + 1)
    candidate_ends = np.searchsorted(
        lengths - allowed_edits(lengths, min_similarity), lengths, "right"
    )
    last_cells = (char_offsets[candidate_ends] - 1) // chars_per_cell
    layout = {
        "n_chars": lengths,
        "start": char_offsets[:-1],
        "count": counts,
        "last_cell": last_cells,
    }

    offset = F.col("start") + F.pmod(F.xxhash64("form_id"), "count") * F.col("n_chars")
    assigned_df = forms_df.join(
        F.broadcast(spark.createDataFrame(pa.table(layout))), "n_chars"
    )
    assigned_df = assigned_df.withColumn("home", F.floor(offset / chars_per_cell))
    n_steps = int((last_cells - char_offsets[:-1] // chars_per_cell).max()) + 1
    edge_dfs = []
    for first_step in range(0, n_steps, _PROBES_PER_PASS):
        steps = sorted({0, *range(first_step, first_step + _PROBES_PER_PASS)})
        replicated_df = (
            assigned_df.withColumn("step", F.explode(F.lit(steps)))
            .withColumn("cell", (F.col("home") + F.col("step")).cast("int"))
            .filter(F.col("cell") <= F.col("last_cell"))
            .select(
                "cell",
                (F.col("step") > 0).alias("is_guest"),
                "n_chars",
                "form_id",
                "form",
            )
            .repartitionById(int(last_cells[-1]) + 1, "cell")
            .sortWithinPartitions("is_guest", "n_chars")
        )
        find_pairs = partial(_find_pairs_in_cell, min_similarity, first_step == 0)
        # Materialize the edges: a retried task may emit different ones, and a shuffle must not mix attempts.
        edge_dfs.append(
            store(map_partitions(replicated_df, find_pairs, "a long, b long"))
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def _extract_normalized_lines(batch: pa.RecordBatch) -> Iterator[Columns]:
    lines_by_doc = [text.split("\n") for text in _to_pylist(batch["text"])]
    doc_indices, line_numbers = expand_lengths(
        np.array([len(lines) for lines in lines_by_doc])
    )
    forms = TokenizedTexts(
        [line for lines in lines_by_doc for line in lines]
    ).normal_forms()
    yield {
        "doc_id": batch["doc_id"].take(doc_indices),
        "line": line_numbers,
        "form": forms,
    }


def _find_pairs_in_cell(
    min_similarity: float, with_inner_links: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Index the cell's own forms, which must come first, then stream probe rows against the index."""
    chunks = (
        batch.slice(start, size)
        for batch in batches
        for start, size in zip(
            *find_runs(batch["is_guest"].to_numpy(zero_copy_only=False))
        )
    )
    form_ids, forms, edges = [], [], []
    for is_probe, chunk_group in groupby(
        chunks, lambda chunk: chunk["is_guest"][0].as_py()
    ):
        if not is_probe:
            for chunk in chunk_group:
                form_ids += _to_pylist(chunk["form_id"])
                forms += _to_pylist(chunk["form"])
            index = PieceIndex(forms, min_similarity)
            if with_inner_links:
                edges += [(form_ids[a], form_ids[b]) for a, b in index.inner_links()]
        elif forms:
            for chunk in chunk_group:
                probe_ids, probe_forms = _to_pylist(chunk["form_id"]), _to_pylist(
                    chunk["form"]
                )
                edges += [
                    (probe_ids[a], form_ids[b])
                    for a, b in index.links_from(probe_forms)
                ]
    yield {"a": [a for a, _ in edges], "b": [b for _, b in edges]}


def _to_pylist(column: pa.Array) -> list:
    """Convert a column with no nulls to a list without creating an Arrow scalar per value."""
    return column.to_numpy(zero_copy_only=False).tolist()
