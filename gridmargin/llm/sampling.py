"""Sample training texts with deduplication, so that a large duplicate group counts as one text."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.arrays import SpanHasher
from gridmargin.llm.grouping import store
from gridmargin.llm.tasks import Columns, map_texts
from gridmargin.llm.words import TokenizedTexts

# Size of each text's bottom-k MinHash signature, which holds its smallest shingle hashes.
_N_MINHASHES = 4
_SHINGLE_WORDS = 5


def sample_texts(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a materialized, deterministic sample of at most `max_rows` distinct texts.

    All input columns are preserved. A sampled text is dropped as a near-duplicate if at least half
    of its MinHash signature appears in texts earlier in the sampling order.
    """
    text_hash = F.xxhash64("text").alias("draw")
    smallest_hashes = df.select(text_hash).distinct().orderBy("draw").limit(max_rows)
    cutoff = smallest_hashes.agg(F.max("draw")).first()[0]
    sample = store(
        df.filter(text_hash <= F.lit(cutoff))
        .groupBy(text_hash)
        .agg(F.min(F.struct("*")).alias("row"))
    )
    minhashes = store(
        map_texts(sample.select("draw", "row.text"), _marks, "draw long, mark long")
    )
    first_occurrences = minhashes.groupBy("mark").agg(F.min("draw").alias("first"))
    near_duplicates = (
        minhashes.join(F.broadcast(first_occurrences), "mark")
        .groupBy("draw")
        .agg(F.count_if(F.col("first") < F.col("draw")).alias("n_shared"))
        .filter(2 * F.col("n_shared") >= _N_MINHASHES)
    )
    # Both broadcast tables are small: at most a few numbers for each of `max_rows` texts.
    return store(
        sample.join(F.broadcast(near_duplicates), "draw", "left_anti").select("row.*")
    )


def _marks(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = TokenizedTexts(batch["text"].to_pylist())
    shingle_hashes = SpanHasher(words.hashes).windows(_SHINGLE_WORDS).view(np.int64)
    signatures = [
        np.sort(shingle_hashes[start : max(start, end - _SHINGLE_WORDS + 1)])[
            :_N_MINHASHES
        ]
        for start, end in pairwise(words.bounds.tolist())
    ]
    text_hashes = np.repeat(
        batch["draw"].to_numpy(), [len(signature) for signature in signatures]
    )
    yield {"draw": text_hashes, "mark": np.concatenate(signatures)}
