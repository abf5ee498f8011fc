"""Find constraints that fail in the same periods, which suggests a common cause.

A self-join of failing constraints would be quadratic in zone size for every MTU. Instead, each
constraint's failing MTUs are encoded as a bitmap. Constraints are hashed into blocks, and each pair
of blocks in a zone is compared in one task, which emits only the top matches per constraint.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.functions import hour_sets
from gridmargin.functions.verdicts import below_threshold
from gridmargin.operators.picks import top_n_per_group
from gridmargin.operators.skew import lookup_join
from gridmargin.schema import (
    CONSTRAINT_KEY,
    NAME_COL,
    TIME_COL,
    ZONE_COL,
    require_columns,
)
from gridmargin.storage.scratch import materialize

BLOCK_NAMES = 1024


def find_top_co_failures(margins: DataFrame, n_partners: int = 3) -> DataFrame:
    """Return each failing constraint's top co-failing constraints on other lines in its zone.

    Partners are ranked by `overlap`, the Jaccard similarity of the two sets of failing MTUs. Ties
    are broken by name in ascending order.
    """
    require_columns(margins, ["cne_name"], "constraints")
    bitmaps = materialize(_build_failure_bitmaps(margins))
    block_counts = bitmaps.groupBy(ZONE_COL).agg(
        F.ceil(F.count("*") / BLOCK_NAMES).alias("n_blocks")
    )
    block_pairs = (
        lookup_join(bitmaps, block_counts, [ZONE_COL], spread_by=NAME_COL)
        .withColumn("own_block", F.pmod(F.xxhash64(NAME_COL), "n_blocks"))
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        .withColumn("low_block", F.least("own_block", "other_block"))
        .withColumn("high_block", F.greatest("own_block", "other_block"))
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by(NAME_COL).combine_chunks().to_batches()[0]
        words = block_pair["words"].flatten()
        word_starts, col_indices = np.unique(words.field("start"), return_inverse=True)
        bits = np.zeros((len(block_pair), len(word_starts)), np.int64)
        bits[block_pair["words"].value_parent_indices(), col_indices] = words.field(
            "slots"
        )
        bits = bits.view(np.uint64)
        n_failing = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        element_ids = (
            block_pair["element"].dictionary_encode().indices.fill_null(-1).to_numpy()
        )
        block_ids = block_pair["own_block"].to_numpy()

        matches = []
        for row, other_block in enumerate(block_pair["other_block"].to_numpy()):
            is_other_element = (element_ids != element_ids[row]) | (element_ids < 0)
            candidate_rows = np.flatnonzero(
                (block_ids == other_block) & is_other_element
            )
            candidate_rows = candidate_rows[candidate_rows != row]
            n_both = np.bitwise_count(bits[candidate_rows] & bits[row]).sum(
                axis=1, dtype=np.int64
            )
            n_either = n_failing[candidate_rows] + n_failing[row] - n_both
            top_indices = np.argsort(-n_both / n_either, kind="stable")[:n_partners]
            matches += [
                (row, candidate_rows[i], n_both[i], n_either[i])
                for i in top_indices
                if n_both[i]
            ]
        rows, partner_rows, n_both, n_either = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )
        key_arrays = {name: block_pair[name].take(rows) for name in CONSTRAINT_KEY}
        counts = {"n_both": n_both, "n_either": n_either}
        return pa.table(
            key_arrays
            | {"partner_cnec": block_pair[NAME_COL].take(partner_rows)}
            | counts
        )

    candidates = block_pairs.groupBy(ZONE_COL, "low_block", "high_block").applyInArrow(
        compare_blocks,
        f"{ZONE_COL} string, {NAME_COL} string, partner_cnec string, n_both long, n_either long",
    )
    scored = candidates.withColumn("overlap", F.col("n_both") / F.col("n_either"))
    order_by = [F.desc("overlap"), "partner_cnec"]
    return top_n_per_group(
        scored, CONSTRAINT_KEY, order_by, n_partners, rank="partner_rank"
    ).select(
        *CONSTRAINT_KEY, "partner_rank", "partner_cnec", "n_both", "n_either", "overlap"
    )


def _build_failure_bitmaps(margins: DataFrame) -> DataFrame:
    """Return each failing constraint's `element` and a bitmap of its failing MTUs in 64-bit `words`."""
    failing_time = F.when(below_threshold("ratio"), F.col(TIME_COL))
    word_start = F.unix_micros(hour_sets.block_start(failing_time))
    word = F.when(F.isnotnull("start"), F.struct("start", "slots"))
    return (
        margins.groupBy(*CONSTRAINT_KEY, "cne_name", word_start.alias("start"))
        .agg(
            hour_sets.slot_bitmap(hour_sets.slot_in_block(failing_time)).alias("slots")
        )
        .groupBy(*CONSTRAINT_KEY, "start")
        .agg(F.min("cne_name").alias("element"), F.bit_or("slots").alias("slots"))
        .groupBy(CONSTRAINT_KEY)
        .agg(F.min("element").alias("element"), F.collect_list(word).alias("words"))
        .filter(F.size("words") > 0)
    )
