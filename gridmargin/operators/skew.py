"""Joins and splits for skewed data, where a single key has a large share of all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from gridmargin.storage.scratch import materialize, materialize_unless_scan

MAX_BROADCAST_BYTES = 64 * 2**20

# Minimum fraction of rows for a key to count as hot, which limits the number of hot keys to 100.
HOT_KEY_FRACTION = 0.01
N_SALTS = 256

# Maximum number of rows from one group that a single task may hold.
MAX_GROUP_ROWS = 100_000

# Bloom filter size in 64-bit words.
FILTER_WORDS = 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated hash table size of `df` is within the broadcast limit. Scans `df`."""
    row_bytes = F.lit(32 + 8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType | ArrayType | StructType):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    if df.isLocal():
        return (
            sum(size for (size,) in df.select(row_bytes).collect())
            <= MAX_BROADCAST_BYTES
        )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    spread_by: Column | str = "row_id",
) -> DataFrame:
    """Join a large input to a `lookup` with few rows per key, using null-safe equality.

    The lookup is computed once, then broadcast if it is small enough. Otherwise the join falls
    back to `salted_join`. `how` must be `inner`, `left`, `left_semi` or `left_anti`. A salted semi
    join first applies a Bloom filter so that only candidate matches are shuffled.
    """
    lookup = materialize_unless_scan(lookup)
    if fits_broadcast(lookup):
        return _null_safe_join(rows, F.broadcast(lookup), on, how)
    if how == "left_semi":
        rows, _ = split_by_bloom_filter(rows, lookup, on)
    return salted_join(rows, lookup, on, how, spread_by)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    spread_by: Column | str = "row_id",
) -> DataFrame:
    """Run the salted shuffle variant of `lookup_join`, for a lookup that grows with the data.

    Hot keys are salted with a hash of `spread_by` to distribute their rows across tasks. Their
    lookup rows are replicated for each salt value.
    """
    rows = materialize_unless_scan(rows)
    key_hash = F.xxhash64(*on)
    hot_key_hashes = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    n_salts = F.when(key_hash.isin(hot_key_hashes), N_SALTS).otherwise(1).cast("long")
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return _null_safe_join(salted_rows, replicated_lookup, [*on, "_salt"], how).drop(
        "_salt"
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, on: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible `lookup` matches and definite non-matches, without shuffling them.

    Broadcasts a Bloom filter of bounded size. The false positive rate grows with the number of
    keys, but there are no false negatives. Key comparison is null-safe.
    """
    # Equal values of different types hash differently, so only filter on keys whose types match.
    same_type_keys = [
        key for key in on if rows.schema[key].dataType == lookup.schema[key].dataType
    ]
    key_hash = F.xxhash64(F.lit(0), *same_type_keys)
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), shifted_hash.bitwiseAND(63).cast("int")
        )
        for shifted_hash in (F.shiftright(key_hash, shift) for shift in (46, 52, 58))
    )
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = materialize(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop(*bloom_filter.columns), probed.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def _null_safe_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    aliases = {key: f"_lookup_{key}" for key in on}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def split_oversized_groups(
    rows: DataFrame, keys: list[str], spread_by: Column | str
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into groups that fit in one task and oversized groups (None if there are none).

    This lets an operator use a fast path for regular groups and a fully distributed one for the
    rest. The counts use map-side partial aggregation, so the check itself is not skewed.
    """
    oversized_keys = (
        rows.groupBy(keys).count().filter(F.col("count") > MAX_GROUP_ROWS).drop("count")
    )
    if oversized_keys.isEmpty():
        return rows, None
    oversized_keys = materialize(oversized_keys)
    return (
        lookup_join(rows, oversized_keys, keys, "left_anti", spread_by),
        materialize(lookup_join(rows, oversized_keys, keys, "left_semi", spread_by)),
    )
