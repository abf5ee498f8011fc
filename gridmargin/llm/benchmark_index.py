"""Join corpus windows to benchmark windows by hash, matching shared text only once.

Generated benchmarks instantiate one template thousands of times, and others prefix every question
with the same instruction. A naive join would fan out each document containing that text to all of
those items. This module avoids the fan-out in three ways:

- Items with the same template are merged. Their windows with the same token view and item length
  make up a canonical form, which stores each distinct window once per position.
- Windows that are still frequent across forms (hot keys) do not seed alignments for those forms.
  They only extend alignments seeded by a form's rare windows.
- A form's frequent windows and their relative offsets (its layout) become a separate form that
  represents all forms with that layout, so documents containing only the shared text still match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.grouping import store
from gridmargin.operators.skew import lookup_join

# A window that occurs more often than this across all forms is treated as a hot key.
MAX_RARE_PLACES = 8

_WINDOW_KEY = ["is_template", "key"]
_FORM_KEY = ["template", "is_template", "n_tokens"]

ALIGNMENT_KEY = ["doc_id", *_FORM_KEY, "shift"]


def match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return one row per matching pair of document window and canonical form window.

    Matches with the same `ALIGNMENT_KEY` belong to one alignment. `item_id` is the smallest id
    among the form's items with that window, and `item_values` holds that item's window tokens.
    """
    forms = _merge_templates(item_windows)
    key_counts = forms.groupBy(_WINDOW_KEY).count()
    hot_keys = store(
        key_counts.filter(F.col("count") > MAX_RARE_PLACES).select(_WINDOW_KEY)
    )
    if hot_keys.isEmpty():
        return _join_windows(doc_windows, forms)

    rare = lookup_join(forms, hot_keys, _WINDOW_KEY, "left_anti", spread_by="template")
    frequent = store(
        lookup_join(forms, hot_keys, _WINDOW_KEY, "left_semi", spread_by="template")
    )
    doc_windows = store(doc_windows)
    seeds = _join_windows(
        doc_windows, rare.unionByName(_deduplicate_by_layout(frequent))
    )
    extensions = (
        lookup_join(
            seeds.select(ALIGNMENT_KEY).distinct(),
            frequent,
            _FORM_KEY,
            spread_by="doc_id",
        )
        .withColumn("position", F.col("item_position") + F.col("shift"))
        .join(doc_windows.hint("merge"), ["doc_id", "position", *_WINDOW_KEY])
    )
    return seeds.unionByName(extensions)


def _join_windows(doc_windows: DataFrame, forms: DataFrame) -> DataFrame:
    matches = lookup_join(doc_windows, forms, _WINDOW_KEY, spread_by="doc_id")
    return matches.withColumn("shift", F.col("position") - F.col("item_position"))


def _merge_templates(item_windows: DataFrame) -> DataFrame:
    keys = [*_FORM_KEY, "item_position", "key", "slot_pattern"]
    first = F.min(F.struct("item_id", "kinds", "item_values"))
    return store(
        item_windows.groupBy(keys).agg(first.alias("first")).select(*keys, "first.*")
    )


def _deduplicate_by_layout(frequent_windows: DataFrame) -> DataFrame:
    """Deduplicate windows by layout, keeping the shortest form as it gives the highest coverage."""
    content_hash = F.bit_xor(F.xxhash64("key", "slot_pattern")).alias("wording")
    min_item_id = F.min("item_id").alias("item_id")
    # One entry per position, so the list size is bounded by the item length.
    entries = F.sort_array(F.collect_list(F.struct("item_position", "wording"))).alias(
        "places"
    )
    origin = F.col("places")[0].item_position
    layout = F.transform(
        "places", lambda x: F.xxhash64(x.item_position - origin, x.wording)
    )
    shortest_forms = (
        frequent_windows.groupBy(*_FORM_KEY, "item_position")
        .agg(content_hash, min_item_id)
        .groupBy(_FORM_KEY)
        .agg(entries, min_item_id)
        .groupBy("is_template", F.xxhash64(layout).alias("layout"))
        .agg(F.min(F.struct("n_tokens", "item_id", "template")).alias("form"))
        .select("layout", "is_template", "form.n_tokens", "form.template")
    )
    deduplicated = lookup_join(
        frequent_windows, shortest_forms, _FORM_KEY, spread_by="key"
    )
    return deduplicated.drop("template").withColumnRenamed("layout", "template")
