"""Exact deduplication with separate handling of hot keys, using only DataFrame operations.

A Misra-Gries summary finds candidate heavy-hitter digests. These are counted exactly, and the
winning row of each confirmed hot key is broadcast so that its duplicates are resolved map-side.
Every other digest accounts for a bounded fraction of the rows and is shuffled as usual.

Texts are duplicates if they match after removing all whitespace; null is treated as empty. Each
group keeps the text with the most code points, breaking ties by smallest id, nulls last. Exactly
one of several identical rows is kept. Texts are hashed in full. Empty input returns no rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    length,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from claimcloak.llm.documents import WHITE_SPACE, text_or_empty
from claimcloak.sinks.scratch import materialize

HOT_KEY_SHARE = 0.001


def mark_exact_duplicates(
    docs: DataFrame, *, heavy_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Map each row to the row that is kept from its duplicate group.

    Args:
        docs: DataFrame with `doc_id` and `text`; other columns are ignored.
        heavy_share: Groups exceeding this fraction of the rows are hot keys and are never
            shuffled. At most `1 / heavy_share` winning rows are broadcast.

    Returns:
        One row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`, the
        digest of the text with whitespace removed.
    """
    digests = _compute_digests(docs)
    hot_key_winners = broadcast(_find_hot_key_winners(digests, heavy_share))
    digest_window = Window.partitionBy("text_sha256")
    cold_rows = digests.join(hot_key_winners, "text_sha256", "left_anti").withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    hot_rows = digests.join(hot_key_winners, "text_sha256")
    return hot_rows.unionByName(cold_rows).select(
        col("claim.precedence.doc_id").alias("doc_id"),
        col("winner.precedence.doc_id").alias("keep_id"),
        "group_size",
        (col("claim.row") == col("winner.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, heavy_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Deduplicate documents by text, preserving all input columns regardless of their names.

    Duplicates of hot keys are dropped before the shuffle.
    """
    hot_key_winners = broadcast(
        _find_hot_key_winners(_compute_digests(docs), heavy_share)
    )
    digest_window = Window.partitionBy("text_sha256").orderBy("precedence")
    return (
        docs.select(_text_digest(), _dedup_priority(), struct("*").alias("row"))
        .join(hot_key_winners, "text_sha256", "left")
        .where(col("winner").isNull() | (col("winner.precedence") == col("precedence")))
        .withColumn("place", row_number().over(digest_window))
        .where(col("place") == 1)
        .select("row.*")
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Compute each row's digest and `claim` sort key; the row with a group's lowest key is kept."""
    sort_key = struct(_dedup_priority(), monotonically_increasing_id().alias("row"))
    return materialize(docs.select(_text_digest(), sort_key.alias("claim")), "digests")


def _find_hot_key_winners(digests: DataFrame, heavy_share: float) -> DataFrame:
    """Return the `winner` and `group_size` of each digest exceeding `heavy_share` of the rows."""
    keyed_digests = digests.withColumn("item", xxhash64("text_sha256"))
    # `freqItems` builds a Misra-Gries summary per task and merges them with the same counters.
    summary = keyed_digests.freqItems(["item"], heavy_share)
    candidates = summary.select(explode("item_freqItems").alias("item"))
    hot_key_winners = (
        keyed_digests.join(broadcast(candidates), "item", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("claim").alias("winner"), count("*").alias("group_size"))
        .where(col("group_size") > max(1, heavy_share * digests.count()))
    )
    return materialize(hot_key_winners, "heavy-winners")


def _text_digest() -> Column:
    normalized_text = regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]+", "")
    return sha2(normalized_text, 256).alias("text_sha256")


def _dedup_priority() -> Column:
    return struct(
        (-length(text_or_empty())).alias("shortness"),
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("spelling"),
    ).alias("precedence")
