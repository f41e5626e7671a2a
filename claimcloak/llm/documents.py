"""Column expressions shared by the document operators.

A document table has an integer `doc_id` and a `text` column. A word is a run of characters other
than the space and U+0009 to U+000D.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_replace,
    row_number,
    struct,
    trim,
    xxhash64,
)

WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    # Single spaces, by far the most common separator, don't match, which avoids replacing them.
    return trim(
        regexp_replace(text, f"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))", " ")
    )


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(f"[^{WHITE_SPACE}]+")).cast("long")


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows even with null or duplicate ids.

    Rows share a key if they have the same id, text and `extra_cols` values.
    """
    # Match the type read back from storage; otherwise a join would cast the key and shuffle again.
    key = struct("doc_id", xxhash64(text_or_empty(), *extra_cols))
    return key.cast("struct<doc_id: long, content: long>")


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one row per `key`, nested in a `row` struct to avoid column name collisions.

    Each task deduplicates locally before the shuffle, so heavily duplicated rows don't cause skew.
    """
    return (
        docs.select(key.alias("key"), struct("*").alias("row"))
        .withColumn(
            "repeat", row_number().over(Window.partitionBy("key").orderBy("key"))
        )
        .where(col("repeat") == 1)
        .drop("repeat")
    )
