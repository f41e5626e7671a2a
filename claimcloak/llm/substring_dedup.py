"""Remove repeated passages using Rabin-Karp hashes of sliding word windows.

Documents are hash-partitioned into shards. Each shard's distinct window hashes, packed as eight
bytes each, are shuffled to buckets for counting, so even a passage found in every document is sent
only once per shard. Each bucket returns to a shard the hashes it shares with another shard. The
shard then merges its repeated windows into maximal spans and removes them. Rows with the same id
and text would skew a single shard, so only one representative is shuffled and the duplicate rows
themselves are processed map-side.

A second, independent hash selects the bucket. Bucket size does not grow with the corpus, so the
collision probability per window stays below 1e-12 at any scale.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from claimcloak.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    get_run_positions,
    is_run_start,
)
from claimcloak.llm.documents import (
    WHITE_SPACE,
    document_key,
    deduplicate_by_key,
    text_or_empty,
    word_count,
)
from claimcloak.llm.words import (
    MIX_1,
    TokenizedTexts,
    compute_rolling_hashes,
    split_words,
    hash_words,
)
from claimcloak.operators.joins import lookup_join
from claimcloak.sinks.scratch import materialize

RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 50, shard_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Words are compared without
    normalisation, and repeats are detected on the original input. Texts shorter than a window are
    unchanged, and null is treated as empty. Every row is a separate document regardless of id, so
    duplicate rows count as repeats of each other. Empty input produces an empty result.

    Args:
        docs: `doc_id` and `text`; other columns are ignored.
        window: Number of consecutive words in a window.
        shard_bytes: Average bytes of text a task holds in memory. Longer texts are not split.
            Hashes pack efficiently if this is at least 15 times the square root of the total bytes.

    Returns:
        One row per input row: `doc_id`; the remaining `text`, with its original whitespace;
        `n_words` before removal; `n_removed`; and the `removed` spans of word positions, from
        `start` (inclusive) to `end` (exclusive).
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    distinct_rows, duplicate_rows, total_bytes = split_duplicate_rows(docs)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(ceil(total_bytes / shard_bytes), 4 * parallelism)
    sharded = (
        distinct_rows.withColumn("shard", pmod(xxhash64("doc_id", "text"), n_shards))
        .repartition("shard")
        .groupBy("shard")
    )
    duplicate_hashes = (
        sharded.applyInArrow(
            lambda shard: _bucket_window_hashes(
                shard, window, buckets=ceil(n_shards / 2)
            ),
            "bucket long, sender long, hashes binary",
        )
        .groupBy("bucket")
        .applyInArrow(_find_duplicate_hashes, "sender long, hashes binary")
    )
    deduplicated = sharded.cogroup(duplicate_hashes.groupBy("sender")).applyInArrow(
        lambda shard, hashes: _deduplicate_shard(shard, hashes, window), RESULT_SCHEMA
    )
    return deduplicated.unionByName(_clear_duplicate_texts(duplicate_rows, window))


def split_duplicate_rows(docs: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Separate rows with a duplicate id and text. Counts are aggregated by key, not by full text.

    Returns:
        The distinct (`doc_id`, `text`) rows, flagged `is_single` if they occur only once; every
        occurrence of the duplicate rows; and the total bytes of text in the distinct rows.
    """
    keyed_docs = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    key_stats = keyed_docs.groupBy("key").agg(
        count("*").alias("rows"), F.max(octet_length("text")).alias("bytes")
    )
    key_stats = materialize(key_stats, "row-tallies")
    is_duplicate = col("rows") > 1
    total_bytes, n_duplicate_keys = key_stats.agg(
        F.sum("bytes"), count_if(is_duplicate)
    ).first()

    singleton_rows = keyed_docs
    duplicate_rows = keyed_docs.where(lit(False))
    if n_duplicate_keys:
        duplicate_keys = materialize(
            key_stats.where(is_duplicate).select("key"), "repeated-keys"
        )
        singleton_rows = lookup_join(keyed_docs, duplicate_keys, "key", "left_anti")
        duplicate_rows = lookup_join(keyed_docs, duplicate_keys, "key", "left_semi")
    representatives = deduplicate_by_key(duplicate_rows, col("key")).select("row.*")
    distinct_rows = singleton_rows.withColumn("is_single", lit(True)).unionByName(
        representatives.withColumn("is_single", lit(False))
    )
    return (
        distinct_rows.select("key.doc_id", "text", "is_single"),
        duplicate_rows.select("key.doc_id", "text"),
        total_bytes or 0,
    )


def _clear_duplicate_texts(duplicate_rows: DataFrame, window: int) -> DataFrame:
    """Remove all words from duplicate rows at least one window long, since every window repeats."""
    text, n_words = col("text"), col("n_words")
    has_window = n_words >= window
    leading_space = regexp_extract(text, f"^[{WHITE_SPACE}]*", 0)
    full_span = struct(lit(0).cast("long").alias("start"), n_words.alias("end"))
    return duplicate_rows.withColumn("n_words", word_count(text)).select(
        "doc_id",
        when(has_window, leading_space).otherwise(text).alias("text"),
        "n_words",
        when(has_window, n_words).otherwise(0).alias("n_removed"),
        array_compact(array(when(has_window, full_span))).alias("removed"),
    )


def _bucket_window_hashes(shard: pa.Table, window: int, buckets: int) -> pa.Table:
    """Pack a shard's distinct window hashes into one row per non-empty bucket."""
    words = split_words(shard["text"])
    word_hashes = hash_words(words)
    _, starts = _enumerate_windows(words, window)
    window_hashes = compute_rolling_hashes(word_hashes, starts, window)
    distinct_indices = np.argsort(window_hashes)
    distinct_indices = distinct_indices[is_run_start(window_hashes[distinct_indices])]

    bucket_hashes = compute_rolling_hashes(word_hashes, starts, window, base=MIX_1)[
        distinct_indices
    ] >> np.uint64(32)
    bucket_ids = (bucket_hashes * np.uint64(buckets) >> np.uint64(32)).astype(
        np.min_scalar_type(buckets)
    )
    sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(sizes)
    packed_hashes = window_hashes[distinct_indices][
        np.argsort(bucket_ids, kind="stable")
    ]
    return pa.table(
        {
            "bucket": nonempty_buckets,
            "sender": np.full(len(nonempty_buckets), shard["shard"][0].as_py()),
            "hashes": to_binary_array(
                packed_hashes, lengths_to_offsets(sizes[nonempty_buckets])
            ),
        }
    )


def _find_duplicate_hashes(bucket: pa.Table) -> pa.Table:
    """Return each source shard's hashes that occur more than once in the bucket."""
    data, offsets = flatten_bytes(bucket["hashes"])
    hashes = data.view(np.uint64)
    duplicate_indices = np.flatnonzero(_is_repeated(hashes))
    bounds = np.searchsorted(duplicate_indices, offsets // hashes.itemsize)
    columns = {
        "sender": bucket["sender"],
        "hashes": to_binary_array(hashes[duplicate_indices], bounds),
    }
    return pa.table(columns).filter(np.diff(bounds) > 0)


def _deduplicate_shard(
    shard: pa.Table, duplicate_hashes: pa.Table, window: int
) -> pa.Table:
    """Merge windows repeated within or across shards into spans, and remove those spans."""
    words = split_words(shard["text"])
    text_indices, window_starts = _enumerate_windows(words, window)
    local_hashes = compute_rolling_hashes(hash_words(words), window_starts, window)
    remote_hashes = flatten_bytes(duplicate_hashes["hashes"])[0].view(np.uint64)
    is_duplicate = _is_repeated(np.concatenate([local_hashes, remote_hashes]))[
        : len(local_hashes)
    ]
    text_indices = text_indices[is_duplicate]
    window_starts = window_starts[is_duplicate]

    is_span_start = is_run_start(text_indices)
    is_span_start[1:] |= np.diff(window_starts) > window
    text_indices = text_indices[is_span_start]
    starts = window_starts[is_span_start]
    ends = window_starts[np.roll(is_span_start, -1)] + window
    span_offsets = np.searchsorted(text_indices, np.arange(len(shard) + 1))
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[text_indices], ends - words.bounds[text_indices]],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "text": _remove_word_spans(words, text_indices, starts, ends, span_offsets),
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            "removed": to_list_array(spans, span_offsets),
        }
    ).filter(shard["is_single"])


def _remove_word_spans(
    words: TokenizedTexts,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    """Remove the given word spans, and the whitespace following each, from the texts."""
    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ends = np.minimum(next_word_starts, words.text_offsets[text_indices + 1])
    bounds = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    offsets = (
        words.text_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    return to_binary_array(words.data[keep_mask], offsets).cast(pa.string())


def _enumerate_windows(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting word index of every window."""
    text_indices, positions = get_run_positions(
        np.maximum(words.counts - window + 1, 0)
    )
    return text_indices, words.bounds[text_indices] + positions


def _is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    is_first = is_run_start(values[order])
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = ~(is_first & np.roll(is_first, -1))
    return is_duplicate
