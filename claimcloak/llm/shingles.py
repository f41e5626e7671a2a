"""Vectorised computation of word shingle sets and their MinHash sketches."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from claimcloak.llm.arrays import (
    chunks,
    to_list_array,
    lengths_to_offsets,
    get_run_positions,
    is_run_start,
)
from claimcloak.llm.words import (
    GOLDEN,
    mix64,
    compute_rolling_hashes,
    split_words,
    hash_words,
)

BITMAP_WORDS = 16


def with_sketches(
    df: DataFrame, shingle_words: int, halves: int, half_size: int
) -> DataFrame:
    """Replace `text` with a sketch of its shingle set.

    Adds the set size `n_shingles`, a 128-bit `fingerprint` of the full set, and `halves`, an array
    with the requested number of LSH half-band keys, each a hash of `half_size` MinHash values. The
    array is empty for an empty set.
    """

    def compute_sketches(texts: pa.Array) -> list:
        shingles, offsets = compute_shingle_sets(texts, shingle_words)
        sums = [_sum_per_set(values, offsets) for values in (shingles, mix64(shingles))]
        sizes = np.diff(offsets)
        keys = compute_half_keys(shingles, offsets[:-1][sizes > 0], halves, half_size)
        return [
            sizes,
            pa.StructArray.from_arrays(sums, ["high", "low"]),
            to_list_array(keys.ravel(), lengths_to_offsets((sizes > 0) * halves)),
        ]

    added_schema = (
        "n_shingles long, fingerprint struct<high: long, low: long>, halves array<long>"
    )
    return _replace_text(df, compute_sketches, added_schema)


def with_sets(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace `text` with its distinct `shingles` and a `bitmap` where each shingle flips one bit.

    The Hamming distance between two bitmaps is at most the size of the sets' symmetric difference.
    """

    def compute_sets(texts: pa.Array) -> list:
        shingles, offsets = compute_shingle_sets(texts, shingle_words)
        n_bits = 64 * BITMAP_WORDS
        text_indices, _ = get_run_positions(np.diff(offsets))
        bit_indices = text_indices * n_bits + (shingles % np.uint64(n_bits)).view(
            np.int64
        )
        bitmaps = np.zeros(len(texts) * BITMAP_WORDS, np.int64)
        np.bitwise_xor.at(bitmaps, bit_indices >> 6, 1 << (bit_indices & 63))
        return [
            to_list_array(shingles.view(np.int64), offsets),
            to_list_array(bitmaps, np.arange(len(texts) + 1) * BITMAP_WORDS),
        ]

    return _replace_text(df, compute_sets, "shingles array<long>, bitmap array<long>")


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit shingle hashes, and per-text offsets.

    Only ASCII letters are case-folded. A text with too few words for a full shingle is treated as
    a single shingle.
    """
    words = split_words(texts)
    widths = np.minimum(words.counts, shingle_words)
    counts = words.counts - widths + (widths > 0)
    text_indices, positions = get_run_positions(counts)
    hashes = hash_words(words, fold_case=True)
    shingles = mix64(
        compute_rolling_hashes(
            hashes, words.bounds[text_indices] + positions, widths[text_indices]
        )
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(is_run_start(shingles) | (positions == 0))
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_half_keys(
    shingles: np.ndarray, starts: np.ndarray, halves: int, half_size: int
) -> np.ndarray:
    """Return one row of half-band keys per set, each key a hash of `half_size` MinHash values.

    `starts` holds the offset of each set in `shingles`.
    """
    seeds = mix64(
        np.arange(1, halves * half_size + 1, dtype=np.uint64) * np.uint64(GOLDEN)
    )
    # The shingles are already hashed, so an odd multiplier is enough to get a new permutation.
    multipliers = (seeds.astype(np.uint32) | np.uint32(1)).reshape(halves, half_size)
    high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(starts), halves), np.uint64)
    for half_index, half_multipliers in enumerate(multipliers):
        key = np.full(len(starts), seeds[half_index])
        for multiplier in half_multipliers:
            key = mix64(key + np.minimum.reduceat(high_bits * multiplier, starts))
        keys[:, half_index] = key
    return keys.view(np.int64)


def _sum_per_set(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values.view(np.int64))[offsets])


def _replace_text(df: DataFrame, compute_fn, added_schema: str) -> DataFrame:
    """Replace `text` with the columns that `compute_fn` returns for each chunk of texts."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(added_schema)])
    names = schema.names

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                other_cols = batch[chunk].drop_columns(["text"]).columns
                yield pa.record_batch(
                    [*other_cols, *compute_fn(batch["text"][chunk])], names=names
                )

    return df.mapInArrow(transform_batches, schema)
