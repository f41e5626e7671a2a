"""Random-indexing word vectors, mean-pooled into document embeddings.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of the index
vectors of its neighbours over the whole corpus (Kanerva, Kristofersson and Holst, 2000). Words are
hashed into a fixed number of slots, so the table doesn't grow with the corpus. A word's embedding
concatenates its context vector with a word-shape vector, which also provides a signal for rare
and out-of-vocabulary words.
"""

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcloak.llm.arrays import chunks, get_run_positions
from claimcloak.llm.words import GOLDEN, TokenizedTexts, mix64, split_words, hash_words

SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS
CONTEXT_DIMENSIONS, CONTEXT_NONZEROS = 32, 2
SHAPE_DIMENSIONS, SHAPE_NONZEROS = 64, 4
DIMENSIONS = CONTEXT_DIMENSIONS + SHAPE_DIMENSIONS

# A word shape has four features: first-byte class, last-byte class, length bucket, and whether the
# word repeats the previous one. Bytes outside these classes are treated as symbols.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
)
LENGTH_LIMITS = (1, 3, 5, 8, 12, 24)
SHAPE_FEATURE_SIZES = (
    len(BYTE_CLASSES) + 1,
    len(BYTE_CLASSES) + 1,
    len(LENGTH_LIMITS) + 1,
    2,
)


def learn_context_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a normalized context vector per slot from adjacent word pairs in the `text` column."""
    dim_cols = [f"d{dimension}" for dimension in range(CONTEXT_DIMENSIONS)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((SLOTS, CONTEXT_DIMENSIONS), np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                _accumulate_contexts(sums, split_words(batch.column(0)[chunk]))
        slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [slots, *np.ascontiguousarray(sums[slots].T)], ["slot", *dim_cols]
        )

    totals = (
        docs.select("text")
        .mapInArrow(
            sum_partition, ", ".join(f"{name} long" for name in ["slot", *dim_cols])
        )
        .groupBy("slot")
        .agg(*[F.sum(name).alias(name) for name in dim_cols])
        .toArrow()
    )
    vectors = np.zeros((SLOTS, CONTEXT_DIMENSIONS))
    vectors[totals["slot"].to_numpy()] = np.column_stack(
        [totals[name] for name in dim_cols]
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, 1)).astype(np.float32)


def embed_documents(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Return the mean word vector of each text, or a zero vector if it has no words."""
    shape_vectors = _build_shape_vectors()
    pooled = np.zeros((len(texts), DIMENSIONS))
    for chunk in chunks(texts):
        words = split_words(texts[chunk])
        hashes = hash_words(words)
        slots = _hashes_to_slots(hashes)
        shape_ids = _compute_shape_ids(words, hashes)
        for vector, (start, end) in zip(
            pooled[chunk], pairwise(words.bounds.tolist()), strict=True
        ):
            shape_counts = np.bincount(
                shape_ids[start:end], minlength=len(shape_vectors)
            )
            vector[:CONTEXT_DIMENSIONS] = context_vectors.take(slots[start:end], 0).sum(
                axis=0
            )
            vector[CONTEXT_DIMENSIONS:] = (
                shape_counts.astype(np.float32) @ shape_vectors
            )
        pooled[chunk] /= np.maximum(words.counts, 1)[:, None]
    return pooled


def _accumulate_contexts(sums: np.ndarray, words: TokenizedTexts) -> None:
    """Add the index vectors of adjacent words in the same text to each word's slot, in place."""
    hashes = hash_words(words)
    _, positions = get_run_positions(words.counts)
    right_idx = np.flatnonzero(positions > 0)
    row_offsets = _hashes_to_slots(hashes) * CONTEXT_DIMENSIONS
    for word_idx, context_idx in (
        (right_idx, right_idx - 1),
        (right_idx - 1, right_idx),
    ):
        offsets = row_offsets[word_idx]
        ctx_hashes = hashes[context_idx]
        for dim, sign in _iter_index_entries(
            ctx_hashes, CONTEXT_DIMENSIONS, CONTEXT_NONZEROS
        ):
            np.add.at(sums.reshape(-1), offsets + dim, sign)


def _iter_index_entries(
    hashes: np.ndarray, num_dims: int, num_nonzeros: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the dimension and sign of each nonzero index-vector entry, using one hash byte each."""
    for entry in range(num_nonzeros):
        bits = hashes.view(np.int64) >> 8 * entry
        yield (bits >> 1) & (num_dims - 1), (bits & 1) * 2 - 1


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _compute_shape_ids(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    byte_class = np.full(256, len(BYTE_CLASSES))
    for class_id, class_bytes in enumerate(BYTE_CLASSES):
        byte_class[list(class_bytes)] = class_id
    length_bucket = np.searchsorted(LENGTH_LIMITS, np.arange(LENGTH_LIMITS[-1] + 2))
    is_repeat = np.zeros(len(hashes) + 1, np.int64)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.bounds] = 0
    features = (
        byte_class[words.data[words.starts]],
        byte_class[words.data[words.ends - 1]],
        length_bucket.take(words.ends - words.starts, mode="clip"),
        is_repeat[:-1],
    )
    return np.ravel_multi_index(features, SHAPE_FEATURE_SIZES)


def _build_shape_vectors() -> np.ndarray:
    """Build one vector per word shape by summing the index vectors of its features."""
    shapes = np.array(list(product(*map(range, SHAPE_FEATURE_SIZES))), np.uint64)
    vectors = np.zeros((len(shapes), SHAPE_DIMENSIONS), np.float32)
    for feature_id, values in enumerate(shapes.T, start=1):
        hashes = mix64((values + np.uint64(256 * feature_id)) * np.uint64(GOLDEN))
        for dim, sign in _iter_index_entries(hashes, SHAPE_DIMENSIONS, SHAPE_NONZEROS):
            vectors[np.arange(len(shapes)), dim] += sign
    return vectors
