"""Exact top-k inner product search with term-at-a-time score accumulation.

Queries and candidates are split into blocks of bounded size, and each pair of blocks forms a tile.
Each tile builds an inverted index of its candidates, with one posting list per dimension. For every
nonzero query term, the weighted postings are added to that query's dense score array, and a partial
sort selects the top k. Spark merges the per-tile results, keeping only k per query before each
shuffle.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from claimcloak.llm.arrays import lengths_to_offsets, get_run_positions
from claimcloak.sinks.scratch import materialize

# Number of scores accumulated per batch, sized to fit in a CPU core's cache.
SCORES_PER_BATCH = 1 << 17
# A dense add is faster than a scatter-add once a posting list covers this fraction of candidates.
DENSE_SHARE = 1 / 16

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Quantise each component to `floor(scale * x)`; return null if any is null or non-finite."""
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def find_top_k_matches(
    queries: DataFrame, candidates: DataFrame, k: int, *, block_values: int = 1 << 21
) -> DataFrame:
    """Find each query's top k candidates by inner product, breaking ties by smallest id.

    A query never matches the candidate with the same id, and returns fewer than k rows if there
    are too few candidates. Rows with a null id, vector or component are ignored. For a duplicate
    id, only the greatest vector is kept. Shorter vectors are treated as zero-padded. If either
    input is empty, the result is empty.

    Args:
        queries: `vec_id` and `vector`, an array of integers; other columns are ignored.
        candidates: Same columns as `queries`.
        k: Number of matches per query.
        block_values: Number of vector components per block, which bounds task memory.

    Returns:
        `query_id`, 1-based `rank`, `vec_id` and `score`. The job fails if a score could
        overflow 64 bits.
    """
    queries, query_blocks = _prepare_vectors(queries, block_values)
    candidates, candidate_blocks = _prepare_vectors(candidates, block_values)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(candidate_blocks, ceil(2 * parallelism / query_blocks))

    def assign_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), n_blocks).cast("int")

    def replicate(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    tiled_queries = queries.select(
        "*",
        assign_block(query_blocks).alias("i"),
        replicate(candidate_blocks).alias("j"),
    )
    tiled_candidates = candidates.select(
        "*",
        replicate(query_blocks).alias("i"),
        assign_block(candidate_blocks).alias("j"),
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        tiled_queries.groupBy("i", "j")
        .cogroup(tiled_candidates.groupBy("i", "j"))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id long, vec_id long, score long",
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _prepare_vectors(vectors: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id, and the number of blocks they require."""
    valid_vectors = (
        vectors.where(
            col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(col("vector").cast("array<long>")).alias("vector"))
    )
    valid_vectors = materialize(valid_vectors, "vectors")
    total_values = valid_vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    return valid_vectors, ceil(total_values / block_values)


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find the top k matches in a candidate block for each query in a query block."""
    if not len(queries) or not len(candidates):
        return MATCH_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_rows, query_terms, query_weights = _extract_nonzeros(queries)
    candidate_rows, candidate_terms, candidate_weights = _extract_nonzeros(candidates)
    score_dtype = _select_score_dtype(query_rows, query_weights, candidate_weights)
    postings = _build_inverted_index(
        candidate_rows,
        candidate_terms,
        candidate_weights.astype(score_dtype),
        len(candidates),
    )

    matches = []
    batch_size = max(1, SCORES_PER_BATCH // len(candidates))
    for start in range(0, len(queries), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        entries = slice(*np.searchsorted(query_rows, [start, start + batch_size]))
        terms, term_indices = np.unique(query_terms[entries], return_inverse=True)
        batch_weights = np.zeros((len(terms), len(batch_ids), 1), score_dtype)
        batch_weights[term_indices, query_rows[entries] - start, 0] = query_weights[
            entries
        ]

        scores = np.zeros((len(batch_ids), len(candidates)), score_dtype)
        for dimension, term_weights in zip(terms.tolist(), batch_weights, strict=True):
            if dimension in postings:
                posting_rows, posting_weights = postings[dimension]
                scores[:, posting_rows] += term_weights * posting_weights
        matches.append(_select_top_k(scores, batch_ids, candidate_ids, k))
    return pa.table(
        [np.concatenate(parts) for parts in zip(*matches, strict=True)], MATCH_SCHEMA
    )


def _extract_nonzeros(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, dimension and value of every nonzero component, in row-major order."""
    lists = vectors["vector"].combine_chunks()
    rows, dimensions = get_run_positions(lists.value_lengths().to_numpy())
    values = lists.flatten().to_numpy()
    nonzero = values != 0
    return rows[nonzero], dimensions[nonzero], values[nonzero]


def _select_score_dtype(
    query_rows: np.ndarray, query_weights: np.ndarray, candidate_weights: np.ndarray
) -> type:
    """Return the narrower of int32 and int64 that no partial sum can overflow."""
    max_l1_norm = np.bincount(query_rows, np.abs(query_weights, dtype=float)).max(
        initial=0
    )
    score_bound = max_l1_norm * np.abs(candidate_weights, dtype=float).max(initial=0)
    for score_dtype in (np.int32, np.int64):
        if score_bound < np.iinfo(score_dtype).max:
            return score_dtype
    raise OverflowError("Inner products of these vectors may not fit in 64 bits.")


def _build_inverted_index(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_candidates: int
) -> dict:
    """Map each dimension to its posting list of candidate row indices and weights."""
    term_order = np.argsort(terms, kind="stable")
    unique_terms, sizes = np.unique(terms, return_counts=True)
    postings = {}
    for dimension, start, size in zip(
        unique_terms.tolist(), lengths_to_offsets(sizes), sizes, strict=False
    ):
        entries = term_order[start : start + size]
        if size < DENSE_SHARE * n_candidates:
            postings[dimension] = rows[entries], weights[entries]
        else:
            dense = np.zeros(n_candidates, weights.dtype)
            dense[rows[entries]] = weights[entries]
            postings[dimension] = slice(None), dense
    return postings


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, candidate_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, candidate ids and scores of each row's top k matches.

    Candidates must be sorted by id.
    """
    is_self_match = query_ids[:, None] == candidate_ids
    scores[is_self_match] = np.iinfo(scores.dtype).min
    kth = max(len(candidate_ids) - k, 0)
    thresholds = np.partition(scores, kth, axis=1)[:, [kth]]
    rows, columns = np.nonzero((scores >= thresholds) & ~is_self_match)
    score_order = np.lexsort((-scores[rows, columns], rows))
    _, ranks = get_run_positions(np.bincount(rows))
    rows = rows[score_order][ranks < k]
    columns = columns[score_order][ranks < k]
    return (
        query_ids[rows],
        candidate_ids[columns],
        scores[rows, columns].astype(np.int64),
    )
