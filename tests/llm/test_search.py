"""Tests for exact top-k search, checked against brute-force inner products."""

import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from claimcloak.llm import queries
from claimcloak.llm.search import quantize_embedding, find_top_k_matches
from claimcloak.operators.frames import literal_frame
from tests.llm.corpora import assert_matches_sql, with_conflicting_columns
from tests.support import get_query_plan, collect_sorted_rows


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scored = [
            (
                -sum(x * y for x, y in zip(vectors[query_id], vector, strict=False)),
                candidate_id,
            )
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        ]
        for rank, (negated_score, candidate_id) in enumerate(
            sorted(scored)[:k], start=1
        ):
            yield query_id, rank, candidate_id, -negated_score


@pytest.mark.parametrize(
    ("density", "largest", "block_values"),
    [(1, 2, 600), (0.03, 10**8, 10**6)],
    ids=["tied", "sparse"],
)
def test_matches_are_exact_across_blocks(spark, density, largest, block_values):
    rng = random.Random(7)
    vectors = {
        vec_id: [
            rng.randint(-largest, largest) * (rng.random() < density)
            for _ in range(rng.choice([0, 12, 30, 30, 30]))
        ]
        for vec_id in range(-20, 400)
    }
    vectors |= dict.fromkeys(range(400, 600), vectors[5])
    df = make_vectors_df(spark, vectors.items())
    matches_df = find_top_k_matches(
        df.where("vec_id % 5 = 0"), df, 7, block_values=block_values
    )
    assert collect_sorted_rows(matches_df) == list(
        brute_force_top_k(vectors, range(-20, 600, 5), 7)
    )
    assert "Cartesian" not in get_query_plan(
        matches_df
    ) and "NestedLoop" not in get_query_plan(matches_df)


def test_ignores_nulls_and_duplicates_and_handles_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3, -4]),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
    ]
    df = make_vectors_df(spark, rows)
    assert collect_sorted_rows(find_top_k_matches(df, df, 5)) == [
        (1, 1, 2, -5),
        (2, 1, 1, -5),
    ]
    assert find_top_k_matches(df, make_vectors_df(spark, []), 5).isEmpty()


def test_raises_on_score_overflow(spark):
    df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        find_top_k_matches(df, df, 1).collect()


def test_quantization_floors_values_and_returns_null_for_invalid_embeddings(spark):
    invalid_embeddings = [None, [1.0, None], [float("nan")], [float("-inf"), 0.0]]
    rows = [
        (embedding,) for embedding in [[0.02, -0.001, 1.0], [], *invalid_embeddings]
    ]
    df = literal_frame(spark, rows, "embedding array<float>")
    actual = [
        row[0] for row in df.select(quantize_embedding(col("embedding"), 64)).collect()
    ]
    assert actual == [[1, -1, 64], [], None, None, None, None]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, queries.nearest_vectors, sample_dir)
