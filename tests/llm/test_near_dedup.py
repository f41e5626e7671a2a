"""Tests for near-duplicate detection against a brute-force baseline. All text is synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimcloak.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from claimcloak.llm.set_similarity import find_cross_group_candidates
from claimcloak.llm.shingles import compute_half_keys, compute_shingle_sets, with_sets
from claimcloak.operators.frames import literal_frame
from claimcloak.sinks.scratch import materialize
from tests.llm.corpora import documents, random_words, words_of
from tests.support import collect_sorted_rows


def make_shingles(text, width):
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(shingle_sets):
    return {
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and 180 * len(set_a & set_b) >= 80 * (len(set_a) + len(set_b))
    }


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], ["the"], random_words(rng, 1), [words[index], "and"]]
        )
    return words


def make_edge_case_texts():
    """Build borderline matches, a transitive chain, shared passages, duplicates and short texts."""
    rng = random.Random(8)
    template, chain, passage, long_doc = (
        random_words(rng, size) for size in (70, 200, 40, 20_000)
    )
    texts = [apply_random_edits(rng, template, rng.randrange(6)) for _ in range(150)]
    texts += [chain[start : start + 60] for start in range(0, 140, 5)]
    texts += [passage + random_words(rng, rng.randrange(2, 25)) for _ in range(80)]
    texts += [template] * 40 + [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        long_doc[:12_000] + random_words(rng, 8000),
    ]
    texts = [" ".join(words) for words in texts]
    texts += [None, "", " ", "", "One two", "one\nTWO", "one two three", "É", "é"]
    texts += ["a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"]
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("no_broadcast")
def test_groups_match_brute_force_baseline(spark):
    texts = make_edge_case_texts()
    shingle_sets = [make_shingles(text, 4) for text in texts]
    groups = [{doc_id} for doc_id in range(len(texts))]
    for a, b in brute_force_similar_pairs(shingle_sets):
        merged_group = groups[a] | groups[b]
        for member in merged_group:
            groups[member] = merged_group
    expected = [
        (doc_id, len(shingle_sets[doc_id]), min(group), min(group) == doc_id)
        for doc_id, group in enumerate(groups)
    ]
    marked_df = mark_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(shingle_words=4)
    )
    assert collect_sorted_rows(marked_df.drop("key")) == expected


def test_exact_search_finds_all_cross_group_pairs_with_few_false_positives(spark):
    texts = [text for text in make_edge_case_texts() if words_of(text)]
    rows = [(node, node if node % 3 else -1, text) for node, text in enumerate(texts)]
    shingles_df = with_sets(
        literal_frame(spark, rows, "node long, group long, text string"), 4
    )
    shingles_df = materialize(
        shingles_df.withColumn("n_shingles", F.size("shingles")), "sets"
    )
    candidate_pairs = set(
        collect_sorted_rows(find_cross_group_candidates(shingles_df, 80))
    )
    similar_pairs = brute_force_similar_pairs(
        [make_shingles(text, 4) for text in texts]
    )
    cross_group_pairs = {(a, b) for a, b in similar_pairs if a % 3 or b % 3}
    assert cross_group_pairs <= candidate_pairs and len(candidate_pairs) < 1.2 * len(
        cross_group_pairs
    )


def test_keeps_one_complete_row_per_group_with_null_and_duplicate_ids(spark):
    text = " ".join(random_words(random.Random(9), 80))
    rows = [(5, text), (3, f"{text} more"), (None, text), (7, "again"), (7, "again")]
    rows += [(None, "nameless"), (8, None), (9, None)]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[:2] for row in collect_sorted_rows(deduped_df)] == [
        rows[1],
        rows[3],
        rows[6],
        rows[7],
        rows[5],
    ]


def test_half_key_collision_rate_matches_independent_minhashes():
    rng = random.Random(10)
    # With single-word shingles, each pair has a Jaccard similarity of 40/50.
    pairs = [
        (words[:45], words[5:])
        for words in (random_words(rng, 50) for _ in range(3000))
    ]
    shingles, offsets = compute_shingle_sets(
        pa.array([" ".join(doc_words) for pair in pairs for doc_words in pair]), 1
    )
    keys = compute_half_keys(shingles, offsets[:-1], halves=20, half_size=3)
    collision_counts = (keys[::2] == keys[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(20 * 0.8**3, rel=0.02)
    assert np.var(collision_counts) == pytest.approx(
        20 * 0.8**3 * (1 - 0.8**3), rel=0.1
    )
    assert (
        collision_counts.min() >= 2 and SimilarityConfig().miss_probability(0.8) < 2e-5
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).isEmpty()
