"""Tests for substring deduplication. All texts are synthetic."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, format_string, when

from claimcloak.llm import queries
from claimcloak.llm.substring_dedup import (
    remove_repeated_passages,
    split_duplicate_rows,
)
from tests.llm.corpora import assert_matches_sql, documents, random_words, words_of
from tests.support import collect_sorted_rows


def brute_force_duplicate_positions(texts, window):
    word_lists = [words_of(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in word_lists
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    starts_by_doc = [
        [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        for ngrams in ngrams_by_doc
    ]
    return [
        {i + offset for i in starts for offset in range(window)}
        for starts in starts_by_doc
    ]


@pytest.mark.parametrize("window", [1, 6])
def test_removed_spans_match_brute_force(spark, window):
    rng = random.Random(window)
    separators = [" ", "\n", " \t"]
    shared_passage = random_words(rng, 8)
    texts = [
        "".join(word + rng.choice(separators) for word in words)
        for _ in range(40)
        for words in (
            rng.choices("abé", k=rng.randrange(30)),
            random_words(rng, 3) + shared_passage,
        )
    ]
    texts += [None, "", " \n", " ".join(random_words(rng, 50_000) + shared_passage)]
    docs = documents(spark, enumerate(texts))
    actual = collect_sorted_rows(
        remove_repeated_passages(docs, window=window, shard_bytes=20_000)
    )

    expected = brute_force_duplicate_positions(texts, window)
    for row, text, removed_positions in zip(actual, texts, expected, strict=True):
        _, deduped_text, n_words, n_removed, spans = row
        words = words_of(text)
        assert (n_words, n_removed) == (len(words), len(removed_positions))
        assert words_of(deduped_text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert {
            i for start, end in spans for i in range(start, end)
        } == removed_positions
        assert all(span.end < next_span.start for span, next_span in pairwise(spans))


def test_dedup_preserves_whitespace_is_case_sensitive_and_empties_duplicate_rows(spark):
    rows = [
        (1, "keep\n\nthis x y z and\tthat"),
        (None, "x y\nz"),
        (2, "X y z"),
        (3, "p q r"),
        (3, "p q r"),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (1, "keep\n\nthis and\tthat"),
        (2, "X y z"),
        (3, ""),
        (3, ""),
        (None, ""),
    ]


def test_duplicate_texts_give_same_result_with_shared_or_distinct_ids(spark):
    texts = [" \n p q\tr s \n", "p q r", "too short", "", None] * 2 + [
        "own q r s words"
    ]

    def deduplicate(ids):
        docs = documents(spark, zip(ids, texts, strict=True))
        return collect_sorted_rows(
            remove_repeated_passages(docs, window=3).drop("doc_id")
        )

    assert deduplicate([None] * len(texts)) == deduplicate(range(len(texts)))


def test_heavily_duplicated_row_is_deduplicated_before_sharding(spark, no_broadcast):
    is_duplicate = col("id") % 3 == 0
    unique_text = format_string("a%d b%d c%d", "id", "id", "id")
    text = (
        when(is_duplicate, "x y z")
        .when(col("id") == 1, "w x y z")
        .otherwise(unique_text)
    )
    docs = (
        spark.range(30_000)
        .select(when(~is_duplicate, col("id")), text)
        .toDF("doc_id", "text")
    )
    distinct_df, duplicates_df, _ = split_duplicate_rows(docs)
    assert (distinct_df.count(), duplicates_df.count()) == (20_001, 10_000)
    removal_counts_df = (
        remove_repeated_passages(docs, window=3).groupBy("n_words", "n_removed").count()
    )
    assert collect_sorted_rows(removal_counts_df) == [
        (3, 0, 19_999),
        (3, 3, 10_000),
        (4, 3, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, queries.repeated_passages, sample_dir)
