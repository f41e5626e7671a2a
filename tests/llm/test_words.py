"""Tests for vectorised word splitting and hashing, checked against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from claimcloak.llm.arrays import chunks
from claimcloak.llm.documents import normalize_whitespace, word_count
from claimcloak.llm.shingles import compute_shingle_sets
from claimcloak.llm.words import compute_rolling_hashes, split_words, hash_words
from claimcloak.operators.frames import literal_frame
from tests.llm.corpora import words_of

FRAGMENTS = [
    " ",
    "\t",
    "\n",
    "\x0b",
    "\r",
    "\x00",
    "\x1c",
    "\xa0",
    "a",
    "A",
    "é",
    "É",
    "😀",
    "abcdefgh",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)
property_test_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@property_test_settings
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    spans = zip(words.starts, words.ends, strict=True)
    assert [
        words.data[start:end].tobytes().decode() for start, end in spans
    ] == expected
    assert list(words.counts) == [len(words_of(text)) for text in texts]
    hashes = hash_words(words).tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@property_test_settings
@given(TEXTS)
def test_shingle_sets_have_expected_size(texts):
    _, offsets = compute_shingle_sets(pa.array(texts, pa.string()), 2)
    for text, size in zip(texts, np.diff(offsets), strict=True):
        words = [word.encode().lower() for word in words_of(text)]
        assert size == (len(set(zip(words, words[1:], strict=False))) or len(words))


def test_rolling_hash_is_position_independent_and_order_sensitive():
    hashes = hash_words(split_words(pa.array(["a b c x a b c", "c b a"])))
    first_hash, repeated_hash, reversed_hash = compute_rolling_hashes(
        hashes, np.array([0, 4, 7]), 3
    )
    assert first_hash == repeated_hash != reversed_hash


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["", "x" * 25, None, "abc", "defg", "hij", "k", None])
    assert list(chunks(texts, 10)) == [slice(0, 2), slice(2, 6), slice(6, 8)]


def test_column_expressions_match_python_word_splitting(spark):
    texts = ["", " ", "a", " a\tb\x0b\x0cc  d \r\n", "a\xa0b\x1cc", "\na \n b"]
    df = literal_frame(spark, [(text,) for text in texts], "text string")
    actual = df.select(
        normalize_whitespace(col("text")), word_count(col("text"))
    ).collect()
    assert actual == [(" ".join(words_of(text)), len(words_of(text))) for text in texts]
