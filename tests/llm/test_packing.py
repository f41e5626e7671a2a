"""Tests for tokenization and sequence packing. All text built here is synthetic."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimcloak.llm import queries
from claimcloak.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_documents,
    pack_pieces,
)
from claimcloak.llm.recipe import get_tokenizer_file
from claimcloak.llm.token_ids import TextEncoder
from claimcloak.operators.frames import literal_frame
from tests.llm.corpora import documents, random_words

FRAGMENTS = [
    *" \n\t\xa0\x85 \x1c\x00'é×語😀1a.",
    "  ",
    " ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts, pa.string()))
    actual = [part.tolist() for part in np.split(ids, offsets)[1:-1]]
    assert actual == [
        encoders[1].encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_gapless(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    assert_same_ids(encoders, texts)


def test_token_ids_match_for_latin_characters_and_long_runs(encoders):
    latin_texts = [
        f"x a{c}1{c}.{c} {c}{c} {c}a \n{c}! y" for c in map(chr, range(0x260))
    ]
    assert_same_ids(encoders, [*latin_texts, "a " + "b" * 20_000 + " " * 20_000 + "c"])


def test_best_two_fit_uses_fewer_sequences_than_greedy_packing():
    # Greedy longest-first packing needs three sequences: 5+4, 4+3+2 and 2. Replacing the first
    # sequence's smallest piece with two others saves one.
    length_counts = np.bincount([5, 4, 4, 3, 2, 2], minlength=11)
    assert list(best_two_fit(length_counts)) == [([5, 3, 2], 1), ([4, 4, 2], 1)]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 24), max_size=60))
def test_every_piece_is_packed_once_and_no_sequence_overflows(lengths):
    patterns = list(best_two_fit(np.bincount(np.array(lengths, int), minlength=25)))
    packed_lengths = [
        length for pattern, count in patterns for length in pattern * count
    ]
    assert sorted(packed_lengths) == sorted(lengths)
    assert all(sum(pattern) <= 24 for pattern, _ in patterns)


def test_sequences_contain_exact_token_ids_of_all_rows(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(12)))) for doc_id in range(60)
    ]
    rows += [
        (60, None),
        (None, "no id"),
        (61, "a" + " a" * 30),
        (62, " ".join(random_words(rng, 4000))),
    ]
    rows += [(63, "twice")] * 2
    packed_df = pack_documents(
        documents(spark, rows), get_tokenizer_file(), end_id=0, capacity=32
    )
    pieces = packed_df.collect()
    assert_gapless(pieces, 32)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    actual = Counter()
    for piece in pieces:
        ids = sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        assert ids == piece.ids and zlib.crc32(ids) == piece.ids_crc32
        actual[
            piece.doc_id, piece.piece, piece.start, *np.frombuffer(ids, "<u4").tolist()
        ] += 1
    expected = Counter()
    tokenizer = Tokenizer.from_file(get_tokenizer_file())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -32))):
            start = max(end - 32, 0)
            expected[doc_id, piece, start, *ids[start:end]] += 1
    assert actual == expected


def test_sharded_packing_has_disjoint_sequences_and_low_padding(spark):
    rng = random.Random(4)
    lengths = [rng.randint(1, 70) for _ in range(4000)]
    pieces_df = literal_frame(
        spark, [(n, "stale") for n in lengths], "length long, offset string"
    )
    packed_pieces = pack_pieces(pieces_df, capacity=100, shard_pieces=500).collect()
    assert sorted(piece.length for piece in packed_pieces) == sorted(lengths)
    assert assert_gapless(packed_pieces, 100) < 1.01 * sum(lengths) / 100


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        documents(spark, []), get_tokenizer_file(), end_id=0
    ).isEmpty()


def test_sample_sequence_count_is_near_optimal(spark, sample_dir):
    pieces = queries.pack_corpus(spark, sample_dir).collect()
    assert (
        assert_gapless(pieces, 2048)
        < 1.005 * sum(piece.length for piece in pieces) / 2048
    )
