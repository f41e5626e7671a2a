"""Tests for the quality classifier. The generated high- and low-quality texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from claimcloak.llm import queries, recipe
from claimcloak.llm.network import fit_classifier, fit_temperature
from claimcloak.llm.quality import (
    drop_low_quality,
    train_quality_model,
    with_quality_score,
)
from claimcloak.llm.word_vectors import (
    CONTEXT_DIMENSIONS,
    embed_documents,
    learn_context_vectors,
)
from claimcloak.operators.frames import literal_frame
from claimcloak.sources.warehouse import table_path
from tests.llm.corpora import documents, read_sample_rows, with_conflicting_columns

VOCABULARY = "the a of river town walks reads slowly garden, letter. and with old morning".split()


def make_quality_text(rng, num_words=60):
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def junk(rng, num_words=60):
    return " ".join(
        f"{word.upper()}$$$" for word in rng.choices(VOCABULARY, k=num_words)
    )


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, "doc_id long, quality int")
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    scored = queries.score_document_quality(spark, sample_dir).collect()
    assert len(scored) == len(read_sample_rows(sample_dir, "documents"))
    for row in scored:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert row.held_out == is_held_out(row.doc_id)
    for label in (0, 1):
        held_out = [
            row
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9


def test_training_excludes_held_out_labels_and_scoring_handles_edge_cases(
    spark, tmp_path
):
    rng = random.Random(1)
    rows = [
        (doc_id, make_quality_text(rng) if doc_id % 2 else junk(rng))
        for doc_id in range(600)
    ]
    # Most labels are held out, and all of those are inverted to expose leakage into training.
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(600) if is_held_out(doc_id)]
    labels += [(doc_id, doc_id % 2) for doc_id in range(40) if not is_held_out(doc_id)]
    labels += [(41, None), (None, 1), (9999, 0), (1000, 1), labels[-1]]
    make_labels_df(spark, labels).write.parquet(table_path(str(tmp_path), "labels"))
    text_with_junk_suffix = f"{make_quality_text(rng, 2000)} {junk(rng, 100_000)}"
    edge_cases = [
        (1000, None),
        (1001, " "),
        (1002, text_with_junk_suffix),
        (None, rows[1][1]),
        rows[1],
    ]
    docs = documents(spark, rows + edge_cases)

    model = recipe.build_quality_model(docs, str(tmp_path))
    scores = {
        row.doc_id: row.score for row in with_quality_score(docs, model).collect()
    }
    assert all((scores[doc_id] > 0.5) == doc_id % 2 for doc_id in range(600))
    assert (
        scores[1000] == scores[1001] == 0
        and scores[1002] < 0.3
        and scores[None] == scores[1]
    )
    filtered_df = drop_low_quality(docs, model, 0.3)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 302


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    docs = documents(spark, [(doc_id, "some words") for doc_id in range(20)])
    positive_labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(20)])
    model = train_quality_model(docs, positive_labels_df, max_examples=8)
    assert model.scores(pa.array(["other words", ""])) == pytest.approx([0.9, 0])

    empty_df = documents(spark, [])
    model = train_quality_model(empty_df, make_labels_df(spark, []))
    assert model.scores(pa.array(["words"])) == [0.5]
    assert with_quality_score(empty_df, model).isEmpty()


def test_words_with_the_same_neighbours_get_the_same_context_vector(spark):
    texts = ["the cat sleeps", "the dog sleeps", "prices rose sharply"]
    context_vectors = learn_context_vectors(documents(spark, enumerate(texts)))
    vectors = embed_documents(pa.array(["cat", "dog", "rose"]), context_vectors)
    cat, dog, rose = vectors[:, :CONTEXT_DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and abs(cat @ rose) < 0.6


def test_classifier_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 2))
    true_probs = 1 / (1 + np.exp(-8 * features[:, 0] * features[:, 1]))
    labels = (rng.random(6000) < true_probs).astype(float)
    test_probs = fit_classifier(features[:3000], labels[:3000]).probabilities(
        features[3000:]
    )
    accuracy = np.mean((test_probs > 0.5) == labels[3000:])
    assert accuracy > 0.85
    assert np.maximum(test_probs, 1 - test_probs).mean() == pytest.approx(
        accuracy, abs=0.05
    )
    assert np.abs(test_probs - true_probs[3000:]).mean() < 0.05


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
