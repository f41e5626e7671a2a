"""Tests for the corpus pipeline. All clean text, spam and duplicates are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from claimcloak.operators.frames import literal_frame
from claimcloak.sinks.scratch import materialize
from claimcloak.sources.warehouse import table_path
from tests.llm.corpora import documents, random_words


def write_tables(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(table_path(str(data_dir), "documents"))
    labels_df = literal_frame(spark, labels, "doc_id long, quality int")
    labels_df.write.parquet(table_path(str(data_dir), "labels"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(2)
    clean = [
        (n, " ".join(random_words(rng, 80)), ["a", "b", None][n % 3]) for n in range(60)
    ]
    clean += [
        (60, " ".join(random_words(rng, 3000)), "a"),
        (None, " ".join(random_words(rng, 80)), "b"),
    ]
    spam = [(100 + n, f"BUY{n}!! " * 50, "a") for n in range(20)] + [
        (120, None),
        (121, ""),
    ]
    duplicates = [
        (200, f" {clean[0][1]}", "b"),
        clean[1],
        (201, f"{clean[2][1]} w1", "a"),
    ]
    labels = [(n, 1) for n in range(30)] + [(100 + n, 0) for n in range(12)]
    data_dir = write_tables(spark, tmp_path, clean + spam + duplicates, labels)

    docs = spark.read.parquet(table_path(data_dir, "documents"))
    schema, id_counts_by_stage = docs.schema, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.schema == schema
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    filtered, exact_deduped, near_deduped, mixed = id_counts_by_stage
    assert filtered == Counter(row[0] for row in clean + duplicates)
    assert filtered - exact_deduped == Counter(
        [0, 1]
    ) and exact_deduped - near_deduped == Counter([201])
    assert mixed.keys() < near_deduped.keys() and 1 < max(mixed.values()) <= 3

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == mixed


def test_empty_tables_produce_no_sequences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "job_session", lambda name: spark)
    output_path = str(tmp_path / "sequences")
    corpus_pipeline.main(
        ["--data", write_tables(spark, tmp_path, [], []), "--save-to", output_path]
    )
    sequences_df = spark.read.parquet(output_path)
    assert sequences_df.isEmpty() and sequences_df.columns == [
        "sequence_id",
        "ids",
        "doc_ids",
        "offsets",
    ]
