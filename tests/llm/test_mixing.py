"""Tests for source mixing. All text is synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, isnull, lit, spark_partition_id, when

from claimcloak.llm.mixing import mix_sources, plan_mix
from claimcloak.llm.recipe import source_weights
from tests.llm.corpora import documents
from tests.support import get_query_plan, collect_sorted_rows


def make_corpus():
    rng = random.Random(1)
    sources = ["hot"] * 400 + ["Zebra"] * 60 + ["tiny"] * 3 + ["é"] * 80 + [None] * 50
    rows = [
        (doc_id, "w " * int(rng.paretovariate(1.5) * 20), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [(900, None, "hot"), (901, " ", "mute"), (None, "w " * 30, "é")]
    return [*rows, *edge_case_rows, (902, "w\n" * 9000, "hot"), *rows[400:403]]


@pytest.mark.usefixtures("no_broadcast")
def test_sources_are_within_one_document_of_target_regardless_of_partitioning(spark):
    docs = documents(spark, make_corpus())
    plan_df = plan_mix(docs, source_weights())
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    sizes = Counter()
    for _, text, source in make_corpus():
        sizes[source] += len((text or "").split())

    weights = {"Zebra": 1, "hot": 2, "mute": 3, "tiny": 1, "é": 2, None: 3}
    targets = {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    assert targets["tiny"] == 3 * sizes["tiny"] and targets["hot"] < sizes["hot"]
    assert sum(map(len, rows_by_source.values())) == len(make_corpus())
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - targets[source]) <= max(row.size for row in rows)
        for row in rows:
            expected = targets[source] / sizes[source] if row.size else 0
            assert abs(row.copies - expected) < 1

    assert collect_sorted_rows(
        plan_mix(docs.repartition(7), source_weights())
    ) == collect_sorted_rows(plan_df)
    assert "Python" not in get_query_plan(plan_df) and "Arrow" not in get_query_plan(
        plan_df
    )


def test_upsamples_complete_rows_and_excludes_unweighted_sources(spark):
    rows = [(doc_id, "one two", "web") for doc_id in range(12)]
    rows += [
        (20, "a b", None),
        (20, "a b", None),
        (None, "c d", None),
        (30, "e f g h i j", "spam"),
    ]
    docs = documents(spark, rows)
    mixed_df = mix_sources(
        docs, {"web": 1, None: 1, "absent": 5}, max_copies=2, budget_share=2 / 3
    )
    assert mixed_df.columns == docs.columns
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert (copy_counts.pop(20), copy_counts.pop(None)) == (4, 2)
    assert list(copy_counts.values()) == [1] * 6 and 30 not in copy_counts


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), {"web": 1}).isEmpty()


def test_heavily_duplicated_row_is_spread_across_partitions(spark, no_broadcast):
    doc_id = when(col("id") % 3 != 0, col("id")).alias("doc_id")
    docs = spark.range(30_000).select(
        doc_id, lit("a b").alias("text"), lit("").alias("source")
    )
    mixed_df = mix_sources(docs, {"": 1}).withColumn("task", spark_partition_id())
    partition_counts = dict(
        mixed_df.where(isnull("doc_id")).groupBy("task").count().collect()
    )
    assert sum(partition_counts.values()) == 10_000
    assert max(partition_counts.values()) < 5_000
