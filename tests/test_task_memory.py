"""The amount of data per task must stay bounded as the input grows.

All identifiers are synthetic test data.
"""

import re
from datetime import date
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from claimcloak import trial
from claimcloak.custody import extracts
from claimcloak.disclosure.cells import count_by_period
from claimcloak.history import windows
from claimcloak.operators import shards
from claimcloak.operators.counts import count_people_and_claims, with_rollup_rows
from claimcloak.operators.joins import lookup_join
from claimcloak.sinks.filesystem import estimate_input_bytes
from claimcloak.sinks.scratch import materialize
from claimcloak.sources.warehouse import read_records
from claimcloak.streaming.first_arrivals import deduplicate_stream
from tests.support import get_query_plan, collect_sorted_rows

TIN = "123456789"
TASK_BYTES = 8 * 1024


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(shards, "STORED_BYTES_PER_TASK", TASK_BYTES)


def create_stored_visits(spark, people):
    """Materialize visits for a single TIN, with one January and one July claim per beneficiary."""
    service_date = when(col("id") < people, date(2025, 1, 15)).otherwise(
        date(2025, 7, 15)
    )
    visits_df = spark.range(2 * people).select(
        lit(TIN).alias("tin"),
        (col("id") % people).alias("bene_id"),
        col("id").alias("clm_id"),
        service_date.alias("clm_thru_dt"),
    )
    return materialize(visits_df, "visits")


def get_id_shuffle_partition_count(plan):
    """Return the partition count of the only bene_id shuffle, asserting AQE cannot coalesce it."""
    (shuffle,) = re.findall(r"hashpartitioning\(.*bene_id.*", plan)
    assert "REPARTITION_BY_NUM" in shuffle
    return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", shuffle)[1])


@pytest.mark.parametrize("people", [3_000, 12_000])
def test_count_by_period_scales_partitions_with_input_size(spark, people):
    visits_df = create_stored_visits(spark, people)
    counts_df = count_by_period(visits_df)
    assert (
        estimate_input_bytes(visits_df)
        / get_id_shuffle_partition_count(get_query_plan(counts_df))
        <= TASK_BYTES
    )
    assert collect_sorted_rows(counts_df) == [
        (TIN, "2025", people, 2 * people),
        (TIN, "2025-Q1", people, people),
        (TIN, "2025-Q3", people, people),
        (TIN, "all", people, 2 * people),
    ]


def test_sharding_avoids_skew_from_hot_keys_and_duplicates(spark):
    # A third of the rows are all-null duplicates, and another third share one group key.
    bucket = col("id") % 3
    group_key = (
        when(bucket == 1, -1).when(bucket == 2, floor(col("id") / 12)).alias("group")
    )
    skewed_df = materialize(
        spark.range(60_000).select(group_key, when(bucket > 0, col("id")).alias("id")),
        "rows",
    )
    partitioned = shards.repartition_by_shard(skewed_df, ["group", "id"]).select(
        *skewed_df.columns, spark_partition_id()
    )
    partitioned = partitioned.collect()
    partition_ids = [partition_id for *_, partition_id in partitioned]
    assert max(map(partition_ids.count, set(partition_ids))) < 6_000
    assert len(partitioned) == 40_001
    assert {row[:2] for row in partitioned} == set(collect_sorted_rows(skewed_df))


@pytest.mark.usefixtures("no_broadcast")
def test_state_counts_use_bounded_partitions_separately_from_join(
    spark, tmp_path, monkeypatch
):
    captured = []

    def count_and_capture_plan(df, *by):
        counts_df = count_people_and_claims(df, *by)
        captured.append((estimate_input_bytes(df), get_query_plan(counts_df)))
        return counts_df

    monkeypatch.setattr(extracts, "count_people_and_claims", count_and_capture_plan)
    members_df = spark.range(9_000).selectExpr(
        "id AS bene_id", "concat('S', id % 2) AS state_cd"
    )
    visits_df = create_stored_visits(spark, 10_000)
    releases_df = extracts.write_state_releases(
        visits_df, members_df, trial.TOKENIZER, str(tmp_path)
    )
    assert collect_sorted_rows(releases_df.drop("vtin")) == [
        ("S0", 4_500, 9_000),
        ("S1", 4_500, 9_000),
    ]
    ((input_bytes, plan),) = captured
    assert (
        "Join" not in plan
        and input_bytes / get_id_shuffle_partition_count(plan) <= TASK_BYTES
    )


@pytest.mark.parametrize("by", [(), ("npi",)])
def test_sharded_counts_match_count_distinct(spark, awkward_dir, by):
    records_df = with_rollup_rows(
        read_records(spark, awkward_dir, "npi"), "tin", "clm_id"
    )
    expected_df = records_df.groupBy("tin", *by).agg(
        count_distinct("bene_id"), count_distinct("clm_id")
    )
    counts_df = count_people_and_claims(records_df, *by)
    assert (
        get_id_shuffle_partition_count(get_query_plan(counts_df).split("Union")[0]) > 1
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(expected_df)


def test_lookup_too_large_to_broadcast_uses_shuffle_join(spark):
    # After column pruning Spark would estimate the lookup as small, but its files exceed the limit.
    filler_cols = [xxhash64("id", lit(i)).alias(f"filler_{i}") for i in range(20)]
    lookup_df = materialize(
        spark.range(80_000).select(col("id").alias("bene_id"), *filler_cols), "wide"
    )
    joined_df = lookup_join(
        create_stored_visits(spark, 100),
        lookup_df.select("bene_id"),
        "bene_id",
        tasks=9,
    )
    assert "Broadcast" not in get_query_plan(joined_df)
    assert joined_df.rdd.getNumPartitions() == 9 and joined_df.count() == 200


@pytest.mark.parametrize("people", [3_000, 12_000])
def test_rolling_lists_scale_partitions_with_input_size(spark, monkeypatch, people):
    plans = []

    def capture_plan_and_materialize(df, label):
        plans.append(get_query_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(windows, "materialize", capture_plan_and_materialize)
    visits_df = create_stored_visits(spark, people)
    assert collect_sorted_rows(windows.build_rolling_lists(visits_df)) == [
        (TIN, date(2025, 1, 1), people, people),
        (TIN, date(2025, 7, 1), people, 2 * people),
    ]
    assert (
        estimate_input_bytes(visits_df) / get_id_shuffle_partition_count(*plans)
        <= TASK_BYTES
    )


@pytest.mark.parametrize(("batch_rows", "width"), [(10_000, 20), (500, 700)])
def test_stream_deduplication_uses_bounded_memory(batch_rows, width):
    stream = Mock()
    deduplicate_stream(stream)
    deduplicate_batches = stream.mapInArrow.call_args.args[0]

    def generate_batches():
        for start in range(0, 61 * batch_rows, batch_rows):
            ids = [i // 2 for i in range(start, start + batch_rows)]
            yield pa.record_batch(
                {"id": ids, "text": [str(row_id).zfill(width) for row_id in ids]}
            )

    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    output_ids = []
    for batch in deduplicate_batches(generate_batches()):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        output_ids += batch["id"].to_pylist()
    assert sorted(output_ids) == list(range(61 * batch_rows // 2))
    assert peak_bytes < 4 * 1024**2


@pytest.mark.parametrize("people", [3_000, 12_000])
def test_monthly_delta_aggregation_scales_partitions_with_input_size(
    spark, monkeypatch, people
):
    plans = []

    def capture_plan_and_materialize(df, label):
        plans.append(get_query_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(windows, "materialize", capture_plan_and_materialize)
    visits_df = create_stored_visits(spark, people)
    plans.append(get_query_plan(windows.build_rolling_lists(visits_df)))
    shuffles = re.findall(r"hashpartitioning\(tin.* (\d+)\), ([A-Z_]+)", "".join(plans))
    assert [origin for _, origin in shuffles] == ["REPARTITION_BY_NUM"] * 2
    assert all(
        estimate_input_bytes(visits_df) / int(num_partitions) <= TASK_BYTES
        for num_partitions, _ in shuffles
    )


@pytest.mark.parametrize(
    ("own_size", "split_bytes"), [("1g", 4 * TASK_BYTES), ("16k", 16 * 1024)]
)
def test_rolling_lists_limit_split_size_and_restore_session_config(
    spark, monkeypatch, own_size, split_bytes
):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(config_key, own_size)
    visits_df = create_stored_visits(session, 24_000)
    split_counts = []

    def capture_splits_and_materialize(df, label):
        split_counts.append(visits_df.select("tin").rdd.getNumPartitions())
        return materialize(df, label)

    monkeypatch.setattr(windows, "materialize", capture_splits_and_materialize)
    assert collect_sorted_rows(windows.build_rolling_lists(visits_df)) == [
        (TIN, date(2025, 1, 1), 24_000, 24_000),
        (TIN, date(2025, 7, 1), 24_000, 48_000),
    ]
    assert estimate_input_bytes(visits_df) / min(split_counts) <= split_bytes
    assert session.conf.get(config_key) == own_size
