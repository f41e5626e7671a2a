"""Test the shared operators against brute-force implementations. All identifiers are synthetic."""

import random
from collections import defaultdict
from itertools import combinations, pairwise
from statistics import median_low

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from claimcloak.operators.components import connected_components
from claimcloak.operators.counts import count_people_and_claims
from claimcloak.operators.frames import literal_frame
from claimcloak.operators.hierarchy import resolve_roots
from claimcloak.operators.joins import lookup_join, prefilter_history
from claimcloak.operators.medians import compute_lower_medians
from claimcloak.operators.overlap import PatientPanels
from claimcloak.operators.sightings import with_previous_occurrence
from claimcloak.sinks.scratch import materialize
from claimcloak.sources.warehouse import read_records
from tests.support import get_query_plan, make_records_df, collect_sorted_rows


def test_counts_are_unaffected_by_duplicates_and_repartitioning(spark, awkward_dir):
    records_df = read_records(spark, awkward_dir)
    duplicated_df = records_df.unionByName(records_df).repartition(7)
    assert collect_sorted_rows(
        count_people_and_claims(duplicated_df)
    ) == collect_sorted_rows(count_people_and_claims(records_df))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and a sixth have a null key."""
    bucket = col("id") % 6
    key = when(bucket < 2, 0).when(bucket > 2, col("id") % 997)
    value = when(bucket >= 2, col("id"))
    return spark.range(30_000, numPartitions=24).select(
        key.alias("key"), value.alias("value")
    )


@pytest.fixture(scope="module")
def lookup(spark):
    df = spark.range(500).selectExpr("CAST(id AS INT) AS key", "-id AS tag")
    return materialize(df, "lookup")


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    joined_df = lookup_join(skewed, lookup, "key", how)
    assert "_salt" in get_query_plan(joined_df) and "Broadcast" not in get_query_plan(
        joined_df
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_distributes_hot_and_null_keys_across_partitions(skewed, lookup):
    joined_df = lookup_join(skewed, lookup, "key", "left").withColumn(
        "task", spark_partition_id()
    )
    partition_counts = dict(
        joined_df.groupBy("key").agg(count_distinct("task")).collect()
    )
    assert partition_counts[0] == partition_counts[None] == 4


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_supports_computed_struct_key(skewed, lookup):
    join_key = struct(xxhash64(col("key").cast("long")).alias("hash"))
    struct_lookup_df = materialize(lookup.withColumn("key", join_key), "lookup")
    joined_df = lookup_join(skewed.withColumn("key", join_key), struct_lookup_df, "key")
    assert joined_df.count() == skewed.join(lookup, "key").count()


def test_lookup_is_broadcast_only_when_size_is_measured(spark, skewed, lookup):
    assert "ResolvedHint" in get_query_plan(
        lookup_join(skewed, lookup, "key"), "extended"
    )
    unmeasured_df = spark.range(5).toDF("key")
    assert "ResolvedHint" not in get_query_plan(
        lookup_join(skewed, unmeasured_df, "key"), "extended"
    )


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        if None not in (a, b) and a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("task_edges", [40, 10_000])
def test_connected_components_handles_chains_cycles_and_stars_across_tasks(
    spark, task_edges
):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000 + node, 1000 + (node + 1) % 9) for node in range(9)]
    edges += [(2000, 2001 + node) for node in range(50)] * 2
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]
    edges += [(None, 5), (4000, None), (4001, 4001), (-1, 2**63 - 1)]

    nodes_by_component = defaultdict(set)
    edges_df = literal_frame(spark, edges, "x bigint, y bigint")
    for node, component in connected_components(
        edges_df, "x", "y", task_edges=task_edges
    ).collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def find_roots_by_traversal(parents):
    def get_ancestor_path(node, parents):
        path = [node]
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
        return path

    acyclic_parents = dict(parents)
    for node in parents:
        path = get_ancestor_path(node, parents)
        if parents[path[-1]] == node == min(path):
            acyclic_parents[node] = None
    paths = {node: get_ancestor_path(node, acyclic_parents) for node in acyclic_parents}
    return sorted(
        (node, acyclic_parents[node], path[-1], len(path) - 1)
        for node, path in paths.items()
    )


def test_resolve_roots_handles_deep_chains_and_cycles_with_lower_id_descendants(spark):
    rng = random.Random(3)
    parents = {node: node + 1 for node in range(70)} | {70: None}
    parents |= {500 + node: 500 + (node + 1) % 23 for node in range(23)}
    parents |= {100 + node: 101 + node for node in range(20)} | {120: 511}
    parents |= {600: 601, 601: 600, 700: 700}
    parents |= {node: rng.randrange(1000, 1150) for node in range(1000, 1150)}
    parents_df = literal_frame(spark, parents.items(), "node int, parent int")
    assert collect_sorted_rows(resolve_roots(parents_df)) == find_roots_by_traversal(
        parents
    )


@pytest.mark.parametrize(
    ("min_shared", "max_spread"), [(1, 4), (3, 4), (6, 1), (6, 12), (3, 1000)]
)
def test_overlaps_are_exact_for_any_hot_patient_threshold(
    spark, min_shared, max_spread
):
    rng = random.Random(min_shared)
    # Patients 0 and 1 appear in every panel; higher IDs are progressively less frequent.
    panels = {
        f"t{index:02d}": {
            bene_id for bene_id in range(60) if rng.random() < 2 / (bene_id + 1)
        }
        for index in range(40)
    }
    expected = [
        (a, b, len(panels[a] & panels[b]), len(panels[a]), len(panels[b]))
        for a, b in combinations(panels, 2)
        if len(panels[a] & panels[b]) >= min_shared
    ]
    pairs_df = PatientPanels.of(make_records_df(spark, panels)).overlapping_pairs(
        min_shared, max_spread
    )
    assert expected and collect_sorted_rows(pairs_df) == expected


@pytest.mark.parametrize("horizon", [None, 12])
def test_previous_occurrence_is_found_across_time_blocks(spark, horizon):
    rng = random.Random(7)
    keys = [*range(20), None]
    times_by_key = {
        key: rng.sample(range(-130, 130), rng.choice([1, 5, 60])) for key in keys
    }
    times_by_key[0] += [-(2**31), 2**31 - 1]
    occurrences = [
        (key, time) for key in times_by_key for time in times_by_key[key]
    ] * 2
    df = literal_frame(spark, occurrences, "key int, time int")
    actual = with_previous_occurrence(df, ["key"], "time", horizon).collect()
    expected = {
        (key, time): previous
        for key in times_by_key
        for previous, time in pairwise([None, *sorted(times_by_key[key])])
    }
    assert len(actual) == len(expected)
    for key, time, previous in actual:
        expected_previous = expected.pop((key, time))
        assert previous == expected_previous or (
            previous is None and horizon and time - expected_previous > horizon
        )


def test_medians_are_exact_within_and_across_bins(spark):
    rng = random.Random(8)
    groups = {
        "wide": [rng.randint(-(10**9), 10**9) for _ in range(500)],
        "one bin": [10**9 + rng.randrange(40) for _ in range(501)],
        "two": [3, -3],
        "zeros": [0, 0, 0, 9],
    }
    rows = [(name, value) for name in groups for value in [*groups[name], None]] + [
        ("none", None)
    ]
    df = literal_frame(spark, rows, "name string, value long")
    medians_df = compute_lower_medians(df, ["name"], "value")
    assert dict(medians_df.collect()) == {
        name: median_low(groups[name]) for name in groups
    }


def test_prefilter_history_pushes_key_ranges_down_to_scan(spark):
    history_df = materialize(spark.range(10_000), "history")
    keys_df = materialize(spark.range(3, 6).union(spark.range(9_990, 10_005)), "wanted")
    filtered_df = prefilter_history(history_df, keys_df)
    assert [row.id for row in filtered_df.orderBy("id").collect()] == [
        3,
        4,
        5,
        *range(9_990, 10_000),
    ]
    assert "LessThanOrEqual(id,5)" in get_query_plan(filtered_df)
    assert "hashpartitioning" not in get_query_plan(filtered_df)
