"""Skewed inputs on which an all-pairs comparison within a group would take billions of steps.

All identifiers are synthetic.
"""

from datetime import date

import pytest
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    floor,
    format_string,
    least,
    lit,
    when,
)

from claimcloak import trial
from claimcloak.directory.listings import build_provider_pairs
from claimcloak.disclosure.cells import build_geography_cells, build_state_cells
from claimcloak.networks.care import build_care_networks
from claimcloak.networks.shared_patients import (
    find_shared_patient_pairs,
    find_similar_panels,
)
from claimcloak.networks.successors import find_successors
from claimcloak.operators import joins
from claimcloak.quality.people import check_against_members, recount_linked_people
from claimcloak.streaming.first_arrivals import deduplicate_stream
from tests.support import get_query_plan, collect_sorted_rows, make_table_df

ORGANISATIONS = 60_000


def format_tin(index):
    return format_string("%09d", index + 1)


@pytest.fixture
def salted_keys(monkeypatch, no_broadcast):
    """Record the join keys for which hot values are detected."""
    detected_keys = set()
    original_hot_key_hashes = joins.hot_key_hashes

    def hot_key_hashes_spy(df, key):
        if hashes := original_hot_key_hashes(df, key):
            detected_keys.add(tuple(key))
        return hashes

    monkeypatch.setattr(joins, "hot_key_hashes", hot_key_hashes_spy)
    return detected_keys


def test_shared_patient_pairs_count_hot_patient_without_all_pairs_join(spark):
    # Adjacent organisations share ten patients, so each pair qualifies only with hot patient -1.
    org_index = floor(col("id") / 11)
    slot = col("id") % 11
    bene_id = when(slot == 10, -1).otherwise(floor(org_index / 2) * 10 + slot)
    records_df = spark.range(11 * ORGANISATIONS).select(
        format_tin(org_index).alias("tin"), bene_id.alias("bene_id")
    )
    overlap_counts_df = (
        find_shared_patient_pairs(records_df).groupBy("shared_people").count()
    )
    assert dict(overlap_counts_df.collect()) == {11: ORGANISATIONS // 2}


def test_successors_tied_on_hot_provider_resolve_to_lowest_tin(spark):
    claim_date = when(col("id") < ORGANISATIONS, date(2025, 1, 1)).otherwise(
        date(2025, 1, 8)
    )
    records_df = spark.range(2 * ORGANISATIONS).select(
        format_tin(col("id")).alias("tin"),
        lit(1).alias("npi"),
        claim_date.alias("clm_thru_dt"),
    )
    successor_counts_df = find_successors(records_df).groupBy("new_tin").count()
    assert dict(successor_counts_df.collect()) == {
        f"{ORGANISATIONS + 1:09d}": ORGANISATIONS
    }


def test_successor_with_fourth_shared_provider_outranks_three_hot_providers(spark):
    # Every TIN has providers -1 to -3. Every second old TIN also shares a fourth with one new TIN.
    org_index = floor(col("id") / 4)
    slot = col("id") % 4
    local_npi = when(org_index % 2 == 0, org_index % ORGANISATIONS).otherwise(org_index)
    claim_date = when(org_index < ORGANISATIONS, date(2025, 1, 1)).otherwise(
        date(2025, 1, 8)
    )
    records_df = spark.range(8 * ORGANISATIONS).select(
        format_tin(org_index).alias("tin"),
        when(slot == 0, local_npi).otherwise(-slot).alias("npi"),
        claim_date.alias("clm_thru_dt"),
    )
    by_overlap = find_successors(records_df).groupBy("shared_providers")
    result_df = by_overlap.agg(count("*"), count_distinct("new_tin"))
    half = ORGANISATIONS // 2
    assert collect_sorted_rows(result_df) == [(3, half, 1), (4, half, half)]


def test_eight_hot_patients_do_not_make_panels_of_forty_similar(spark):
    # The first two panels share 19 other patients. Their Jaccard similarity is 27/53 with the
    # eight hot patients and 19/45 without.
    org_index = floor(col("id") / 40)
    slot = col("id") % 40
    is_shared = (slot < 8) | ((org_index < 2) & (slot < 27))
    records_df = spark.range(40 * ORGANISATIONS).select(
        format_tin(org_index).alias("tin"),
        when(is_shared, slot).otherwise(col("id")).alias("bene_id"),
    )
    assert collect_sorted_rows(find_similar_panels(records_df)) == [
        ("000000001", "000000002", 27 / 53)
    ]


def test_hot_patients_do_not_merge_all_care_networks(spark):
    # Adjacent organisations share one local patient and total eleven with the three hot patients.
    org_index = floor(col("id") / 8)
    slot = col("id") % 8
    local_bene_id = floor(org_index / 2) * 8 + least(slot + 4 * (org_index % 2), lit(7))
    records_df = spark.range(8 * ORGANISATIONS).select(
        format_tin(org_index).alias("tin"),
        when(slot < 5, local_bene_id).otherwise(-slot).alias("bene_id"),
    )
    size_counts_df = (
        build_care_networks(records_df).groupBy("network_size", "pooled_people").count()
    )
    assert collect_sorted_rows(size_counts_df) == [(2, 11, ORGANISATIONS)]


def test_hot_patient_and_provider_lookups_use_salted_joins(spark, no_broadcast):
    # Each organisation has eleven patients of its own plus patient -1, the only known member.
    num_tins = 5_000
    bene_id = when(col("id") % 12 == 11, -1).otherwise(col("id"))
    records_df = spark.range(12 * num_tins).select(
        format_tin(floor(col("id") / 12)).alias("tin"),
        bene_id.alias("bene_id"),
        col("id").alias("clm_id"),
        lit(7).cast("bigint").alias("npi"),
    )
    members_df = make_table_df(spark, "members", [{"bene_id": -1, "state_cd": "AA"}])
    links_df = make_table_df(
        spark, "member_links", [{"old_bene_id": -1, "new_bene_id": 0}]
    )
    providers_df = make_table_df(spark, "providers", [{"npi": 7, "state_cd": "BB"}])

    def assert_salted_and_count(report_df, column):
        assert "_salt" in get_query_plan(report_df)
        return dict(report_df.groupBy(column).count().collect())

    assert assert_salted_and_count(
        build_state_cells(records_df, members_df), "state_cd"
    ) == {"AA": num_tins, "unknown": num_tins}
    assert assert_salted_and_count(
        build_geography_cells(records_df, members_df), "cnt_bene_id"
    ) == {12: num_tins}
    assert assert_salted_and_count(
        check_against_members(records_df, members_df), "known_people"
    ) == {1: num_tins}
    assert assert_salted_and_count(
        recount_linked_people(records_df, links_df), "cnt_persons"
    ) == {11: 1, 12: num_tins - 1}
    assert assert_salted_and_count(
        build_provider_pairs(records_df, providers_df, trial.TOKENIZER), "state_cd"
    ) == {"BB": num_tins}


@pytest.mark.parametrize(
    ("laboratory", "hot_keys"),
    [
        ("000000001", {("tin_a",), ("tin",)}),
        ("900000000", {("tin_b",), ("tin", "bene_id")}),
    ],
)
def test_shared_patient_pairs_salt_joins_on_hot_tin(
    spark, salted_keys, laboratory, hot_keys
):
    # The laboratory shares each practice's ten patients, and every TIN bills patient -1.
    num_practices = 4_000
    bene_id = when(col("id") % 11 == 10, -1).otherwise(col("id")).alias("bene_id")
    tins = array(lit(laboratory), format_tin(floor(col("id") / 11) + 1))
    records_df = spark.range(11 * num_practices).select(
        explode(tins).alias("tin"), bene_id
    )
    overlap_counts_df = (
        find_shared_patient_pairs(records_df).groupBy("shared_people").count()
    )
    assert dict(overlap_counts_df.collect()) == {11: num_practices}
    assert hot_keys <= salted_keys


def test_care_networks_salt_lookup_on_hot_partner(spark, salted_keys):
    # Adjacent practices share eleven patients. A laboratory bills one patient from each pair and
    # is merged into the first pair's network.
    num_practices = 4_000
    org_index = floor(col("id") / 11)
    slot = col("id") % 11
    tins = array_compact(
        array(format_tin(org_index), when(slot == 0, format_tin(lit(num_practices))))
    )
    records_df = spark.range(11 * num_practices).select(
        explode(tins).alias("tin"), (floor(org_index / 2) * 11 + slot).alias("bene_id")
    )
    size_counts_df = build_care_networks(records_df).groupBy("network_size").count()
    assert dict(size_counts_df.collect()) == {2: num_practices - 2, 3: 3}
    assert ("partner",) in salted_keys


def test_duplicates_are_dropped_before_shuffle(spark):
    duplicates_df = spark.range(50_000).select(
        lit(None).cast("bigint").alias("a"), lit("").alias("b")
    )
    plan = get_query_plan(deduplicate_stream(duplicates_df))
    assert plan.index("Exchange") < plan.index("MapInArrow")
    assert deduplicate_stream(duplicates_df).collect() == [(None, "")]
