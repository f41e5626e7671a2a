"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from claimcloak.history import windows
from claimcloak.operators.tokenize import tokenized
from claimcloak.quality import remarks
from claimcloak.query_index import discover_queries
from claimcloak.session import temporarily
from claimcloak.sinks.scratch import materialize
from tests.support import get_query_plan

QUERIES = discover_queries()


def get_file_scans(plan):
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_list_scans_each_table_once_with_column_pruning_and_filter_pushdown(
    spark, sample_dir
):
    plan = get_query_plan(QUERIES["add_token_placeholder"](spark, sample_dir))
    assert len(get_file_scans(plan)) == 3 and plan.count("Exchange") == 2
    for scan in get_file_scans(plan):
        scanned_columns = set(re.findall(r"(\w+):", scan.split("ReadSchema:")[1]))
        assert scanned_columns <= {"tax_num", "owng_prvdr_tin_num", "bene_id", "clm_id"}
        assert "IsNotNull" in scan.split("PushedFilters:")[1]


def test_first_shuffle_key_includes_patient_and_claim_ids(spark, sample_dir):
    plan = get_query_plan(QUERIES["distinct_counts"](spark, sample_dir))
    first_shuffle = re.findall(r"hashpartitioning\(.*", plan)[-1]
    assert "bene_id" in first_shuffle and "clm_id" in first_shuffle


@pytest.mark.parametrize("name", ["pseudonymize", "top_tokenized", "token_crosswalk"])
def test_tokens_are_hashed_in_jvm_after_aggregation(spark, sample_dir, name):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    downstream_plan, upstream_plan = plan.split("HashAggregate", 1)
    assert "sha2" in downstream_plan and "sha2" not in upstream_plan
    assert "Python" not in plan


def test_supplied_function_runs_as_single_arrow_udf_after_aggregation(
    spark, sample_dir
):
    plan = get_query_plan(
        tokenized(QUERIES["tokenize_with_supplied_function"](spark, sample_dir))
    )
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    assert plan.index("ArrowEvalPython") < plan.index("HashAggregate")


def test_top_n_avoids_global_sort(spark, sample_dir):
    plan = get_query_plan(QUERIES["top_tokenized"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_payment_dominance_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(QUERIES["payment_dominance"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_data_year_filter_is_pushed_down_to_file_scans(spark, sample_dir):
    for scan in get_file_scans(
        get_query_plan(QUERIES["release_diff"](spark, sample_dir))
    ):
        assert "GreaterThanOrEqual(clm_thru_dt" in scan


@pytest.mark.parametrize("name", ["period_rollup_counts", "affiliation_spans"])
def test_occurrence_aggregation_avoids_object_hash_and_sort_aggregates(
    spark, sample_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_rolling_list_scans_claims_and_shuffles_ids_once(
    spark, sample_dir, monkeypatch
):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_query_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(windows, "materialize", materialize_spy)
    plans.append(get_query_plan(QUERIES["rolling_year_list"](spark, sample_dir)))
    combined_plan = "".join(plans)
    assert sum(sample_dir in scan for scan in get_file_scans(combined_plan)) == 3
    assert len(re.findall(r"hashpartitioning\(.*bene_id", combined_plan)) == 1
    assert "ObjectHashAggregate" not in combined_plan


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_bloom_filter_drops_unmentioned_tins_before_shuffle(
    spark, sample_dir, monkeypatch, broadcast_limit
):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_query_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(remarks, "materialize", materialize_spy, raising=False)
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        plans.append(
            get_query_plan(QUERIES["scan_remarks_for_identifiers"](spark, sample_dir))
        )
    combined_plan = "".join(plans)
    pre_shuffle_plan = re.split(r"hashpartitioning\(.*bene_id", combined_plan)[1]
    assert len(re.findall(r"Filter .*might_contain", pre_shuffle_plan)) == 3
    assert sum("remarks:string" in scan for scan in get_file_scans(combined_plan)) == 1
