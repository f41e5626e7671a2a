"""Tests that estimates match the exact values within their stated error bounds."""

from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2

from claimcloak.estimates import queries, sampling, sizes
from claimcloak.sources.warehouse import CLAIM_TABLES, read_with_inferred_schema
from tests.support import collect_sorted_rows, select


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimates, exact, key_width):
    estimates, exact = sorted(estimates), sorted(exact)
    assert [row[:key_width] for row in estimates] == [row[:key_width] for row in exact]
    for estimate, expected in zip(estimates, exact, strict=True):
        assert estimate[key_width:] == pytest.approx(
            expected[key_width:], rel=0.05, abs=2
        )


def test_approx_counts_per_identifier(spark, data_dir):
    estimates = collect_sorted_rows(queries.approx_count_preview(spark, data_dir))
    assert_close(estimates, select(data_dir, "FROM summary"), key_width=1)


def test_approx_counts_handle_high_cardinality_and_all_null_columns(spark):
    records_df = spark.range(600_000).select(
        floor(log2(col("id") + 1)).alias("tin"),
        col("id").alias("bene_id"),
        lit(None).cast("bigint").alias("clm_id"),
    )
    exact = collect_sorted_rows(
        records_df.groupBy("tin").agg(F.count("bene_id"), F.count("clm_id"))
    )
    estimates = collect_sorted_rows(sizes.estimate_counts(records_df.union(records_df)))
    assert_close(estimates, exact, key_width=1)
    assert {claim_count for *_, claim_count in estimates} == {0}


def test_approx_reach_per_state_and_period(spark, data_dir):
    exact_sql = """
        SELECT coalesce(state_cd, 'unknown'), period, count(DISTINCT bene_id), count(DISTINCT tin)
        FROM records
        LEFT JOIN members USING (bene_id),
             unnest([
                 year(clm_thru_dt) || '-Q' || quarter(clm_thru_dt), year(clm_thru_dt)::TEXT, 'all'
             ]) AS periods (period)
        WHERE clm_thru_dt IS NOT NULL
        GROUP BY ALL
    """
    estimates = collect_sorted_rows(queries.approx_reach_by_period(spark, data_dir))
    assert_close(estimates, select(data_dir, exact_sql), key_width=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    rows = queries.approx_size_quantiles(spark, data_dir).collect()
    assert len(rows) == 2 * len(queries.PERCENTILES)
    summary = select(data_dir, "FROM summary WHERE tin <> '000000000'")
    for measure, percentile, estimate in rows:
        values = [row[1 if measure == "cnt_bene_id" else 2] for row in summary]
        rank = percentile / 100 * len(values)
        assert estimate in values
        assert sum(value < estimate for value in values) <= rank + 1
        assert sum(value <= estimate for value in values) >= rank - 1


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT table_name, column_name, tin, count(*),
               sum(count(*)) OVER (PARTITION BY table_name, column_name)::BIGINT
        FROM records GROUP BY 1, 2, 3
    """
    heavy_hitters = {
        row[:3]: row[3] for row in queries.find_heavy_hitters(spark, data_dir).collect()
    }
    for *key, count, non_null_count in select(data_dir, exact_sql):
        if tuple(key) in heavy_hitters:
            assert count >= 0.003 * non_null_count
            assert heavy_hitters.pop(tuple(key)) == pytest.approx(
                count, abs=0.002 * non_null_count
            )
        else:
            assert count <= 0.005 * non_null_count
    assert not heavy_hitters


def test_beneficiary_sample_keeps_all_their_claims_matches_rate_and_is_deterministic(
    spark, data_dir
):
    population = select(
        data_dir,
        """
        SELECT bene_id, count(*) FILTER (table_name = 'carrier_lines'),
               count(*) FILTER (table_name = 'facility_claims'),
               count(*) FILTER (table_name = 'clinic_claims') // 2
        FROM claim_values WHERE bene_id IS NOT NULL GROUP BY bene_id
        """,
    )
    sample = collect_sorted_rows(queries.sample_people(spark, data_dir))
    assert set(sample) <= set(population)
    assert len(sample) == pytest.approx(
        0.05 * len(population), abs=sqrt(len(population))
    )
    assert collect_sorted_rows(queries.sample_people(spark, data_dir)) == sample


def test_sampling_preserves_schemas_and_depends_on_seed(spark, awkward_dir, database):
    tables = read_with_inferred_schema(spark, awkward_dir, CLAIM_TABLES)
    sampled_tables = sampling.save_sample(tables, database, 0.5)
    assert all(sampled_tables[name].schema == tables[name].schema for name in tables)

    def sample_ids(fraction, seed):
        sampled_df = spark.range(1000).where(
            sampling.is_sampled(col("id"), fraction, seed)
        )
        return set(sampled_df.collect())

    assert sample_ids(0.1, seed=1) < sample_ids(0.2, seed=1) != sample_ids(0.2, seed=2)
