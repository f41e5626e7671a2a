"""Estimates and samples from a directory of warehouse tables; see `claimcloak.trial`."""

from pyspark.sql import DataFrame, SparkSession

from claimcloak import trial
from claimcloak.estimates import reach, sampling, sizes
from claimcloak.operators.counts import count_people_and_claims
from claimcloak.sources.warehouse import (
    read_with_inferred_schema,
    read_records,
    read_sources,
    read_table,
)

PERCENTILES = (10, 25, 50, 75, 90, 99)
SAMPLE_FRACTION = 0.05
ROW_COUNT_COLUMNS = {
    "carrier_lines": "carrier_rows",
    "facility_claims": "facility_rows",
    "clinic_claims": "clinic_rows",
}


def approx_count_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct people and claims per TIN to size a release before the exact run."""
    return sizes.estimate_counts(read_records(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of people and claims per TIN for comparison with the threshold."""
    summary = count_people_and_claims(read_records(spark, data_dir))
    return sizes.estimate_size_quantiles(summary, PERCENTILES)


def find_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values in each TIN column."""
    return sizes.find_frequent_values(read_sources(spark, data_dir))


def approx_reach_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct people and TINs per state and period from saved monthly sketches."""
    records = read_records(spark, data_dir, "clm_thru_dt")
    sketches = reach.build_monthly_sketches(
        records, read_table(spark, data_dir, "members")
    )
    return reach.estimate_reach_by_period(
        trial.create_empty_database(spark).replace(reach.SKETCH_TABLE, sketches)
    )


def sample_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all claims for a 5% sample of people and count rows per person in each saved table."""
    tables = read_with_inferred_schema(spark, data_dir, ROW_COUNT_COLUMNS)
    sample = sampling.save_sample(
        tables, trial.create_empty_database(spark), SAMPLE_FRACTION
    )
    return sampling.count_rows_per_person(
        {ROW_COUNT_COLUMNS[table]: sample[table] for table in sample}
    )
