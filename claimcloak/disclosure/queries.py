"""Disclosure-control reports on a directory of warehouse tables; see `claimcloak.trial`."""

from pyspark.sql import DataFrame, SparkSession

from claimcloak import trial
from claimcloak.disclosure import cells, impact, linkage, linked_tables, noise, risk
from claimcloak.sources.warehouse import read_records, read_table

CANDIDATE_THRESHOLDS = (0, 5, 10, 20, 50, 100)
ROUNDING_BASES = (1, 5, 10, 100)


def suppression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count released and suppressed TINs, records and people by outcome."""
    return impact.count_losses_by_outcome(read_records(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a release would cover under other minimum group sizes."""
    return impact.compute_coverage_by_threshold(
        read_records(spark, data_dir), CANDIDATE_THRESHOLDS
    )


def period_rollup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people and claims per TIN by quarter, by year and overall, excluding small cells."""
    return cells.count_by_period(read_records(spark, data_dir, "clm_thru_dt"))


def secondary_suppression_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by home state, with secondary suppression so totals reveal no small cell."""
    members = read_table(spark, data_dir, "members")
    return cells.build_state_cells(read_records(spark, data_dir), members)


def generalize_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each TIN's people by residence, at the finest level that passes the threshold."""
    members = read_table(spark, data_dir, "members")
    return cells.build_geography_cells(read_records(spark, data_dir), members)


def protect_linked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by state, period and both, with suppression so margins reveal no small cell."""
    records = read_records(spark, data_dir, "clm_thru_dt")
    return linked_tables.suppress_linked_cells(
        records, read_table(spark, data_dir, "members")
    )


def differencing_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts that differ by ten people or fewer between consecutive quarterly releases."""
    return risk.find_differencing_risks(read_records(spark, data_dir, "load_ts"))


def count_fingerprint_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows identifiable by their person and claim counts, with and without rounding."""
    return risk.assess_count_uniqueness(trial.id_list(spark, data_dir), ROUNDING_BASES)


def provider_linkage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag organisations that can be re-identified from their published providers' enrollments."""
    records = read_records(spark, data_dir, "npi")
    return linkage.assess_provider_linkage_risk(
        records, read_table(spark, data_dir, "enrollments")
    )


def payment_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TIN's payment total and whether its top two contributors dominate it."""
    return risk.flag_dominated_totals(read_table(spark, data_dir, "carrier_lines"))


def noisy_count_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed TINs with deterministic noise added to their person counts."""
    return noise.with_noise(trial.id_list(spark, data_dir), trial.NOISE_SEED)
