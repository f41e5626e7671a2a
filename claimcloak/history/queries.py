"""Release history queries over a directory of warehouse tables; see `claimcloak.trial`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimcloak import trial
from claimcloak.functions.periods import start_of_day
from claimcloak.history import adjustments, releases, windows
from claimcloak.history.incremental import IncrementalList
from claimcloak.sources.warehouse import (
    DATA_YEAR,
    read_records,
    read_sources,
    read_table,
)

WAIT_DAYS = (0, 30, 90, 180)


def incremental_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the list in three batches: loads before, during and after the current data year."""
    records = read_records(spark, data_dir, "load_ts")
    started = col("load_ts") >= start_of_day(date(DATA_YEAR, 1, 1))
    ended = col("load_ts") >= start_of_day(date(DATA_YEAR + 1, 1, 1))
    database = trial.create_empty_database(spark)
    for delivery_id, load_filter in enumerate(
        [~started, started & ~ended, ended], start=1
    ):
        IncrementalList(database).apply(delivery_id, records.where(load_filter))
    return IncrementalList(database).id_list()


def merge_claim_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the claim lines; save and return each line's current version."""
    lines = read_table(spark, data_dir, "carrier_lines")
    feed = read_table(spark, data_dir, "claim_adjustments")
    return adjustments.save_merged_lines(
        lines, feed, trial.create_empty_database(spark)
    )


def recount_after_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifiers that the change feed adds to the list, removes or recounts."""
    feed = read_table(spark, data_dir, "claim_adjustments")
    return adjustments.compute_list_changes(
        read_sources(spark, data_dir), "carrier_lines", feed
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current data year's list with the previous year's."""
    records = read_records(spark, data_dir, "clm_thru_dt")
    return releases.compare_years(records, DATA_YEAR - 1, DATA_YEAR)


def release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the versioned history of the list across quarterly releases."""
    versions = releases.build_list_history(read_records(spark, data_dir, "load_ts"))
    return trial.create_empty_database(spark).replace(releases.HISTORY_TABLE, versions)


def rolling_year_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each month's list over a trailing twelve-month window."""
    return windows.build_rolling_lists(read_records(spark, data_dir, "clm_thru_dt"))


def claims_runout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each quarter's list after each claims runout period."""
    records = read_records(spark, data_dir, "clm_thru_dt", "load_ts")
    return windows.compute_completeness_by_lag(records, WAIT_DAYS)
