"""Compare releases and reconstruct past quarterly releases in a single pass over the claims.

A quarterly release covers everything loaded before the quarter's first day. Counts never
decrease, so the earliest load of each person and claim determines every release.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, when

from claimcloak.functions.periods import in_year, next_quarter_start
from claimcloak.operators.counts import (
    count_people_and_claims,
    count_panel_sizes,
    split_ids,
    count_ids,
)
from claimcloak.policy import DEFAULT_POLICY, Policy

HISTORY_TABLE = "tin_list_history"


def compare_years(
    records: DataFrame, old_year: int, new_year: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Diff two years' lists. An identifier's counts are null for a year it is not listed in."""
    service_date = col("clm_thru_dt")
    year_records = records.where(
        in_year(service_date, old_year) | in_year(service_date, new_year)
    )
    counts = count_people_and_claims(
        year_records.withColumn("year", F.year(service_date)), "year"
    )
    metrics = {
        f"{prefix}_{name}": F.max(when(col("year") == year, col(count_col)))
        for prefix, year in (("old", old_year), ("new", new_year))
        for name, count_col in (("people", "cnt_bene_id"), ("claims", "cnt_clm_id"))
    }
    unchanged = (col("old_people") == col("new_people")) & (
        col("old_claims") == col("new_claims")
    )
    change_kind = (
        when(col("old_people").isNull(), "added")
        .when(col("new_people").isNull(), "dropped")
        .when(unchanged, "same")
        .otherwise("changed")
    )
    return (
        counts.where(policy.is_listed())
        .groupBy("tin")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select("tin", change_kind.alias("change_kind"), *metrics)
    )


def count_cumulative_people(records: DataFrame) -> DataFrame:
    """Count new and cumulative people per identifier at each `release_date` that adds people."""
    person_records = records.where(col("bene_id").isNotNull())
    deltas = count_panel_sizes(
        _get_first_release_dates(person_records, "bene_id"), "release_date"
    )
    return deltas.withColumnRenamed("cnt_bene_id", "new_people").withColumn(
        "cnt_bene_id", _running_total("new_people")
    )


def build_list_history(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build an SCD Type 2 history with one row per listed identifier and version of its counts.

    `valid_to` is exclusive, and null for the current version.
    """
    ids = split_ids(records).dropna(how="all", subset=["bene_id", "clm_id"])
    deltas = count_ids(
        _get_first_release_dates(ids, "bene_id", "clm_id"), "release_date"
    )
    versions = deltas.select(
        "tin",
        col("release_date").alias("valid_from"),
        lead("release_date").over(_release_window()).alias("valid_to"),
        _running_total("cnt_bene_id").alias("cnt_bene_id"),
        _running_total("cnt_clm_id").alias("cnt_clm_id"),
    )
    return versions.where(policy.is_listed())


def get_list_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the release in effect on the given date from the output of `build_list_history`."""
    unexpired = col("valid_to").isNull() | (col("valid_to") > as_of)
    return history.where((col("valid_from") <= as_of) & unexpired).drop(
        "valid_from", "valid_to"
    )


def _get_first_release_dates(records: DataFrame, *keys: str) -> DataFrame:
    first_load = F.min("load_ts").cast("date")
    return records.groupBy("tin", *keys).agg(
        next_quarter_start(first_load).alias("release_date")
    )


def _release_window() -> WindowSpec:
    return Window.partitionBy("tin").orderBy("release_date")


def _running_total(column: str) -> Column:
    return F.sum(column).over(_release_window())
