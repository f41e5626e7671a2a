"""Detect organisations that changed identifier, based on provider overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    desc,
    explode,
    floor,
    unix_date,
)

from claimcloak.directory.affiliations import filter_dated_billing_records
from claimcloak.operators.cohorts import Cohorts, count_shared_members
from claimcloak.operators.joins import lookup_join
from claimcloak.operators.overlap import MAX_FANOUT, tiled_join
from claimcloak.operators.ranking import first_per_key
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.scratch import materialize

RESULT_COLUMNS = ["old_tin", "new_tin", "gap_days", "shared_providers", "old_providers"]
OLD_COLUMN_ALIASES = {
    "tin": "old_tin",
    "staff": "old_providers",
    "cohort": "old_cohort",
}
NEW_COLUMN_ALIASES = {"tin": "new_tin", "cohort": "new_cohort"}


def find_successors(
    records: DataFrame,
    max_gap_days: int = 90,
    policy: Policy = DEFAULT_POLICY,
    max_spread: int = MAX_FANOUT,
) -> DataFrame:
    """Return the best-matching successor for each identifier that has one.

    A successor starts within `max_gap_days` after the old identifier ends and shares at least half
    of its providers. Candidates are ranked by most shared providers, then earliest start, then
    smallest identifier.

    High-fanout providers would pair every ending identifier with every starting one, so they are
    compared as `Cohorts`. For matches based only on those providers, only the smallest identifier
    per cohort and start date can rank first. `max_spread` affects the query plan, not the result.
    """
    claim_day = unix_date("clm_thru_dt")
    affiliations = (
        filter_dated_billing_records(records, policy)
        .groupBy("tin", "npi")
        .agg(F.min(claim_day).alias("first"), F.max(claim_day).alias("last"))
    )
    affiliations = materialize(affiliations, "posts")
    cohorts = Cohorts.of(affiliations.select("tin", "npi"), "tin", "npi", max_spread)
    active_periods = affiliations.groupBy("tin").agg(
        F.min("first").alias("starts"),
        F.max("last").alias("ends"),
        count("*").alias("staff"),
    )
    active_periods = materialize(cohorts.attach(active_periods), "lives")

    roster = lookup_join(cohorts.remaining, active_periods, "tin")
    candidates = _match_by_providers(roster, max_gap_days, max_spread)
    if cohorts.masks:
        candidates = candidates.union(
            _match_by_cohorts(active_periods, cohorts, max_gap_days)
        )
    return _select_best_match(
        candidates.where(_meets_provider_overlap("shared_providers")), "old_tin"
    )


def _match_by_providers(
    roster: DataFrame, max_gap_days: int, max_spread: int
) -> DataFrame:
    """Find pairs that share an unmasked provider and count all shared providers, masked or not."""
    old_df = _with_end_buckets(
        roster.withColumnsRenamed(OLD_COLUMN_ALIASES).drop("starts"), max_gap_days
    )
    new_df = _with_start_bucket(
        roster.withColumnsRenamed(NEW_COLUMN_ALIASES).drop("ends", "staff"),
        max_gap_days,
    )
    masked_overlap = count_shared_members("old_cohort", "new_cohort")
    return (
        _filter_by_gap(
            tiled_join(old_df, new_df, ["npi", "slot"], max_spread), max_gap_days
        )
        .groupBy("old_tin", "new_tin", "gap_days", "old_providers")
        .agg((count("*") + F.max(masked_overlap)).alias("shared_providers"))
        .select(*RESULT_COLUMNS)
    )


def _match_by_cohorts(
    active_periods: DataFrame, cohorts: Cohorts, max_gap_days: int
) -> DataFrame:
    """Find each identifier's best match by masked providers only, once per cohort and end date."""
    old_df = (
        active_periods.withColumnsRenamed(OLD_COLUMN_ALIASES)
        .withColumn("masked", bit_count("old_cohort"))
        .where(_meets_provider_overlap("masked"))
    )
    cohort_ends = old_df.select("old_cohort", "ends").distinct()
    cohort_ends = _with_end_buckets(
        cohorts.with_overlapping(cohort_ends, "old_cohort", "new_cohort"), max_gap_days
    )
    cohort_starts = (
        active_periods.withColumnsRenamed(NEW_COLUMN_ALIASES)
        .groupBy("new_cohort", "starts")
        .agg(F.min("new_tin").alias("new_tin"))
    )
    matches = cohort_ends.join(
        _with_start_bucket(cohort_starts, max_gap_days), ["new_cohort", "slot"]
    )
    matches = matches.withColumn(
        "shared_providers", count_shared_members("old_cohort", "new_cohort")
    )
    best_matches = materialize(
        _select_best_match(_filter_by_gap(matches, max_gap_days), "old_cohort", "ends"),
        "best-matches",
    )
    return lookup_join(
        old_df.drop("starts"), best_matches, ["old_cohort", "ends"]
    ).select(*RESULT_COLUMNS)


def _with_end_buckets(old_df: DataFrame, max_gap_days: int) -> DataFrame:
    """Explode each row into the two `max_gap_days`-wide buckets where a successor could start."""
    bucket = floor(col("ends") / max_gap_days)
    return old_df.withColumn("slot", explode(array(bucket, bucket + 1)))


def _with_start_bucket(new_df: DataFrame, max_gap_days: int) -> DataFrame:
    return new_df.withColumn("slot", floor(col("starts") / max_gap_days))


def _filter_by_gap(pairs: DataFrame, max_gap_days: int) -> DataFrame:
    gaps = pairs.withColumn("gap_days", col("starts") - col("ends"))
    return gaps.where(col("gap_days").between(1, max_gap_days))


def _meets_provider_overlap(count_col: str) -> Column:
    return 2 * col(count_col) >= col("old_providers")


def _select_best_match(candidates: DataFrame, *key: str) -> DataFrame:
    return first_per_key(
        candidates, key, [desc("shared_providers"), "gap_days", "new_tin"]
    )
