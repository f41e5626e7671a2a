"""Derive provider-organisation billing spans and reconcile billing against enrollments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    every,
    exists,
    lag,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from claimcloak.operators.sightings import with_previous_occurrence
from claimcloak.policy import DEFAULT_POLICY, Policy

AFFILIATION_KEY = ["npi", "tin"]


def filter_dated_billing_records(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Filter to records that have an organisation identifier, an NPI and a service date."""
    is_complete = col("npi").isNotNull() & col("clm_thru_dt").isNotNull()
    return records.where(is_complete & policy.is_organisation())


def build_billing_spans(
    records: DataFrame, max_gap_days: int = 90, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build billing spans per provider-organisation pair, splitting at gaps over `max_gap_days`.

    A beneficiary is counted once per span, on the visit with no previous visit in that span. Visits
    can therefore be pre-aggregated by date and previous date before the spans are known, so window
    partition size is bounded by the date range rather than the pair's claim volume.
    """
    billing_records = filter_dated_billing_records(records, policy).withColumn(
        "day", unix_date("clm_thru_dt")
    )
    visit_counts = (
        with_previous_occurrence(billing_records, [*AFFILIATION_KEY, "bene_id"], "day")
        .groupBy(*AFFILIATION_KEY, "day", "previous")
        .agg(count("bene_id").alias("people"))
        .withColumns({name: date_from_unix_date(name) for name in ("day", "previous")})
    )
    affiliation_window = Window.partitionBy(*AFFILIATION_KEY).orderBy("day")
    gap = col("gap")
    span_start = F.max(when(gap.isNull() | (gap > max_gap_days), col("day"))).over(
        affiliation_window
    )
    is_repeat_visit = col("previous") >= col("first_dt")
    return (
        visit_counts.withColumn(
            "gap", datediff("day", lag("day").over(affiliation_window))
        )
        .withColumn("first_dt", span_start)
        .groupBy(*AFFILIATION_KEY, "first_dt")
        .agg(
            F.max("day").alias("last_dt"),
            count_if(~gap.eqNullSafe(0)).alias("service_days"),
            F.sum(when(is_repeat_visit, 0).otherwise(col("people"))).alias(
                "cnt_bene_id"
            ),
        )
    )


def reconcile_affiliations(
    records: DataFrame, enrollments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return billed days, enrollment-covered days and a `status` per provider-organisation pair.

    Both sides are aggregated to one row per pair before the join. The date range bounds the size
    of both arrays, since only the longest enrollment period is kept for each start date.
    """
    service_dates = collect_set("clm_thru_dt").alias("days")
    billed_dates = (
        filter_dated_billing_records(records, policy)
        .groupBy(*AFFILIATION_KEY)
        .agg(service_dates)
    )
    latest_end = when(every(col("end_dt").isNotNull()), F.max("end_dt"))
    enrollment_periods = (
        enrollments.withColumnRenamed("ein", "tin")
        .where(policy.is_organisation() & col("npi").isNotNull())
        .groupBy(*AFFILIATION_KEY, "begin_dt")
        .agg(latest_end.alias("end_dt"))
        .groupBy(*AFFILIATION_KEY)
        .agg(collect_list(struct("begin_dt", "end_dt")).alias("periods"))
    )
    covered_dates = F.filter(
        "days",
        lambda day: exists("periods", lambda period: _period_contains(period, day)),
    )
    status = (
        when(col("days").isNull(), "unused")
        .when(col("periods").isNull(), "undeclared")
        .when(col("covered_days") == col("service_days"), "covered")
        .otherwise("gaps")
    )
    return (
        billed_dates.join(enrollment_periods, AFFILIATION_KEY, "full")
        .withColumn("service_days", _count_days(col("days")))
        .withColumn("covered_days", _count_days(covered_dates))
        .select(
            *AFFILIATION_KEY, "service_days", "covered_days", status.alias("status")
        )
    )


def _period_contains(period: Column, day: Column) -> Column:
    """Check whether `day` falls within `period`, treating null bounds as open-ended."""
    return day.between(
        coalesce(period["begin_dt"], day), coalesce(period["end_dt"], day)
    )


def _count_days(days: Column) -> Column:
    return zeroifnull(array_size(days)).cast("bigint")
