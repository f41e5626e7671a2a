"""Build lists over rolling service windows and measure completeness as late claims arrive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    lit,
    month,
    nvl2,
    sequence,
    stack,
    struct,
    when,
    year,
)

from claimcloak.functions.periods import days_after_quarter, quarter_start
from claimcloak.operators.counts import split_ids
from claimcloak.operators.shards import (
    SHARD_COLUMN,
    estimate_shuffle_partitions,
    limit_scan_split_size,
)
from claimcloak.operators.sightings import with_previous_occurrence
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.scratch import materialize

FIRST_MONTH = date(1970, 1, 1)


def build_rolling_lists(
    records: DataFrame, months: int = 12, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the list over the trailing window that ends in each month with claims.

    Records are not replicated into every window that contains them. Each occurrence of an id adds
    1 once its previous occurrence has left the window, and subtracts 1 when it leaves the window
    itself. These deltas are summed per identifier and month, and their running total is the
    distinct count. As the input grows, both shuffles use more tasks rather than larger ones.
    """
    service_date = col("clm_thru_dt")
    month_index = (year(service_date) - FIRST_MONTH.year) * 12 + month(service_date) - 1
    dated_records = records.where(service_date.isNotNull()).withColumn(
        "month", month_index
    )

    entry_month = greatest("month", col("previous") + months)
    exit_month = col("month") + months
    id_cols = ["tin", "bene_id", "clm_id"]
    events = with_previous_occurrence(
        split_ids(dated_records), id_cols, "month", horizon=months, keep_shard=True
    ).select(
        "*",
        stack(lit(2), entry_month, lit(1), exit_month, lit(-1)).alias("since", "step"),
    )
    shard_deltas = events.groupBy("tin", SHARD_COLUMN, "since").agg(
        F.sum(nvl2("bene_id", "step", lit(0))).alias("people"),
        F.sum(nvl2("clm_id", "step", lit(0))).alias("claims"),
        bool_or(col("step") < 0).alias("has_exit"),
    )
    with limit_scan_split_size(records.sparkSession):
        shard_deltas = materialize(shard_deltas, "monthly-changes")
    # Skew is bounded: even the largest identifier has at most one row per shard and month.
    monthly_deltas = (
        shard_deltas.repartition(estimate_shuffle_partitions(records), "tin")
        .groupBy("tin", "since")
        .agg(F.sum("people").alias("people"), F.sum("claims").alias("claims"))
    )
    tin_window = Window.partitionBy("tin").orderBy("since")
    running_counts = monthly_deltas.withColumns(
        {
            "cnt_bene_id": F.sum("people").over(tin_window),
            "cnt_clm_id": F.sum("claims").over(tin_window),
            "until": lead("since").over(tin_window) - 1,
        }
    )
    # Every month with claims has later exit events. One row per month is safe to broadcast.
    claim_months = shard_deltas.where("has_exit").select(
        (col("since") - months).alias("month")
    )
    distinct_months = broadcast(claim_months.distinct())
    end_month = add_months(lit(FIRST_MONTH), col("month")).alias("end_month")
    return (
        running_counts.where(policy.is_listed())
        .withColumn("month", explode(sequence("since", "until")))
        .join(distinct_months, "month", "left_semi")
        .select("tin", end_month, "cnt_bene_id", "cnt_clm_id")
    )


def compute_completeness_by_lag(
    records: DataFrame, lag_days: Sequence[int], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count listed identifiers and claims per service quarter and lag, alongside the final totals.

    Each identifier-person pair and each claim is reduced to its earliest arrival day. All lags
    are then aggregated together.
    """
    service_date = col("clm_thru_dt")
    # Claims are counted over the whole quarter, so only person rows keep their identifier.
    first_arrivals = (
        split_ids(records.where(service_date.isNotNull()))
        .withColumn("tin", when(col("bene_id").isNotNull(), col("tin")))
        .groupBy(
            quarter_start(service_date).alias("quarter_start"),
            "tin",
            "bene_id",
            "clm_id",
        )
        .agg(F.min(days_after_quarter(service_date, col("load_ts"))).alias("delay"))
    )
    lags = sorted(set(lag_days))
    cutoffs = {f"wait_{index}": col("delay") <= lag for index, lag in enumerate(lags)}
    cutoffs["final"] = lit(True)

    tin_counts = first_arrivals.groupBy("quarter_start", "tin").agg(
        *[
            _count_when(cond, "bene_id").alias(f"{name}_people")
            for name, cond in cutoffs.items()
        ],
        *[
            _count_when(cond, "clm_id").alias(f"{name}_claims")
            for name, cond in cutoffs.items()
        ],
    )
    quarter_counts = tin_counts.groupBy("quarter_start").agg(
        *[
            count_if(policy.is_listed(f"{name}_people")).alias(f"{name}_tins")
            for name in cutoffs
        ],
        *[F.sum(f"{name}_claims").alias(f"{name}_claims") for name in cutoffs],
    )
    lag_structs = [
        struct(
            lit(lag).alias("wait_days"),
            col(f"wait_{index}_tins").alias("listed_tins"),
            col(f"wait_{index}_claims").alias("claims"),
        )
        for index, lag in enumerate(lags)
    ]
    return quarter_counts.select(
        "quarter_start", inline(array(*lag_structs)), "final_tins", "final_claims"
    )


def _count_when(condition: Column, column: str) -> Column:
    return count(when(condition, col(column)))
