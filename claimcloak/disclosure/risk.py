"""Assess disclosure risks that remain even when every group passes the threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, pmod, when

from claimcloak.history.releases import count_cumulative_people
from claimcloak.operators.frames import explode_literals, fill_missing_levels
from claimcloak.operators.ranking import first_per_key
from claimcloak.policy import DEFAULT_POLICY, Policy


def find_differencing_risks(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find TINs for which differencing consecutive quarterly releases reveals a small group."""
    counts = count_cumulative_people(records).withColumn(
        "previous_cnt", col("cnt_bene_id") - col("new_people")
    )
    at_risk = counts.where(
        policy.is_listed("previous_cnt") & ~policy.is_large("new_people")
    )
    return at_risk.select(
        "tin", "release_date", "previous_cnt", "cnt_bene_id", "new_people"
    )


def assess_count_uniqueness(
    id_list: DataFrame, rounding_bases: Sequence[int], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the listed rows identifiable by their person and claim counts, per rounding base.

    Counts are rounded up to a multiple of the base, and rows with the same rounded counts form an
    equivalence class. A row is exposed if the size of its class does not exceed the threshold.
    """
    base = col("rounding_base")
    rounded = [
        col(name) + pmod(-col(name), base) for name in ("cnt_bene_id", "cnt_clm_id")
    ]
    equivalence_classes = (
        id_list.withColumn("rounding_base", explode_literals(rounding_bases))
        .groupBy("rounding_base", *rounded)
        .agg(count("*").alias("tins"))
    )
    metrics = equivalence_classes.groupBy("rounding_base").agg(
        count("*").alias("classes"),
        count_if(col("tins") == 1).alias("unique_tins"),
        F.sum(when(~policy.is_large("tins"), col("tins"))).alias("exposed_tins"),
    )
    return fill_missing_levels(metrics, "rounding_base", rounding_bases)


def flag_dominated_totals(
    lines: DataFrame, max_percent: int = 75, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag payment totals whose top two contributors account for more than `max_percent`.

    Reloaded lines are deduplicated. Reversals are netted per person, and only people with a
    positive net amount count as contributors.
    """
    net_payments = (
        lines.drop("load_ts")
        .withColumnRenamed("tax_num", "tin")
        .where(
            ~policy.is_sentinel()
            & col("bene_id").isNotNull()
            & col("pmt_amt").isNotNull()
        )
        .distinct()
        .groupBy("tin", "bene_id")
        .agg(F.sum("pmt_amt").alias("net"))
        .where(col("net") > 0)
    )
    net_sum = F.sum("net").cast(net_payments.schema["net"].dataType)
    totals = net_payments.groupBy("tin").agg(
        count("*").alias("contributors"), net_sum.alias("total_amt")
    )
    top_two_totals = (
        first_per_key(net_payments, ["tin"], [desc("net")], count=2)
        .groupBy("tin")
        .agg(net_sum.alias("top_two_amt"))
    )
    return (
        totals.where(policy.is_large("contributors"))
        .join(top_two_totals, "tin")
        .withColumn(
            "dominated", col("top_two_amt") * 100 > col("total_amt") * max_percent
        )
    )
