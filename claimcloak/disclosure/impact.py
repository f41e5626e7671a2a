"""Measure the impact of suppression under the current and alternative thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from claimcloak.functions.identifiers import is_well_formed
from claimcloak.operators.counts import count_people, split_ids
from claimcloak.operators.joins import lookup_join
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.scratch import materialize

OUTCOMES = ("sentinel", "too_small", "no_token", "released")


def count_losses_by_outcome(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count TINs, records and people by release outcome.

    A person may be counted under several outcomes. For each outcome, `people_lost` counts the
    people who are not covered by any released TIN.
    """
    record_counts = materialize(records.groupBy("tin", "bene_id").count(), "visits")
    tin_outcomes = materialize(
        record_counts.groupBy("tin")
        .agg(count("bene_id").alias("cnt_bene_id"), F.sum("count").alias("records"))
        .withColumn("outcome", policy.outcome(has_token=is_well_formed(col("tin")))),
        "outcomes",
    )
    outcome_totals = tin_outcomes.groupBy("outcome").agg(
        count("*").alias("tins"), F.sum("records").alias("records")
    )

    tin_people = record_counts.where(col("bene_id").isNotNull()).select(
        "tin", "bene_id"
    )
    person_flags = (
        lookup_join(tin_people, tin_outcomes.select("tin", "outcome"), "tin")
        .groupBy("bene_id")
        .agg(*[bool_or(col("outcome") == name).alias(name) for name in OUTCOMES])
    )
    person_outcomes = array(*[when(col(name), name) for name in OUTCOMES])
    people_counts = (
        person_flags.select("released", explode(person_outcomes).alias("outcome"))
        .groupBy("outcome")
        .agg(
            count("*").alias("people"), count_if(~col("released")).alias("people_lost")
        )
    )
    return outcome_totals.join(people_counts, "outcome", "left").fillna(0)


def compute_coverage_by_threshold(
    records: DataFrame, thresholds: Sequence[int], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the identifiers, people and claims that a release would cover at each threshold.

    A person or claim is covered as long as the largest of its identifiers is. So one pass that
    finds this size answers every threshold.
    """
    eligible = records.select("tin", "bene_id", "clm_id").where(~policy.is_sentinel())
    tin_sizes = materialize(count_people(eligible), "sizes")
    max_sizes = (
        split_ids(lookup_join(eligible, tin_sizes, "tin"))
        .groupBy("bene_id", "clm_id")
        .agg(F.max("cnt_bene_id").alias("cnt_bene_id"))
    )
    metric_columns = {"tins": "tin", "people": "bene_id", "claims": "clm_id"}
    threshold_aggs = [
        struct(
            lit(threshold).alias("threshold"),
            *[
                count(when(col("cnt_bene_id") > threshold, col(column))).alias(name)
                for name, column in metric_columns.items()
            ],
        )
        for threshold in sorted(set(thresholds))
    ]
    combined = max_sizes.unionByName(tin_sizes, allowMissingColumns=True)
    return combined.agg(array(*threshold_aggs).alias("levels")).select(inline("levels"))
