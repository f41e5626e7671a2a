"""Simulate a linkage attack that re-identifies tokens from the providers published with them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from claimcloak.operators.counts import count_people
from claimcloak.operators.joins import lookup_join
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.scratch import materialize


def assess_provider_linkage_risk(
    records: DataFrame, enrollments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag organisations in the directory whose token can be re-identified from enrollments.

    A provider enrolled under exactly one TIN counts as a vote for that TIN on every token they
    are published under. A token is `exposed` if more of its `providers` vote for the true TIN
    (`right_votes`) than for any other single TIN (`best_wrong_votes`). The attack needs no key,
    so a stronger token would not mitigate it, but omitting those providers would.
    """
    provider_records = records.where(policy.is_organisation() & col("npi").isNotNull())
    published = materialize(
        count_people(provider_records, "npi").where(policy.is_large()), "pairs"
    )
    inferred_employers = (
        enrollments.where(policy.is_organisation("ein"))
        .groupBy("npi")
        .agg(when(F.min("ein") == F.max("ein"), F.min("ein")).alias("guess"))
    )

    def max_votes(condition: Column) -> Column:
        return zeroifnull(F.max(when(condition, col("count"))))

    return (
        lookup_join(
            published, materialize(inferred_employers, "employers"), "npi", "left"
        )
        .groupBy("tin", "guess")
        .count()
        .groupBy("tin")
        .agg(
            F.sum("count").alias("providers"),
            max_votes(col("guess") == col("tin")).alias("right_votes"),
            max_votes(col("guess") != col("tin")).alias("best_wrong_votes"),
        )
        .withColumn("exposed", col("right_votes") > col("best_wrong_votes"))
    )
