"""Derive ownership relationships from clinic claims that list both the biller and its owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    nullif,
    struct,
)

from claimcloak.operators.components import connected_components
from claimcloak.operators.hierarchy import resolve_roots
from claimcloak.operators.joins import lookup_join
from claimcloak.operators.ranking import first_per_key
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.scratch import materialize


def count_ownership_claims(
    clinic_claims: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count distinct `claims` for each (`biller`, `owner`) pair."""
    return (
        clinic_claims.withColumnsRenamed(
            {"tax_num": "biller", "owng_prvdr_tin_num": "owner"}
        )
        .where(policy.is_organisation("biller") & policy.is_organisation("owner"))
        .groupBy("biller", "owner")
        .agg(count_distinct("clm_id").alias("claims"))
    )


def build_ownership_groups(
    records: DataFrame,
    clinic_claims: DataFrame,
    min_claims: int = 3,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Assign each organisation its ownership group, with the group's size and distinct patients.

    A group is a connected component of the ownership graph, labelled by its smallest identifier.
    An edge requires `min_claims` claims, so that a mistyped owner doesn't merge unrelated groups.
    """
    edges = count_ownership_claims(clinic_claims, policy).where(
        col("claims") >= min_claims
    )
    components = connected_components(edges, "biller", "owner").withColumnRenamed(
        "node", "tin"
    )
    visits = materialize(
        records.where(policy.is_organisation()).select("tin", "bene_id").distinct(),
        "visits",
    )

    def with_component(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, components, "tin", "left")
        return joined.withColumn("component", coalesce("component", "tin"))

    organisations = with_component(visits.select("tin").distinct())
    member_stats = organisations.groupBy("component").agg(
        F.min("tin").alias("group_tin"), count("*").alias("group_size")
    )
    distinct_patients = count_distinct("bene_id").alias("group_people")
    patient_counts = with_component(visits).groupBy("component").agg(distinct_patients)
    groups = materialize(member_stats.join(patient_counts, "component"), "groups")
    return lookup_join(organisations, groups, "component").drop("component")


def resolve_ultimate_owners(
    clinic_claims: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each organisation's `parent_tin`, root owner `top_tin` and hierarchy `depth`.

    The parent is the owner listed on the most claims, or null if that is the organisation itself.
    """
    # Add a lowest-priority self-edge for each owner, so that owners that never bill get a row too.
    edge_structs = array(
        struct(col("biller").alias("node"), "owner", "claims"),
        struct(col("owner").alias("node"), "owner", lit(-1).alias("claims")),
    )
    candidates = count_ownership_claims(clinic_claims, policy).select(
        inline(edge_structs)
    )
    parents = first_per_key(candidates, ["node"], [desc("claims"), "owner"]).select(
        "node", nullif("owner", "node").alias("parent")
    )
    return resolve_roots(parents).toDF("tin", "parent_tin", "top_tin", "depth")
