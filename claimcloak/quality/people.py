"""Detect person ID errors that inflate the counts used for publication thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
)

from claimcloak.functions.names import quoted
from claimcloak.operators.components import connected_components
from claimcloak.operators.counts import patient_panels
from claimcloak.operators.frames import union_all
from claimcloak.operators.joins import lookup_join
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.scratch import materialize
from claimcloak.sources.discovery import Source


def find_multi_person_claims(sources: Sequence[Source]) -> DataFrame:
    """Return claims recorded for more than one person, with person, identifier and row counts.

    Conflicts are rare, so they are first detected by comparing each claim's min and max `bene_id`.
    Distinct counts are then computed only for the conflicting claims.
    """
    claims_df = union_all(
        source.rows.select(
            "clm_id", "bene_id", array(*map(quoted, source.id_columns)).alias("tins")
        )
        for source in sources
    ).where(col("clm_id").isNotNull())
    conflicting_ids = (
        claims_df.groupBy("clm_id")
        .agg((F.min("bene_id") != F.max("bene_id")).alias("conflicts"))
        .where("conflicts")
        .select("clm_id")
    )
    return (
        lookup_join(
            claims_df, materialize(conflicting_ids, "conflicts"), "clm_id", "left_semi"
        )
        .select("clm_id", "bene_id", posexplode("tins").alias("position", "tin"))
        .groupBy("clm_id")
        .agg(
            count_distinct("bene_id").alias("cnt_bene_id"),
            count_distinct("tin").alias("cnt_tin"),
            count_if(col("position") == 0).alias("row_count"),
        )
    )


def check_against_members(
    records: DataFrame, members: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Recount people for each listed identifier, using only IDs found in the member file.

    `at_risk` is true if the identifier meets the threshold only when unmatched IDs are included.
    """
    member_ids = members.select("bene_id", lit(True).alias("known"))
    return (
        lookup_join(
            patient_panels(records), member_ids, "bene_id", "left", costly_rows=True
        )
        .groupBy("tin")
        .agg(count("*").alias("cnt_bene_id"), count("known").alias("known_people"))
        .where(policy.is_listed())
        .withColumn("at_risk", ~policy.is_large("known_people"))
    )


def recount_linked_people(
    records: DataFrame, member_links: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Recount people for each listed identifier, treating transitively linked IDs as one person."""
    id_map = connected_components(member_links, "old_bene_id", "new_bene_id")
    id_map = id_map.withColumnRenamed("node", "bene_id")
    linked_df = lookup_join(
        patient_panels(records), id_map, "bene_id", "left", costly_rows=True
    )
    # A component is labelled with one of its own IDs, so it can't collide with an unlinked ID.
    ids_per_person = linked_df.groupBy("tin", coalesce("component", "bene_id")).count()
    return (
        ids_per_person.groupBy("tin")
        .agg(F.sum("count").alias("cnt_bene_id"), count("*").alias("cnt_persons"))
        .where(policy.is_listed())
        .withColumn("still_listed", policy.is_large("cnt_persons"))
    )
