"""Normalise identifier variants so that an organisation's person count isn't split across them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    overlay,
    regexp_replace,
)

from claimcloak.functions.identifiers import ONE_BAD_CHARACTER, TIN_DIGITS, repair_tin
from claimcloak.operators.ranking import first_per_key
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.database import Database
from claimcloak.sinks.scratch import materialize

QUARANTINE_TABLE = "unrepairable_records"


def build_repaired_list(
    records: DataFrame, quarantine_db: Database, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the list from repaired identifiers, counting each one's raw variants as `spellings`.

    Records whose identifier can't be repaired are written unchanged to the quarantine database.
    """
    repaired_tin = repair_tin(col("tin"))
    quarantine_db.replace(QUARANTINE_TABLE, records.where(repaired_tin.isNull()))
    return (
        records.withColumns({"spelling": col("tin"), "tin": repaired_tin})
        .where(col("tin").isNotNull())
        .groupBy("tin")
        .agg(
            count_distinct("bene_id").alias("cnt_bene_id"),
            count_distinct("clm_id").alias("cnt_clm_id"),
            count_distinct("spelling").alias("spellings"),
        )
        .where(policy.is_listed())
    )


def suggest_corrections(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Suggest the most likely organisation for each identifier with one invalid character.

    The digit can't be recovered from the value alone, so candidate organisations are ranked by
    how many of the malformed value's `records` have one of their providers. The join keys are the
    provider and a pattern with one wildcard position, so each value has at most ten candidates.
    """
    tin_npi_counts = materialize(records.groupBy("tin", "npi").count(), "posts")
    malformed_df = tin_npi_counts.where(col("tin").rlike(ONE_BAD_CHARACTER))
    patterns = [
        overlay("tin", lit("?"), position + 1) for position in range(TIN_DIGITS)
    ]
    candidates_df = tin_npi_counts.where(policy.is_organisation()).select(
        col("tin").alias("suggested_tin"),
        "npi",
        explode(array(*patterns)).alias("pattern"),
    )
    support_df = (
        malformed_df.withColumn("pattern", regexp_replace("tin", "[^0-9]", "?"))
        .join(candidates_df, ["npi", "pattern"])
        .groupBy("tin", "suggested_tin")
        .agg(F.sum("count").alias("supporting_records"))
    )
    best_df = first_per_key(
        support_df, ["tin"], [desc("supporting_records"), "suggested_tin"]
    )
    totals = malformed_df.groupBy("tin").agg(F.sum("count").alias("records"))
    return best_df.join(totals, "tin").select(
        "tin", "suggested_tin", "records", "supporting_records"
    )
