"""Compute exact patient and claim counts and apply small-cell suppression.

The counts determine what is published, so they are never approximated. The first shuffle is keyed
on both the group and the counted id, so a heavily skewed identifier is distributed across the
whole cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, explode, lit, when

from claimcloak.operators.shards import repartition_by_shard, estimate_scan_tasks
from claimcloak.policy import DEFAULT_POLICY, Policy

# The list's token column holds 20 spaces until stage two populates it.
TOKEN_PLACEHOLDER = " " * 20
SUMMARY_SCHEMA = "tin string, cnt_bene_id bigint, cnt_clm_id bigint"
LIST_SCHEMA = "tin string, vtin string, cnt_bene_id bigint, cnt_clm_id bigint"
LIST_COLUMNS = ("tin", "vtin", "cnt_bene_id", "cnt_clm_id")


def count_people_and_claims(records: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct patients and claims, grouped by identifier and `group_cols`.

    Inputs whose files are too large for one task are sharded to bound per-task memory.
    """
    if estimate_scan_tasks(records) > 1:
        ids = split_ids(records.select("tin", *group_cols, "bene_id", "clm_id"))
        return count_ids(repartition_by_shard(ids, ids.columns).distinct(), *group_cols)
    return records.groupBy("tin", *group_cols).agg(
        count_distinct("bene_id").alias("cnt_bene_id"),
        count_distinct("clm_id").alias("cnt_clm_id"),
    )


def count_people(records: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct patients only, which shuffles far less data than also counting claims."""
    return records.groupBy("tin", *group_cols).agg(
        count_distinct("bene_id").alias("cnt_bene_id")
    )


def patient_panels(records: DataFrame) -> DataFrame:
    """Return the distinct pairs of `tin` and non-null `bene_id`."""
    return records.select("tin", "bene_id").where(col("bene_id").isNotNull()).distinct()


def count_panel_sizes(panels: DataFrame, *group_cols: str) -> DataFrame:
    """Count patients in rows already deduplicated by identifier and patient."""
    return panels.groupBy("tin", *group_cols).agg(count("bene_id").alias("cnt_bene_id"))


def split_ids(records: DataFrame) -> DataFrame:
    """Explode each record into two rows: one keeps only `bene_id`, the other only `clm_id`.

    Grouping on both columns then aggregates patients and claims independently in one pass. This is
    useful for jobs that need per-id details beyond a count, such as the first-seen date.
    """
    is_person = col("_is_person")
    return (
        records.withColumn("_is_person", explode(lit([True, False])))
        .withColumns(
            {
                "bene_id": when(is_person, col("bene_id")),
                "clm_id": when(~is_person, col("clm_id")),
            }
        )
        .drop("_is_person")
    )


def with_rollup_rows(records: DataFrame, *columns: str) -> DataFrame:
    """Duplicate each record with `columns` set to null, to count detail and rollup in one pass."""
    is_detail = col("_is_detail")
    return (
        records.withColumn("_is_detail", explode(lit([True, False])))
        .withColumns({column: when(is_detail, col(column)) for column in columns})
        .drop("_is_detail")
    )


def count_ids(distinct_ids: DataFrame, *group_cols: str) -> DataFrame:
    """Count patients and claims in `split_ids` output already deduplicated within each group."""
    return distinct_ids.groupBy("tin", *group_cols).agg(
        count("bene_id").alias("cnt_bene_id"), count("clm_id").alias("cnt_clm_id")
    )


def build_suppressed_list(
    summary: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Drop sentinel identifiers and small cells, and add a placeholder token column."""
    listed = summary.where(policy.is_listed())
    return listed.withColumn("vtin", lit(TOKEN_PLACEHOLDER)).select(*LIST_COLUMNS)
