"""Apply the claim line change feed and report its effect on the TIN list.

Changes can be duplicated or arrive out of order. Each line takes its latest change by `adj_ts`
and `adj_id`, regardless of load time: `U` upserts the line and `D` deletes it.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, desc, lit, struct, when

from claimcloak.operators.frames import union_all
from claimcloak.operators.joins import lookup_join
from claimcloak.operators.ranking import first_per_key
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.database import Database
from claimcloak.sinks.scratch import materialize
from claimcloak.sources.discovery import Source
from claimcloak.sources.records import union_records

LINE_KEY = ["clm_id", "line_num"]
ADJUSTMENT_ORDER = ["adj_ts", "adj_id"]
UPSERT = "U"
DELETE = "D"

MERGED_TABLE = "current_lines"
LINES_QUARANTINE_TABLE = "lines_quarantine"
FEED_QUARANTINE_TABLE = "adjustments_quarantine"


def get_rejected_changes(feed: DataFrame) -> DataFrame:
    """Return the invalid changes, each with its `reject_reason`."""
    return feed.withColumn("reject_reason", _reject_reason()).dropna(
        subset="reject_reason"
    )


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest valid change for each claim line."""
    return first_per_key(
        _filter_valid_changes(feed), LINE_KEY, [desc(name) for name in ADJUSTMENT_ORDER]
    )


def merge_adjustments(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the current version of each line with its `origin`: original, updated or inserted.

    Lines and changes are unioned and aggregated together, which needs one shuffle and no join.
    """
    value_cols = ["tax_num", "bene_id", "pmt_amt"]
    base_lines = lines.where(_has_key()).select(
        *LINE_KEY, struct("load_ts", *value_cols).alias("line")
    )
    changes = (
        _filter_valid_changes(feed)
        .withColumnRenamed("new_tax_num", "tax_num")
        .select(
            *LINE_KEY,
            struct(*ADJUSTMENT_ORDER, "action_cd", *value_cols).alias("change"),
        )
    )
    latest = (
        base_lines.unionByName(changes, allowMissingColumns=True)
        .groupBy(*LINE_KEY)
        .agg(F.max("line").alias("line"), F.max("change").alias("change"))
    )
    line, change = col("line"), col("change")
    merged_cols = [
        when(change.isNull(), line[name]).otherwise(change[name]).alias(name)
        for name in ("bene_id", "tax_num", "pmt_amt")
    ]
    origin = (
        when(change.isNull(), "original")
        .when(line.isNull(), "inserted")
        .otherwise("updated")
    )
    active_lines = latest.where(~change["action_cd"].eqNullSafe(DELETE))
    return active_lines.select(*LINE_KEY, *merged_cols, origin.alias("origin"))


def save_merged_lines(
    lines: DataFrame, feed: DataFrame, database: Database
) -> DataFrame:
    """Save the merged lines, quarantine invalid lines and changes, and return the saved lines.

    The output tables depend only on the two inputs, so the operation is idempotent.
    """
    tables = {
        MERGED_TABLE: merge_adjustments(lines, feed),
        LINES_QUARANTINE_TABLE: lines.where(~_has_key()),
        FEED_QUARANTINE_TABLE: get_rejected_changes(feed),
    }
    return database.replace_each(tables)[MERGED_TABLE]


def compute_list_changes(
    sources: Sequence[Source],
    adjusted_table: str,
    feed: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the TINs to withdraw, add or recount after applying the feed to `adjusted_table`.

    Each record is flagged as present before the changes, after them or both, so both versions of
    the list are computed in a single aggregation.
    """
    if adjusted_table not in {source.table_name for source in sources}:
        raise ValueError(f"{adjusted_table} is not among the sources.")
    latest_changes = materialize(
        get_latest_changes(feed).select(
            *LINE_KEY, "action_cd", "new_tax_num", "bene_id"
        ),
        "changes",
    )
    changed_keys = latest_changes.select(*LINE_KEY, lit(False).alias("after"))

    def with_after_flag(source: Source) -> Source:
        if source.table_name != adjusted_table:
            return replace(source, rows=source.rows.withColumn("after", lit(True)))
        df = source.rows.select(*LINE_KEY, "bene_id", *source.id_columns)
        df = lookup_join(df, changed_keys, LINE_KEY, "left").fillna({"after": True})
        return replace(source, rows=df)

    existing = union_records([with_after_flag(source) for source in sources], "after")
    upserts = latest_changes.where(col("action_cd") == UPSERT).select(
        col("new_tax_num").alias("tin"), "bene_id", "clm_id", lit(True).alias("after")
    )
    records = union_all(
        [
            existing.withColumn("before", lit(True)),
            upserts.withColumn("before", lit(False)),
        ]
    )
    counts = (
        records.where(~policy.is_sentinel() & col("bene_id").isNotNull())
        .groupBy("tin", "bene_id")
        .agg(bool_or("before").alias("before"), bool_or("after").alias("after"))
        .groupBy("tin")
        .agg(
            count_if("before").alias("cnt_before"), count_if("after").alias("cnt_after")
        )
    )
    was_listed = policy.is_large("cnt_before")
    is_listed = policy.is_large("cnt_after")
    change_kind = (
        when(~is_listed, "withdrawn").when(~was_listed, "added").otherwise("recounted")
    )
    affected = counts.where(
        (was_listed | is_listed) & (col("cnt_before") != col("cnt_after"))
    )
    return affected.select(
        "tin", change_kind.alias("change_kind"), "cnt_before", "cnt_after"
    )


def _has_key() -> Column:
    return col("clm_id").isNotNull() & col("line_num").isNotNull()


def _has_known_action() -> Column:
    return col("action_cd").isNotNull() & col("action_cd").isin(UPSERT, DELETE)


def _reject_reason() -> Column:
    return when(~_has_key(), "null_key").when(~_has_known_action(), "unknown_action")


def _filter_valid_changes(feed: DataFrame) -> DataFrame:
    return feed.where(_has_key() & _has_known_action())
