"""Measure each source's contribution to the counts."""

from collections.abc import Mapping, Sequence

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
    size,
    struct,
    when,
)

from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sources.discovery import Source
from claimcloak.sources.records import union_records

ID_KINDS = ["tin", "bene_id", "clm_id"]


def count_table_overlap(
    sources: Sequence[Source], flags: Mapping[str, str]
) -> DataFrame:
    """Count the identifiers, people and claims that occur in each combination of tables.

    Args:
        sources: The claim tables.
        flags: Maps each table name to the name of its boolean column in the result.
    """
    id_kind = col("id_kind")
    ids_df = (
        union_records(sources, "table_name")
        .withColumn("id_kind", explode(lit(ID_KINDS)))
        .withColumns({name: when(id_kind == name, col(name)) for name in ID_KINDS})
        .dropna(how="all", subset=ID_KINDS)
    )
    presence_df = ids_df.groupBy("id_kind", *ID_KINDS).agg(
        *[
            bool_or(col("table_name") == table).alias(flag)
            for table, flag in flags.items()
        ]
    )
    return presence_df.groupBy("id_kind", *flags.values()).agg(
        count("*").alias("value_count")
    )


def trace_sources(
    sources: Sequence[Source], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count records, people, and people unique to the source, per identifier and source column.

    `needed` is true if the identifier would fall below the listing threshold without that source.
    """
    origins = [
        (source.table_name, column)
        for source in sources
        for column in source.id_columns
    ]
    counts_by_origin = [
        struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            count_if(
                (col("table_name") == table) & (col("column_name") == column)
            ).alias("records"),
        )
        for table, column in origins
    ]
    people_df = (
        union_records(sources, "table_name", "column_name")
        .groupBy("tin", "bene_id")
        .agg(array(*counts_by_origin).alias("origins"))
        .withColumn(
            "seen_in", size(F.filter("origins", lambda origin: origin["records"] > 0))
        )
    )
    is_in_source = col("bene_id").isNotNull() & (col("records") > 0)
    contributions_df = (
        people_df.select("tin", "bene_id", "seen_in", inline("origins"))
        .groupBy("tin", "table_name", "column_name")
        .agg(
            F.sum("records").alias("records"),
            count_if(is_in_source).alias("people"),
            count_if(is_in_source & (col("seen_in") == 1)).alias("only_here"),
            count("bene_id").alias("cnt_bene_id"),
        )
        .withColumn("without", col("cnt_bene_id") - col("only_here"))
    )
    return (
        contributions_df.where(col("records") > 0)
        .withColumn("needed", policy.is_listed() & ~policy.is_large("without"))
        .drop("cnt_bene_id", "without")
    )
