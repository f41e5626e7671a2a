"""Profile identifier columns and detect other columns that contain identifiers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StringType

from claimcloak.functions.identifiers import shape
from claimcloak.operators.frames import empty_frame, literal_frame
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sources.discovery import Source
from claimcloak.sources.records import unpivot_identifiers

COLUMN_KEY = ["table_name", "column_name"]
COLUMN_SCHEMA = "table_name string, column_name string"


def profile_shapes(
    sources: Sequence[Source], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count rows and distinct values by value format for each identifier column.

    Values are aggregated first, so pattern matching runs once per value rather than once per row.
    """
    value_counts = (
        unpivot_identifiers(sources, *COLUMN_KEY).groupBy(*COLUMN_KEY, "tin").count()
    )
    shape_col = shape(col("tin"), policy.is_sentinel()).alias("shape")
    shape_counts = value_counts.groupBy(*COLUMN_KEY, shape_col).agg(
        F.sum("count").alias("row_count"), count("tin").alias("distinct_values")
    )
    total_rows = F.sum("row_count").over(Window.partitionBy(*COLUMN_KEY))
    return shape_counts.withColumn("row_share", col("row_count") / total_rows)


def find_id_columns_by_content(
    tables: Mapping[str, DataFrame], records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the distinct values in each string column that match identifiers in the claims.

    `holds_identifiers` is true if more than half match. This detects columns that name-based
    discovery misses.
    """
    spark = records.sparkSession
    candidates = [_build_text_source(name, df) for name, df in tables.items()]
    candidates = [table for table in candidates if table.id_columns]
    columns = [
        (table.table_name, column)
        for table in candidates
        for column in table.id_columns
    ]
    if candidates:
        values_df = (
            unpivot_identifiers(candidates, *COLUMN_KEY).dropna(subset="tin").distinct()
        )
    else:
        values_df = empty_frame(spark, f"tin string, {COLUMN_SCHEMA}")

    known_tins = records.select("tin").where(policy.is_organisation()).distinct()
    match_counts = (
        values_df.join(known_tins.withColumn("known", lit(True)), "tin", "left")
        .groupBy(*COLUMN_KEY)
        .agg(count("*").alias("distinct_values"), count("known").alias("known_values"))
    )
    return (
        literal_frame(spark, columns, COLUMN_SCHEMA)
        .join(match_counts, COLUMN_KEY, "left")
        .fillna(0)
        .withColumn(
            "holds_identifiers", 2 * col("known_values") > col("distinct_values")
        )
    )


def _build_text_source(table: str, df: DataFrame) -> Source:
    columns = tuple(
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    return Source(table, df, columns)
