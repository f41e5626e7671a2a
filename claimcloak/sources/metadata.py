"""Inspect warehouse schemas through column metadata, without reading the tables themselves.

The input follows `information_schema.columns`: one row per column, with `table_catalog`,
`table_schema`, `table_name`, `column_name` and `data_type`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from claimcloak.functions.names import ascii_lower
from claimcloak.sources.discovery import DEFAULT_LAYOUT, Layout

TABLE_KEY = ["table_catalog", "table_schema", "table_name"]


def find_identifier_columns(
    columns: DataFrame, catalog: str, database: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return a database's tax identifier columns, sorted by table and column name."""
    is_id_column = (
        _has_id_name(layout) if layout.match_case else _has_id_name_ignore_case(layout)
    )
    matches = _filter_by_database(columns, catalog, database).where(is_id_column)
    return matches.select("table_name", "column_name").orderBy(
        "table_name", "column_name"
    )


def check_source_schemas(
    columns: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find identifier columns case-insensitively and report whether each is usable in a release.

    A column is usable if its name matches exactly, its type is `STRING`, and its table has
    `BIGINT` beneficiary and claim IDs.
    """
    name = col("column_name")
    data_type = col("data_type")
    id_types = (
        columns.where(name.isin(layout.person_column, layout.claim_column))
        .groupBy(*TABLE_KEY)
        .agg(
            F.max(when(name == layout.person_column, data_type)).alias("bene_id_type"),
            F.max(when(name == layout.claim_column, data_type)).alias("clm_id_type"),
        )
    )
    is_usable = (
        _has_id_name(layout)
        & data_type.eqNullSafe("STRING")
        & col("bene_id_type").eqNullSafe("BIGINT")
        & col("clm_id_type").eqNullSafe("BIGINT")
    )
    return (
        columns.where(_has_id_name_ignore_case(layout))
        .join(id_types, TABLE_KEY, "left")
        .select(
            *TABLE_KEY,
            "column_name",
            _has_id_name(layout).alias("exact_name"),
            data_type.alias("id_type"),
            "bene_id_type",
            "clm_id_type",
            is_usable.alias("usable"),
        )
    )


def compare_databases(
    columns: DataFrame,
    catalog: str,
    old_db: str,
    new_db: str,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Report schema drift between two yearly databases: added, removed and retyped columns."""
    join_keys = ["table_name", "column_name"]
    old_columns = _filter_by_database(columns, catalog, old_db).select(
        *join_keys, col("data_type").alias("old_type")
    )
    new_columns = _filter_by_database(columns, catalog, new_db).select(
        *join_keys, col("data_type").alias("new_type")
    )
    change_kind = (
        when(col("old_type").isNull(), "added")
        .when(col("new_type").isNull(), "removed")
        .otherwise("retyped")
    )
    affects_release = col("column_name").isin(
        *layout.id_columns, layout.person_column, layout.claim_column
    )
    return (
        old_columns.join(new_columns, join_keys, "full")
        .where(~col("old_type").eqNullSafe(col("new_type")))
        .select(
            *join_keys,
            change_kind.alias("change_kind"),
            "old_type",
            "new_type",
            affects_release.alias("affects_release"),
        )
    )


def _filter_by_database(columns: DataFrame, catalog: str, database: str) -> DataFrame:
    return columns.where(
        (col("table_catalog") == catalog) & (col("table_schema") == database)
    )


def _has_id_name(layout: Layout) -> Column:
    return col("column_name").isin(*layout.id_columns)


def _has_id_name_ignore_case(layout: Layout) -> Column:
    return ascii_lower(col("column_name")).isin(
        [name.lower() for name in layout.id_columns]
    )
