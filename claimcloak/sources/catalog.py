"""Load only the tables in a database that contain an identifier column."""

from collections import defaultdict
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from claimcloak.concurrency import map_concurrently
from claimcloak.errors import SourceError
from claimcloak.sinks.database import Database
from claimcloak.sources.discovery import DEFAULT_LAYOUT, Layout, Source, find_sources
from claimcloak.sources.metadata import find_identifier_columns

SPARK_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class ColumnMetadata:
    """Warehouse column metadata, with the catalog and schema that identify the claims database.

    Attributes:
        columns: Rows in `information_schema.columns` format, covering any number of databases.
        catalog: The `table_catalog` of the claims database.
        schema: The `table_schema` of the claims database.
    """

    columns: DataFrame
    catalog: str
    schema: str


def open_sources(
    database: Database,
    layout: Layout = DEFAULT_LAYOUT,
    metadata: ColumnMetadata | None = None,
) -> list[Source]:
    """Discover a database's sources from table schemas or column metadata, sorted by name.

    If `metadata` is given, only the tables and identifier columns it lists are used. In both
    modes, broken views without an identifier column are ignored.

    Raises:
        SourceError: If a source can't be read or unioned. The message includes the table name.
    """
    if metadata is None:
        candidates = database.table_names()
        dfs = map_concurrently(
            database.spark,
            lambda name: _try_read_table(database, name, layout),
            candidates,
        )
    else:
        candidates = _get_metadata_columns(metadata, layout)
        dfs = map_concurrently(
            database.spark,
            lambda name: _read_metadata_source(
                database, name, candidates[name], layout
            ),
            candidates,
        )
    tables = {
        name: df for name, df in zip(candidates, dfs, strict=True) if df is not None
    }
    return find_sources(tables, layout)


def _get_metadata_columns(
    metadata: ColumnMetadata, layout: Layout
) -> dict[str, set[str]]:
    columns_by_table = defaultdict(set)
    matches = find_identifier_columns(
        metadata.columns, metadata.catalog, metadata.schema, layout
    )
    for table, column in matches.distinct().collect():
        columns_by_table[table].add(column)
    return columns_by_table


def _try_read_table(database: Database, table: str, layout: Layout) -> DataFrame | None:
    try:
        return database.read(table)
    except SPARK_ERRORS as error:
        if layout.matching(database.declared_columns(table), *layout.id_columns):
            raise SourceError(f"Source {table} can't be read.") from error
        return None


def _read_metadata_source(
    database: Database, table: str, expected_columns: set[str], layout: Layout
) -> DataFrame:
    try:
        df = database.read(table)
        # Force a file read so that a corrupt table fails fast, with its name in the error.
        df.isEmpty()
    except SPARK_ERRORS as error:
        raise SourceError(f"Source {table} can't be read.") from error
    for column in sorted(expected_columns):
        if not layout.matching(df.columns, column):
            raise SourceError(
                f"Table {table} lacks the column {column} that the metadata lists."
            )
    matched_columns = layout.matching(df.columns, *expected_columns)
    return df.drop(
        *set(layout.matching(df.columns, *layout.id_columns)) - set(matched_columns)
    )
