"""Reconcile restricted tables in the catalog with the data still readable from storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimcloak.concurrency import map_concurrently
from claimcloak.operators.frames import literal_frame
from claimcloak.sinks.database import DRAFT_SUFFIX, WORK_SUFFIX, Database
from claimcloak.sinks.filesystem import list_child_names

INVENTORY_SCHEMA = "table_name string, table_rows bigint, stored_rows bigint, managed boolean, table_format string"
FILE_FORMATS = ("parquet", "orc")
# Suffix of the directory that holds all versions of a table saved as external.
VERSIONS_SUFFIX = ".versions"


def build_inventory(database: Database, tables: Sequence[str]) -> DataFrame:
    """Eagerly collect row counts and metadata for the tables, including any that don't exist.

    Returns:
        One row per `table_name` with its `table_rows` and `stored_rows`. The latter covers all
        Parquet and ORC files of the table, its staging and work tables and its earlier versions,
        so any excess indicates a stale copy. `managed` and `table_format` are null if the table
        is empty or missing.
    """
    subdirs = list_child_names(database.spark, database.location)

    def collect_table_stats(table: str) -> tuple:
        names = {
            table + suffix
            for suffix in ("", DRAFT_SUFFIX, WORK_SUFFIX, VERSIONS_SUFFIX)
        }
        stored_rows = sum(
            _count_stored_rows(database, name) for name in subdirs if name in names
        )
        table_rows = database.read(table).count() if database.has(table) else 0
        if not table_rows:
            return table, 0, stored_rows, None, None
        details = database.details(table)
        is_managed = details["Type"] == "MANAGED"
        table_format = details["Provider"].lower()
        return table, table_rows, stored_rows, is_managed, table_format

    table_stats = map_concurrently(database.spark, collect_table_stats, tables)
    return literal_frame(database.spark, table_stats, INVENTORY_SCHEMA)


def _count_stored_rows(database: Database, subdir: str) -> int:
    return sum(
        database.spark.read.load(
            f"{database.location}/{subdir}",
            file_format,
            "tin string",
            recursiveFileLookup=True,
            pathGlobFilter=f"*.{file_format}",
        ).count()
        for file_format in FILE_FORMATS
    )
