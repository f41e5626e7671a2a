"""List, read and safely replace the tables in a catalog database."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from typing import Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimcloak.concurrency import map_concurrently
from claimcloak.errors import ReleaseError
from claimcloak.functions.names import quoted
from claimcloak.sinks.filesystem import qualify_path

PROPERTY_PREFIX = "claimcloak."
DRAFT_SUFFIX = "__claimcloak_draft"
WORK_SUFFIX = "__claimcloak_work"


class Database:
    """A database in the session's catalog, named `database` or `catalog.database`.

    Saved tables are managed: the catalog owns their files and deletes them with the table. New
    rows go to a staging table, which is swapped in only once the write completes. As a result,
    partial writes are never visible, a table can be rebuilt from itself, and neither replacing
    nor dropping leaves a readable copy. Concurrent writes to the same table are not supported.

    Args:
        spark: The session whose catalog contains the database.
        name: The database name.
        table_format: The data source for new tables, such as `orc`. Defaults to the catalog's.
    """

    def __init__(
        self, spark: SparkSession, name: str, table_format: str | None = None
    ) -> None:
        if table_format is not None and not re.fullmatch(r"[\w.]+", table_format):
            raise ReleaseError(f"{table_format!r} is not the name of a table format.")
        self.spark = spark
        self.name = name
        self.table_format = table_format

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        location: str,
        table_format: str | None = None,
    ) -> Self:
        """Return the database, creating it at `location` if it doesn't exist."""
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": name, "location": qualify_path(spark, location)},
        )
        return cls(spark, name, table_format)

    @cached_property
    def location(self) -> str:
        """The database's storage location, as registered in the catalog."""
        return unquote(self.spark.catalog.getDatabase(self.name).locationUri)

    def qualified(self, table: str) -> str:
        """Return the fully qualified, quoted table name."""
        return f"{self.name}.{quoted(table)}"

    def table_names(self) -> list[str]:
        """Return the sorted table and view names, excluding temporary views."""
        tables_df = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", {"name": self.name}
        )
        return sorted(
            row.tableName for row in tables_df.collect() if not row.isTemporary
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables keyed by name. Only schemas are resolved; no data is read."""
        names = self.table_names()
        return dict(
            zip(names, map_concurrently(self.spark, self.read, names), strict=True)
        )

    def declared_columns(self, table: str) -> list[str]:
        """Return the column names from the catalog, even for a view that can't be resolved."""
        return [row[0] for row in self._sql("SHOW COLUMNS IN {}", table).collect()]

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Return the table as a DataFrame, valid until the table is replaced or dropped."""
        return self.spark.table(self.qualified(table))

    def attach(self, paths: Mapping[str, str]) -> None:
        """Register existing Parquet data as external tables. Dropping them keeps their files."""

        def register_table(table: str) -> None:
            location = qualify_path(self.spark, paths[table])
            self.spark.catalog.createTable(
                self.qualified(table), path=location, source="parquet"
            )

        map_concurrently(self.spark, register_table, paths)

    def drop(self, table: str) -> None:
        """Drop the table, if it exists, and any staging or work table from an interrupted run."""
        for name in (table + WORK_SUFFIX, table + DRAFT_SUFFIX, table):
            self._drop(name)

    def create_empty(
        self, table: str, schema: StructType, layout: str = "", **properties: str
    ) -> None:
        """Create an empty table; `layout` holds any partitioning or bucketing clauses."""
        using = f"USING {self.table_format}" if self.table_format else ""
        props = _properties_clause(properties) if properties else ""
        columns = schema.toNullable().toDDL()
        self._sql(
            f"CREATE TABLE {{}} ({columns}) {using} {layout} {props}",
            table,
            **properties,
        )

    def create_table(self, table: str, rows: DataFrame) -> DataFrame:
        """Write rows to a new table and return it. Raise `ReleaseError` if it already exists."""
        if self.has(table):
            raise ReleaseError(f"Table {self.name}.{table} already exists.")
        return self.replace(table, rows)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        *,
        check: Callable[[DataFrame], None] | None = None,
        **properties: str | None,
    ) -> DataFrame:
        """Replace the table's data, schema and format, and return the saved table.

        Args:
            table: The table to create or replace.
            rows: The data to write.
            check: Validates the staged rows before the swap. If it raises, nothing changes.
            properties: Table properties to set, such as the `input_version` that the table was
                built from; see `is_built_from`.
        """
        staging_table = table + DRAFT_SUFFIX
        props = {name: value for name, value in properties.items() if value is not None}
        props["version"] = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex}"
        self._settle_draft(table)
        try:
            self._fill(staging_table, rows)
            if check is not None:
                check(self.read(staging_table))
        except Exception:
            self._drop(staging_table)
            raise
        # The version marks the staging table as complete. Once set, `recover` can finish the swap.
        self._sql(
            f"ALTER TABLE {{}} SET {_properties_clause(props)}", staging_table, **props
        )
        self._promote_draft(table)
        return self.read(table)

    def replace_each(
        self, dfs_by_table: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        items = dfs_by_table.items()
        saved_dfs = map_concurrently(
            self.spark, lambda item: self.replace(*item), items
        )
        return dict(zip(dfs_by_table, saved_dfs, strict=True))

    def recover(self, table: str) -> None:
        """Finish an interrupted replacement if it was fully staged; otherwise roll it back."""
        self._settle_draft(table)
        self._drop(table + WORK_SUFFIX)

    @contextmanager
    def working_copy(self, table: str, rows: DataFrame) -> Iterator[DataFrame]:
        """Materialize rows exactly once in a work table that is dropped when the context exits."""
        work_table = table + WORK_SUFFIX
        self._drop(work_table)
        try:
            self._fill(work_table, rows)
            yield self.read(work_table)
        finally:
            self._drop(work_table)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to an existing table, matching columns by name, and return the table."""
        rows.select(*map(quoted, self.read(table).columns)).write.insertInto(
            self.qualified(table)
        )
        return self.read(table)

    def version(self, table: str) -> str | None:
        """Return the table's version ID, or None if the table is missing or unversioned."""
        return self.properties(table).get("version")

    def input_version(self, table: str) -> str | None:
        """Return the version of the input that this table was built from, if recorded."""
        return self.properties(table).get("input_version")

    def is_built_from(self, table: str, input_table: str) -> bool:
        """Return whether the table exists and was built from the current version of its input."""
        current_version = self.version(input_table)
        return (
            current_version is not None and self.input_version(table) == current_version
        )

    def properties(self, table: str) -> dict[str, str]:
        """Return the table's claimcloak properties, or an empty dict if it doesn't exist."""
        if not self.has(table):
            return {}
        return {
            row.key.removeprefix(PROPERTY_PREFIX): row.value
            for row in self._sql("SHOW TBLPROPERTIES {}", table).collect()
            if row.key.startswith(PROPERTY_PREFIX)
        }

    def details(self, table: str) -> dict[str, str]:
        """Return catalog metadata for an existing table, such as its `Type` and `Provider`."""
        return {
            row[0]: row[1] for row in self._sql("DESCRIBE EXTENDED {}", table).collect()
        }

    def remember(self, name: str, value: str) -> None:
        """Set a database property in a single catalog operation."""
        # The catalog lists all properties on one line, so hex-encode values for safe parsing.
        self.spark.sql(
            f"ALTER DATABASE IDENTIFIER(:name) SET PROPERTIES ('{PROPERTY_PREFIX}{name}' = :text)",
            {"name": self.name, "text": value.encode().hex()},
        )

    def recall(self, name: str) -> str | None:
        """Return a database property set by `remember`, or None if it is unset."""
        metadata_df = self.spark.sql(
            "DESCRIBE DATABASE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        )
        raw_properties = dict(metadata_df.collect()).get("Properties", "")
        match = re.search(
            rf"\({re.escape(PROPERTY_PREFIX + name)},([0-9a-f]*)\)", raw_properties
        )
        return bytes.fromhex(match[1]).decode() if match else None

    def _fill(self, table: str, rows: DataFrame) -> None:
        """Create the table before inserting, so the catalog owns even partially written files."""
        self.create_empty(table, rows.schema)
        rows.write.insertInto(self.qualified(table))

    def _settle_draft(self, table: str) -> None:
        staging_table = table + DRAFT_SUFFIX
        if not self.has(staging_table):
            return
        if self.version(staging_table):
            self._promote_draft(table)
        else:
            self._drop(staging_table)

    def _promote_draft(self, table: str) -> None:
        self._drop(table)
        self._sql(f"ALTER TABLE {{}} RENAME TO {quoted(table)}", table + DRAFT_SUFFIX)

    def _drop(self, table: str) -> None:
        if self.has(table):
            self._sql("DROP TABLE {} PURGE", table)

    def _sql(self, statement: str, table: str, /, **values: str) -> DataFrame:
        """Run a SQL statement, binding the table name to its first `{}` placeholder."""
        statement = statement.replace("{}", "IDENTIFIER(:table_name)", 1)
        return self.spark.sql(
            statement, {**values, "table_name": self.qualified(table)}
        )


def _properties_clause(properties: Mapping[str, str]) -> str:
    pairs = ", ".join(f"'{PROPERTY_PREFIX}{name}' = :{name}" for name in properties)
    return f"TBLPROPERTIES ({pairs})"
