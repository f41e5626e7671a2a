"""Helpers for comparing Spark results with DuckDB and building small test inputs."""

from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true

from claimcloak.operators.frames import literal_frame
from claimcloak.sources.warehouse import SCHEMAS, table_path
from claimcloak.sql import COMMON_SQL_PATH, load_statement
from tests.warehouses import build_arrow_schema

RECORD_SCHEMA = "tin string, bene_id bigint, clm_id bigint"


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the warehouse tables registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(statement))


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement with the shared CTEs in scope and return its rows as tuples."""
    result = run_sql(
        data_dir, f"{COMMON_SQL_PATH.read_text()} SELECT * FROM ({statement})"
    )
    return [tuple(row.values()) for row in result.to_pylist()]


def assert_matches_sql(
    spark: SparkSession, query: Callable, data_dir: str, *, ordered: bool = False
) -> None:
    """Assert that a Spark query and its reference SQL return the same columns, types and rows."""
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, load_statement(query))
    assert _normalize_fields(actual.schema) == _normalize_fields(expected.schema)
    actual_rows = _to_hashable(actual.to_pylist())
    expected_rows = _to_hashable(expected.to_pylist())
    unexpected = list(Counter(actual_rows) - Counter(expected_rows))
    missing = list(Counter(expected_rows) - Counter(actual_rows))
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:5]}, missing {missing[:5]}"
    assert not ordered or actual_rows == expected_rows, "the rows are in another order"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples, nulls last."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_records_df(
    spark: SparkSession, bene_ids_by_tin: dict[str, Iterable[int | None]]
) -> DataFrame:
    """Build records with one claim per beneficiary, reusing `bene_id` as `clm_id`."""
    rows = [
        (tin, bene_id, bene_id)
        for tin, bene_ids in bene_ids_by_tin.items()
        for bene_id in bene_ids
    ]
    return literal_frame(spark, rows, RECORD_SCHEMA)


def make_table_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with a warehouse table's schema; omitted fields are null."""
    columns = build_arrow_schema(table).names
    return literal_frame(
        spark, [tuple(map(row.get, columns)) for row in rows], SCHEMAS[table]
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `DataFrame.explain` as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return the DataFrame with a filter that raises an error when evaluated."""
    return df.where(assert_true(F.hash("*").cast("string") == "never").isNull())


def _normalize_fields(fields: Iterable[pa.Field]) -> list:
    """Return names and types, ignoring nullability and list item names, which may safely differ."""

    def normalize_type(data_type: pa.DataType):
        if pa.types.is_list(data_type):
            return [normalize_type(data_type.value_type)]
        return (
            _normalize_fields(data_type)
            if pa.types.is_struct(data_type)
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in fields]


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return value
