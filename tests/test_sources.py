"""Test source discovery, archive conversion and landing file ingestion. All identifiers are synthetic."""

import pytest

from claimcloak.errors import SourceError
from claimcloak.operators.frames import literal_frame
from claimcloak.sources import landing, queries
from claimcloak.sources.archive import convert_numeric_ids
from claimcloak.sources.discovery import Layout, describe_sources, find_sources
from claimcloak.sources.records import union_records
from claimcloak.sources.warehouse import SCHEMAS
from tests.support import collect_sorted_rows

BASE_SCHEMA = "tax_num string, bene_id bigint, clm_id bigint"


def test_column_matching_is_case_sensitive_by_default(spark):
    tables = {"loud": literal_frame(spark, [("1", 2, 3)], BASE_SCHEMA.upper())}
    assert find_sources(tables) == []
    sources = find_sources(tables, Layout(match_case=False))
    assert describe_sources(sources) == "loud.TAX_NUM"
    assert collect_sorted_rows(union_records(sources)) == [("1", 2, 3)]


def test_layout_takes_precedence_over_standard_column_names(spark):
    schema = f"{BASE_SCHEMA}, member bigint, tin string, table_name string"
    tables = {"t": literal_frame(spark, [("1", 2, 3, 4, "other", "other")], schema)}
    records_df = union_records(
        find_sources(tables, Layout(person_column="member")), "table_name"
    )
    assert collect_sorted_rows(records_df) == [("1", 4, 3, "t")]


def test_discovery_supports_views_and_partitioned_varchar_tables(spark, database):
    table = database.qualified("lines")
    view = database.qualified("lines_again")
    spark.sql(
        f"CREATE TABLE {table} (tax_num varchar(9), bene_id int, clm_id bigint) "
        "USING parquet PARTITIONED BY (clm_id)"
    )
    spark.sql(f"INSERT INTO {table} VALUES ('007', 1, 2)")
    spark.sql(f"CREATE VIEW {view} AS SELECT * FROM {table}")
    records_df = union_records(find_sources(database.tables()))
    assert (
        collect_sorted_rows(database.replace("records", records_df))
        == [("007", 1, 2)] * 2
    )


def test_database_tables_excludes_temporary_views(spark, database):
    literal_frame(spark, [], BASE_SCHEMA).createOrReplaceTempView("stray_view")
    assert database.tables() == {}


@pytest.mark.parametrize(
    ("schema", "message"),
    [
        ("tax_num string, clm_id bigint", "odd .* no column bene_id"),
        ("tax_num string, bene_id bigint", "odd .* no column clm_id"),
        ("tax_num bigint, bene_id bigint, clm_id bigint", "odd.tax_num is bigint"),
        (
            BASE_SCHEMA.replace("string", "string collate UTF8_LCASE"),
            "odd.tax_num .* not plain text",
        ),
        (
            "tax_num string, bene_id string, clm_id bigint",
            "bene_id is string in odd but",
        ),
    ],
)
def test_invalid_source_schema_raises_error_with_table_name(spark, schema, message):
    tables = {
        "odd": literal_frame(spark, [], schema),
        "plain": literal_frame(spark, [], BASE_SCHEMA),
    }
    with pytest.raises(SourceError, match=message):
        find_sources(tables)


def test_union_records_requires_at_least_one_source():
    with pytest.raises(ValueError):
        union_records([])


def test_discovered_columns_are_sorted_by_name(spark, sample_dir):
    columns = queries.discover_columns(spark, sample_dir).collect()
    assert columns and columns == sorted(columns)


def test_numeric_ids_are_zero_padded_or_quarantined_without_truncation(spark, database):
    numeric_ids = [123.0, 999999999.0, 1000000000.0, -1.0, 1.5, float("inf"), None]
    rows = [(tin, person_id, person_id) for person_id, tin in enumerate(numeric_ids)]
    tables = {
        "old": literal_frame(spark, rows, BASE_SCHEMA.replace("string", "double"))
    }
    converted_tables = convert_numeric_ids(tables, {"old": ["tax_num"]}, database)
    records_df = union_records(find_sources(converted_tables))
    assert collect_sorted_rows(records_df) == [("000000123", 0, 0), ("999999999", 1, 1)]
    assert collect_sorted_rows(database.read("old_quarantine")) == sorted(rows[2:6])


def test_convert_numeric_ids_rejects_string_columns(spark, database):
    with pytest.raises(SourceError, match="never padded"):
        convert_numeric_ids(
            {"t": literal_frame(spark, [], BASE_SCHEMA)}, {"t": ["tax_num"]}, database
        )


def test_load_lines_is_idempotent_and_quarantines_raw_rejected_lines(spark, database):
    def make_landing_df(*file_names):
        lines = ["TAX_NUM|bene_id|clm_id", "000000001|5|6", "000000001|5|6", "cut|off"]
        rows = [
            (name, line_num, line)
            for name in file_names
            for line_num, line in enumerate(lines, 1)
        ]
        return literal_frame(spark, rows, SCHEMAS["landing_lines"])

    assert landing.load_lines(make_landing_df("a"), database).count() == 3
    database.drop(landing.QUARANTINE_TABLE)
    assert landing.load_lines(make_landing_df("a"), database).count() == 3
    assert landing.load_lines(make_landing_df("a", "b"), database).count() == 6

    rejected_rows = [(name, 4, "cut|off", "field_count") for name in "ab"]
    assert collect_sorted_rows(database.read(landing.QUARANTINE_TABLE)) == rejected_rows
    assert (
        collect_sorted_rows(union_records(find_sources(database.tables())))
        == [("000000001", 5, 6)] * 4
    )
