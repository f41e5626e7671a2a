"""The standard claims warehouse, stored as a directory with one `<table>.parquet` per table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from claimcloak.sinks.filesystem import list_child_names
from claimcloak.sources.discovery import Source, find_sources
from claimcloak.sources.records import union_records

DATA_YEAR = 2025
CLAIM_TABLES = ("carrier_lines", "facility_claims", "clinic_claims")
REGISTRY_TABLES = ("members", "providers", "enrollments")

SCHEMAS = {
    "carrier_lines": (
        "clm_id bigint, line_num int, bene_id bigint, tax_num string, npi bigint, "
        "service_cd string, clm_thru_dt date, pmt_amt decimal(12,2), load_ts timestamp_ntz"
    ),
    "facility_claims": (
        "bene_id bigint, clm_id bigint, clm_thru_dt date, npi bigint, pmt_amt decimal(12,2), "
        "remarks string, owng_prvdr_tin_num string, load_ts timestamp_ntz"
    ),
    "clinic_claims": (
        "tax_num string, owng_prvdr_tin_num string, bene_id bigint, clm_id bigint, npi bigint, "
        "clm_thru_dt date, pmt_amt decimal(12,2), load_ts timestamp_ntz"
    ),
    "archive_claims": "clm_id bigint, bene_id bigint, tax_num decimal(11,0), clm_thru_dt date",
    "claim_adjustments": (
        "adj_id bigint, action_cd string, clm_id bigint, line_num int, bene_id bigint, "
        "new_tax_num string, pmt_amt decimal(12,2), adj_ts timestamp_ntz, load_ts timestamp_ntz"
    ),
    "landing_lines": "file_name string, line_no bigint, raw_line string",
    "members": "bene_id bigint, segment string, state_cd string, county_cd string",
    "member_links": "old_bene_id bigint, new_bene_id bigint",
    "providers": "npi bigint, prvdr_name string, specialty string, state_cd string",
    "enrollments": "npi bigint, ein string, begin_dt date, end_dt date",
    "catalog_columns": (
        "table_catalog string, table_schema string, table_name string, column_name string, "
        "data_type string"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the names of all tables in the directory, including non-standard ones."""
    names = list_child_names(spark, data_dir)
    return [
        name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
    ]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables with schemas inferred from their files, for jobs that inspect schemas."""
    return {table: spark.read.parquet(table_path(data_dir, table)) for table in tables}


def read_sources(spark: SparkSession, data_dir: str) -> list[Source]:
    """Read the three current claim tables as sources with their identifier columns."""
    return find_sources(
        {table: read_table(spark, data_dir, table) for table in CLAIM_TABLES}
    )


def read_records(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the records of the three current claim tables; see `union_records`."""
    return union_records(read_sources(spark, data_dir), *extra_cols)
