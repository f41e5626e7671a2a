"""Discovery and ingestion queries over a directory of warehouse tables; see `claimcloak.trial`."""

from pyspark.sql import DataFrame, SparkSession

from claimcloak import trial
from claimcloak.sources import archive, landing, metadata
from claimcloak.sources.discovery import find_sources
from claimcloak.sources.records import unpivot_identifiers, register_records_view
from claimcloak.sources.warehouse import (
    CLAIM_TABLES,
    read_records,
    read_sources,
    read_table,
)

# Catalog and schema names of the yearly claims databases in the warehouse metadata.
CATALOG = "extracts"
PREVIOUS_DATABASE = "rif2024"
CURRENT_DATABASE = "rif2025"


def discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tax identifier columns in the current yearly database, by table."""
    columns = read_table(spark, data_dir, "catalog_columns")
    return metadata.find_identifier_columns(columns, CATALOG, CURRENT_DATABASE)


def validate_source_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each identifier column in the warehouse is usable in a release as is."""
    return metadata.check_source_schemas(read_table(spark, data_dir, "catalog_columns"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added, removed or retyped since the previous yearly database."""
    columns = read_table(spark, data_dir, "catalog_columns")
    return metadata.compare_databases(
        columns, CATALOG, PREVIOUS_DATABASE, CURRENT_DATABASE
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three columns required for a release from a catalog table."""
    database = trial.create_claims_database(spark, data_dir, ["carrier_lines"])
    return database.read("carrier_lines").select("tax_num", "bene_id", "clm_id")


def harmonize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all identifier columns into the common record schema, keeping null identifiers."""
    return unpivot_identifiers(read_sources(spark, data_dir), "bene_id", "clm_id")


def drop_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a non-null (possibly empty) TIN, with their source table and column."""
    lineage = ["table_name", "column_name"]
    return read_records(spark, data_dir, *lineage).select(
        *lineage, "tin", "bene_id", "clm_id"
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all current claim tables, keeping duplicates."""
    return read_records(spark, data_dir)


def stack_claim_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the unioned claim records as the temp view `temp_tin_records` and return it."""
    return register_records_view(read_records(spark, data_dir))


def pool_archive_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the TIN list from current claims and archived claims with numeric identifiers."""
    id_columns = {"archive_claims": ["tax_num"]}
    inputs = {
        table: read_table(spark, data_dir, table)
        for table in (*CLAIM_TABLES, *id_columns)
    }
    tables = archive.convert_numeric_ids(
        inputs, id_columns, trial.create_empty_database(spark)
    )
    return archive.build_list_with_archives(find_sources(tables), archives=id_columns)


def load_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files and return each data line, either parsed or with a reject reason."""
    lines = read_table(spark, data_dir, "landing_lines")
    return landing.load_lines(lines, trial.create_empty_database(spark))
