"""Data-quality reports on a directory of warehouse tables; see `claimcloak.trial`."""

from pyspark.sql import DataFrame, SparkSession

from claimcloak import trial
from claimcloak.quality import identifier_columns, people, provenance, remarks, repair
from claimcloak.sources.warehouse import (
    REGISTRY_TABLES,
    read_with_inferred_schema,
    read_records,
    read_sources,
    read_table,
)

TABLE_FLAGS = {
    "carrier_lines": "in_carrier",
    "facility_claims": "in_facility",
    "clinic_claims": "in_clinic",
}


def profile_identifier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, placeholder and malformed values in each identifier column."""
    return identifier_columns.profile_shapes(read_sources(spark, data_dir))


def find_identifier_columns_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect string columns outside the claim tables that hold identifiers under another name."""
    tables = read_with_inferred_schema(
        spark, data_dir, (*REGISTRY_TABLES, "claim_adjustments")
    )
    return identifier_columns.find_id_columns_by_content(
        tables, read_records(spark, data_dir)
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap of identifiers, people and claims across the claim tables."""
    return provenance.count_table_overlap(read_sources(spark, data_dir), TABLE_FLAGS)


def trace_identifier_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each identifier's source columns and flag those it needs to stay listed."""
    return provenance.trace_sources(read_sources(spark, data_dir))


def conflicting_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims recorded for more than one person."""
    return people.find_multi_person_claims(read_sources(spark, data_dir))


def verify_people_against_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each listed identifier stays listed when only known members are counted."""
    members = read_table(spark, data_dir, "members")
    return people.check_against_members(read_records(spark, data_dir), members)


def recount_linked_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each listed identifier stays listed after merging superseded member IDs."""
    member_links = read_table(spark, data_dir, "member_links")
    return people.recount_linked_people(read_records(spark, data_dir), member_links)


def repair_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the identifier list after normalising malformed variants of each identifier."""
    return repair.build_repaired_list(
        read_records(spark, data_dir), trial.create_empty_database(spark)
    )


def suggest_identifier_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for identifiers with one invalid character, based on shared providers."""
    return repair.suggest_corrections(read_records(spark, data_dir, "npi"))


def scan_remarks_for_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw identifiers in the free-text remarks of facility claims."""
    claims = read_table(spark, data_dir, "facility_claims")
    return remarks.count_identifier_mentions(claims, read_records(spark, data_dir))


def redact_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility claim remarks with all identifier-like values redacted."""
    return remarks.redacted_text(read_table(spark, data_dir, "facility_claims"))
