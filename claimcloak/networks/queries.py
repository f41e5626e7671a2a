"""Organisation network queries over a directory of warehouse tables; see `claimcloak.trial`."""

from pyspark.sql import DataFrame, SparkSession

from claimcloak import trial
from claimcloak.networks import care, ownership, shared_patients, successors
from claimcloak.sources.warehouse import read_records, read_table


def ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's ownership group and the group's total patient count."""
    clinic_claims = read_table(spark, data_dir, "clinic_claims")
    return ownership.build_ownership_groups(
        read_records(spark, data_dir), clinic_claims
    )


def ultimate_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's direct owner and the root of its ownership hierarchy."""
    return ownership.resolve_ultimate_owners(
        read_table(spark, data_dir, "clinic_claims")
    )


def shared_patient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of organisations that share more than ten patients."""
    return shared_patients.find_shared_patient_pairs(read_records(spark, data_dir))


def similar_patient_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of listed identifiers whose panels have a Jaccard similarity of at least 0.5."""
    return shared_patients.find_similar_panels(read_records(spark, data_dir))


def successor_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new identifiers of organisations that appear to have changed theirs."""
    return successors.find_successors(
        read_records(spark, data_dir, "npi", "clm_thru_dt")
    )


def care_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's local care network, used to pool suppressed organisations."""
    return care.build_care_networks(read_records(spark, data_dir))


def network_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pooled counts for suppressed organisations, with one token per network."""
    return care.build_pooled_release(care_networks(spark, data_dir), trial.TOKENIZER)
