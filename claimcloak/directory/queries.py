"""Provider-directory jobs on a folder of warehouse tables; see `claimcloak.trial`."""

from pyspark.sql import DataFrame, SparkSession

from claimcloak import trial
from claimcloak.directory import affiliations, listings
from claimcloak.sinks.scratch import new_scratch_path
from claimcloak.sources.warehouse import read_records, read_table


def token_provider_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the token-provider pairs with more than ten beneficiaries."""
    records = read_records(spark, data_dir, "npi")
    providers = _read_providers(spark, data_dir)
    pairs = listings.build_provider_pairs(records, providers, trial.TOKENIZER)
    return trial.create_empty_database(spark).replace(listings.PAIRS_TABLE, pairs)


def primary_identifier_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's primary organisation by beneficiary count."""
    return listings.get_primary_organisations(read_records(spark, data_dir, "npi"))


def export_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document of providers per released organisation, and read them back."""
    records = read_records(spark, data_dir, "npi")
    providers = _read_providers(spark, data_dir)
    documents = listings.build_directory_documents(records, providers, trial.TOKENIZER)
    return listings.export_documents(documents, new_scratch_path(spark, "directory"))


def affiliation_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing spans for each provider-organisation pair."""
    return affiliations.build_billing_spans(
        read_records(spark, data_dir, "npi", "clm_thru_dt")
    )


def reconcile_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile enrollments with billing, labelling pairs covered, gaps, undeclared or unused."""
    records = read_records(spark, data_dir, "npi", "clm_thru_dt")
    return affiliations.reconcile_affiliations(
        records, read_table(spark, data_dir, "enrollments")
    )


def _read_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "providers")
