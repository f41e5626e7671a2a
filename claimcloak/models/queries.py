"""Train and apply models on a directory of warehouse tables; see `claimcloak.trial`."""

from pyspark.sql import DataFrame, SparkSession

from claimcloak import trial
from claimcloak.models import (
    affiliation,
    listing,
    placeholders,
    practice_types,
    specialty,
)
from claimcloak.sinks.scratch import new_scratch_path
from claimcloak.sources.warehouse import (
    DATA_YEAR,
    read_records,
    read_sources,
    read_table,
)


def predict_affiliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the affiliation probability of each provider-organisation pair in the claims."""
    enrollments = read_table(spark, data_dir, "enrollments")
    return affiliation.score_affiliations(read_sources(spark, data_dir), enrollments)


def predict_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each identifier's probability of being listed, training on the previous year."""
    records = read_records(spark, data_dir, "clm_thru_dt", "load_ts")
    model_dir = new_scratch_path(spark, "listing-model")
    listing.train_listing_model(records, DATA_YEAR - 1, model_dir)
    return listing.forecast(records, DATA_YEAR, model_dir)


def impute_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's registered specialty and the one predicted from their billing."""
    lines = read_table(spark, data_dir, "carrier_lines")
    return specialty.predict_specialties(
        lines, read_table(spark, data_dir, "providers")
    )


def cluster_practice_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listed billers into practice types by service mix."""
    lines = read_table(spark, data_dir, "carrier_lines")
    return practice_types.cluster_practices(lines, trial.create_empty_database(spark))


def detect_placeholder_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank identifiers above the size threshold by how much they resemble a shared placeholder."""
    return placeholders.rank_placeholders(
        read_records(spark, data_dir, "npi"),
        read_table(spark, data_dir, "members"),
        read_table(spark, data_dir, "providers"),
    )
