"""Trial runs of the release on a directory of warehouse tables; see `claimcloak.trial`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from claimcloak import trial
from claimcloak.functions.periods import start_of_day
from claimcloak.operators import tokenize
from claimcloak.operators.frames import union_all
from claimcloak.plans import id_list, publication, release, service_payments, token_list
from claimcloak.plans.tables import (
    ID_LIST_TABLE,
    RELEASE_TABLES,
    SUMMARY_TABLE,
    TOKEN_LIST_TABLE,
)
from claimcloak.reporting import SILENT_REPORTER
from claimcloak.sinks.database import Database
from claimcloak.sinks.inventory import build_inventory
from claimcloak.sinks.scratch import cached, materialize, new_scratch_path
from claimcloak.sources.warehouse import (
    CLAIM_TABLES,
    DATA_YEAR,
    read_sources,
    read_table,
)


def count_per_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the restricted, unsuppressed beneficiary and claim counts per identifier."""
    summary_df = id_list.summarize_sources(read_sources(spark, data_dir))
    return trial.create_empty_database(spark).replace(SUMMARY_TABLE, summary_df)


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the per-identifier summary table if it doesn't already exist."""
    summary_df = id_list.summarize_sources(read_sources(spark, data_dir))
    return trial.create_empty_database(spark).create_table(SUMMARY_TABLE, summary_df)


def build_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage one and return the saved list of identifiers with more than ten beneficiaries."""
    claims = trial.create_claims_database(spark, data_dir)
    output = trial.create_empty_database(spark)
    reporter = trial.REPORTER.get()
    return id_list.build_id_list(
        claims, output, dry_run=False, reporter=reporter
    ).id_list


def build_token_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage two and return the saved list, with a token for each well-formed identifier."""
    output = trial.create_id_list_database(spark, data_dir)
    reporter = trial.REPORTER.get()
    result = token_list.build_token_list(
        output, trial.FIXTURE_KEY, dry_run=False, reporter=reporter
    )
    return result.token_list


def run_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both stages and return every identifier with its counts, token and release outcome."""
    claims = trial.create_claims_database(spark, data_dir)
    output = trial.create_empty_database(spark)
    reporter = trial.REPORTER.get()
    result = release.run_release(
        claims, output, trial.FIXTURE_KEY, dry_run=False, reporter=reporter
    )
    return result.outcomes()


def dry_run_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count each output table would have, without writing any of them."""
    claims = trial.create_claims_database(spark, data_dir, CLAIM_TABLES)
    result = release.run_release(
        claims, trial.create_empty_database(spark), trial.FIXTURE_KEY, dry_run=True
    )
    return result.table_sizes()


def dry_run_token_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview stage two's first rows and tokenised examples without writing the token table."""
    output = trial.create_id_list_database(spark, data_dir)
    reporter = trial.REPORTER.get()
    result = token_list.build_token_list(
        output, trial.FIXTURE_KEY, dry_run=True, reporter=reporter
    )
    return tokenize.preview(result.token_list)


def publish_public_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the public-use file and return the rows read back from storage."""
    tokens_df = trial.create_token_list_database(spark, data_dir).read(TOKEN_LIST_TABLE)
    return publication.publish(tokens_df, new_scratch_path(spark, "public-file"))


def token_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save tokenised and failed rows separately, and return the failures with their reasons."""
    return token_list.save_tokenized_and_failed(
        trial.token_list(spark, data_dir), trial.create_empty_database(spark)
    )


def token_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token coverage metrics for both the computed list and the saved table."""
    with cached(trial.token_list(spark, data_dir)) as tokens_df:
        computed_coverage_df = materialize(tokenize.coverage(tokens_df), "coverage")
        saved_coverage_df = tokenize.coverage(
            trial.create_empty_database(spark).replace(TOKEN_LIST_TABLE, tokens_df)
        )
    return union_all(
        coverage_df.select(lit(label).alias("measured_on"), "*")
        for label, coverage_df in (
            ("computed", computed_coverage_df),
            ("saved", saved_coverage_df),
        )
    )


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a release, drop its unsuppressed summary, and return each remaining table's row count."""
    claims = trial.create_claims_database(spark, data_dir, CLAIM_TABLES)
    output = trial.create_empty_database(spark)
    release.run_release(
        claims, output, trial.FIXTURE_KEY, dry_run=False, reporter=SILENT_REPORTER
    )
    output.drop(SUMMARY_TABLE)
    return union_all(
        df.agg(lit(table_name).alias("table_name"), count("*").alias("total_records"))
        for table_name, df in output.tables().items()
    )


def managed_release_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage inventory after each phase: first release, overwrite as ORC, and purge."""
    claims = trial.create_claims_database(spark, data_dir, CLAIM_TABLES)
    output = trial.create_empty_database(spark)

    def snapshot_inventory(phase: str) -> DataFrame:
        return build_inventory(output, RELEASE_TABLES).select(
            lit(phase).alias("phase"), "*"
        )

    loaded_before_cutoff = col("load_ts") < start_of_day(date(DATA_YEAR + 1, 1, 1))
    release.run_release(
        claims,
        output,
        trial.FIXTURE_KEY,
        dry_run=False,
        where=loaded_before_cutoff,
        reporter=SILENT_REPORTER,
    )
    initial_inventory_df = snapshot_inventory("first")
    orc_output = Database(spark, output.name, table_format="orc")
    release.run_release(
        claims, orc_output, trial.FIXTURE_KEY, dry_run=False, reporter=SILENT_REPORTER
    )
    replaced_inventory_df = snapshot_inventory("replaced")
    output.drop(SUMMARY_TABLE)
    output.drop(ID_LIST_TABLE)
    return union_all(
        [initial_inventory_df, replaced_inventory_df, snapshot_inventory("purged")]
    )


def publish_service_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish utilisation and payments per token and service, and return the rows read back."""
    lines_df = read_table(spark, data_dir, "carrier_lines")
    folder = new_scratch_path(spark, "payments")
    return service_payments.publish_payments(lines_df, trial.TOKENIZER, folder)
