"""Trial runs of the key holder's jobs on a folder of warehouse tables; see `claimcloak.trial`."""

from pyspark.sql import DataFrame, SparkSession

from claimcloak import trial
from claimcloak.custody import extracts, keys, registry
from claimcloak.functions.tokens import FULL_MODULUS, Tokenizer
from claimcloak.sinks.scratch import materialize, new_scratch_path
from claimcloak.sources.warehouse import read_records, read_sources, read_table

CANDIDATE_MODULI = (10**3, 10**6, 10**9, 10**12, FULL_MODULUS)


def token_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed identifiers whose tokens would collide under each candidate modulus."""
    return keys.count_collisions_by_modulus(
        trial.id_list(spark, data_dir), trial.FIXTURE_KEY, CANDIDATE_MODULI
    )


def rotate_token_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a release, rotate its key, and return the bridge table mapping old tokens to new."""
    database = trial.create_token_list_database(spark, data_dir)
    return keys.rotate_key(database, trial.TOKENIZER, Tokenizer(trial.OTHER_KEY))


def export_recipient_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a token list covering each state's residents, with a separate key per state agency."""
    records = read_records(spark, data_dir)
    members = read_table(spark, data_dir, "members")
    folder = new_scratch_path(spark, "recipients")
    return extracts.write_state_releases(records, members, trial.TOKENIZER, folder)


def tokenize_claim_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all claim rows with identifiers replaced by released tokens."""
    tokens = materialize(
        trial.token_list(spark, data_dir).select("tin", "vtin"), "tokens"
    )
    folder = new_scratch_path(spark, "extract")
    return extracts.write_claim_extract(read_sources(spark, data_dir), tokens, folder)


def upsert_token_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each service year's token list into the registry and return the registry."""
    records = read_records(spark, data_dir, "clm_thru_dt")
    return registry.backfill_registry(
        trial.create_empty_database(spark), records, trial.TOKENIZER
    )
