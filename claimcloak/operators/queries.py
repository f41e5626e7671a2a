"""Individual release steps run on a directory of warehouse tables; see `claimcloak.trial`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from claimcloak import trial
from claimcloak.functions.portable_token import python_token
from claimcloak.functions.tokens import Tokenizer
from claimcloak.operators import ranking, tokenize
from claimcloak.operators.counts import count_people_and_claims
from claimcloak.policy import DEFAULT_POLICY
from claimcloak.sinks.scratch import cached, materialize
from claimcloak.sources.warehouse import read_records


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct patient and claim counts for each identifier."""
    return count_people_and_claims(read_records(spark, data_dir))


def suppress_small_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identifiers with more than ten patients, including sentinels."""
    return distinct_counts(spark, data_dir).where(DEFAULT_POLICY.is_large())


def exclude_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all identifiers except the all-zero sentinel, regardless of patient count."""
    return distinct_counts(spark, data_dir).where(~DEFAULT_POLICY.is_sentinel())


def add_token_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsuppressed identifiers with a blank token column."""
    return trial.id_list(spark, data_dir)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the identifiers remaining after suppression."""
    return trial.id_list(spark, data_dir).agg(count("*").alias("total_records"))


def sort_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort unsuppressed identifiers by descending patient count."""
    return ranking.by_volume(trial.id_list(spark, data_dir))


def sort_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort unsuppressed identifiers in ascending order."""
    return trial.id_list(spark, data_dir).orderBy("tin")


def rank_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and sort unsuppressed identifiers by descending patient count; ties share a rank."""
    id_list = trial.id_list(spark, data_dir).drop("vtin")
    return ranking.by_volume(ranking.with_rank(id_list, "cnt_bene_id", "volume_rank"))


def pseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize unsuppressed identifiers with the built-in tokenizer."""
    return trial.token_list(spark, data_dir)


def tokenize_with_supplied_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize unsuppressed identifiers with a Python function; the token is null if it raises."""
    tokenizer = Tokenizer(trial.OTHER_KEY, modulus=10**12, function=python_token)
    return tokenize.with_tokens(trial.id_list(spark, data_dir), tokenizer)


def split_by_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each unsuppressed identifier has a token."""
    has_token = col("vtin").isNotNull().alias("has_token")
    return trial.token_list(spark, data_dir).select("tin", has_token)


def token_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restricted identifier-to-token mapping, sorted by identifier."""
    return tokenize.build_crosswalk(trial.token_list(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five crosswalk rows for manual inspection."""
    return token_crosswalk(spark, data_dir).limit(tokenize.EXAMPLE_ROWS)


def top_tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tokenized identifiers by patient count."""
    return tokenize.get_top_tokenized(trial.token_list(spark, data_dir))


def token_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of unsuppressed identifiers that were tokenized."""
    return tokenize.coverage(trial.token_list(spark, data_dir)).select("success_pct")


def cached_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the tokens, check for collisions and compute coverage, then unpersist them."""
    with cached(trial.token_list(spark, data_dir)) as tokens:
        tokenize.require_unique_tokens(tokens)
        return materialize(tokenize.coverage(tokens).drop("success_pct"), "coverage")
