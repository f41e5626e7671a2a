"""Maintain a registry of all issued tokens and resolve tokens to identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    least,
    lit,
    when,
)

from claimcloak.functions.tokens import Tokenizer
from claimcloak.operators.counts import count_people
from claimcloak.operators.frames import empty_frame
from claimcloak.operators.tokenize import tokenized, with_tokens
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.database import Database
from claimcloak.sinks.scratch import materialize

REGISTRY_TABLE = "token_registry"
REGISTRY_SCHEMA = (
    "tin string, vtin string, first_year int, last_year int, cnt_bene_id bigint"
)


def read_registry(database: Database) -> DataFrame:
    """Read the registry table, or return an empty DataFrame if it doesn't exist yet."""
    if database.has(REGISTRY_TABLE):
        return database.read(REGISTRY_TABLE)
    return empty_frame(database.spark, REGISTRY_SCHEMA)


def merge_year(database: Database, token_list: DataFrame, year: int) -> DataFrame:
    """Upsert one year's token list into the registry table and return the updated registry.

    New identifiers are inserted, matched rows updated and unmatched rows retained. Issued tokens
    never change. The merge is idempotent, and years can be merged in any order.
    """
    # Recover first so that an interrupted table swap isn't mistaken for an empty registry.
    database.recover(REGISTRY_TABLE)
    updates = tokenized(token_list).select(
        "tin",
        col("vtin").alias("new_vtin"),
        col("cnt_bene_id").alias("new_cnt"),
        lit(year).alias("year"),
    )
    last_year = greatest("last_year", "year")
    latest_bene_count = when(col("year") == last_year, col("new_cnt")).otherwise(
        col("cnt_bene_id")
    )
    merged = (
        read_registry(database)
        .join(updates, "tin", "full")
        .select(
            "tin",
            coalesce("vtin", "new_vtin").alias("vtin"),
            least("first_year", "year").alias("first_year"),
            last_year.alias("last_year"),
            latest_bene_count.alias("cnt_bene_id"),
        )
    )
    return database.replace(REGISTRY_TABLE, merged)


def backfill_registry(
    database: Database,
    records: DataFrame,
    tokenizer: Tokenizer,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert each service year's token list, oldest first, from a single scan of the claims."""
    dated_records = records.dropna(subset="clm_thru_dt").withColumn(
        "year", F.year("clm_thru_dt")
    )
    yearly_counts = count_people(dated_records, "year").where(policy.is_listed())
    yearly_tokens = materialize(with_tokens(yearly_counts, tokenizer), "yearly-lists")
    for year in sorted(yearly_tokens.agg(collect_set("year")).first()[0]):
        merge_year(database, yearly_tokens.where(col("year") == year), year)
    return read_registry(database)


def resolve(
    requests: DataFrame, token_list: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Look up the identifier and beneficiary count for each distinct requested `vtin`.

    Both are null if the token was never released or maps to multiple identifiers. The lookup uses
    the saved token list rather than the key, so it can't reveal suppressed identifiers.
    """
    ids_by_token = (
        tokenized(token_list)
        .where(policy.is_listed())
        .groupBy("vtin")
        .agg(
            count("*").alias("owners"),
            F.max("tin").alias("tin"),
            F.max("cnt_bene_id").alias("cnt_bene_id"),
        )
    )
    unambiguous_tokens = ids_by_token.where(col("owners") == 1).drop("owners")
    request_counts = requests.groupBy("vtin").agg(count("*").alias("requests"))
    return request_counts.join(unambiguous_tokens, "vtin", "left")
