"""Build directory entries, applying the suppression threshold per provider-organisation pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    sort_array,
    struct,
    try_divide,
    when,
)

from claimcloak.functions.tokens import Tokenizer
from claimcloak.operators.counts import (
    count_people,
    count_people_and_claims,
    with_rollup_rows,
)
from claimcloak.operators.joins import lookup_join
from claimcloak.operators.tokenize import tokenized, with_tokens
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.scratch import materialize
from claimcloak.sinks.versions import VersionedFolder

PAIRS_TABLE = "vtin_provider_pairs"
DIRECTORY_SCHEMA = (
    "vtin string, cnt_bene_id bigint, "
    "provider_list array<struct<npi: bigint, prvdr_name: string, cnt_bene_id: bigint>>"
)


def build_provider_pairs(
    records: DataFrame,
    providers: DataFrame,
    tokenizer: Tokenizer,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return publishable token-provider pairs, enriched with the provider's specialty and state."""
    provider_records = records.where(col("npi").isNotNull())
    pairs = count_people_and_claims(provider_records, "npi").where(policy.is_listed())
    provider_details = providers.select("npi", "specialty", "state_cd")
    enriched_pairs = lookup_join(
        pairs, provider_details, "npi", "left", costly_rows=True
    )
    return tokenized(with_tokens(enriched_pairs, tokenizer)).select(
        "vtin", "npi", "specialty", "state_cd", "cnt_bene_id", "cnt_clm_id"
    )


def get_primary_organisations(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each provider's top organisation by beneficiary count, if it passes the threshold.

    Ties are broken by highest claim count, then lowest identifier. `tins` counts all the provider's
    organisations, and `people_share` is the primary one's share of the provider's beneficiaries.
    """
    provider_records = records.where(policy.is_organisation() & col("npi").isNotNull())
    # Rollup rows (null `tin`) count each provider's beneficiaries across all organisations.
    counts = count_people_and_claims(
        with_rollup_rows(provider_records, "tin", "clm_id"), "npi"
    )
    is_pair = col("tin").isNotNull()
    sort_key = struct(-col("cnt_bene_id"), -col("cnt_clm_id"), "tin")
    primary_bene_count = F.max(when(is_pair, col("cnt_bene_id")))
    return (
        counts.groupBy("npi")
        .agg(
            F.min(when(is_pair, sort_key))["tin"].alias("tin"),
            primary_bene_count.alias("cnt_bene_id"),
            count("tin").alias("tins"),
            try_divide(primary_bene_count, F.max("cnt_bene_id")).alias("people_share"),
        )
        .where(policy.is_large())
    )


def build_directory_documents(
    records: DataFrame,
    providers: DataFrame,
    tokenizer: Tokenizer,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build one nested row per released organisation, with publishable providers sorted by `npi`.

    Claims are aggregated to publishable pairs before nesting, so document size scales with the
    organisation's provider count rather than its claim volume.
    """
    # The rollup row (null `npi`) holds the organisation's total beneficiary count.
    counts = count_people(with_rollup_rows(records, "npi"), "npi").where(
        policy.is_listed()
    )
    provider_entry = when(
        col("npi").isNotNull(), struct("npi", "prvdr_name", "cnt_bene_id")
    )
    provider_names = providers.select("npi", "prvdr_name")
    documents = (
        lookup_join(
            materialize(counts, "directory-counts"), provider_names, "npi", "left"
        )
        .groupBy("tin")
        .agg(
            F.max("cnt_bene_id").alias("cnt_bene_id"),
            sort_array(collect_list(provider_entry)).alias("provider_list"),
        )
    )
    tokenized_documents = tokenized(with_tokens(documents, tokenizer))
    return tokenized_documents.select("vtin", "cnt_bene_id", "provider_list")


def export_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Write the documents as JSON Lines to a new version of `folder`, and read them back."""
    spark = documents.sparkSession
    with VersionedFolder(spark, folder).new_version() as path:
        # Repartition and sort by token so that row order leaks nothing about the raw identifiers.
        sorted_documents = documents.repartition("vtin").sortWithinPartitions("vtin")
        sorted_documents.write.json(path, ignoreNullFields=False)
    return spark.read.json(path, DIRECTORY_SCHEMA, mode="FAILFAST")
