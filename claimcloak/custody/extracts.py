"""Export pseudonymised data as per-recipient releases and row-level claim extracts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from claimcloak.functions.tokens import Tokenizer
from claimcloak.operators.counts import count_people_and_claims
from claimcloak.operators.frames import union_all
from claimcloak.operators.joins import lookup_join
from claimcloak.operators.shards import estimate_scan_tasks
from claimcloak.operators.tokenize import tokenized
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.scratch import materialize
from claimcloak.sinks.versions import VersionedFolder
from claimcloak.sources.discovery import Source

# Column allowlist that keeps free text and raw identifiers out of extracts.
EXTRACT_COLUMNS = ("clm_id", "bene_id", "clm_thru_dt")
TOKEN_COLUMNS = {"tax_num": "billing_vtin", "owng_prvdr_tin_num": "owner_vtin"}


def write_state_releases(
    records: DataFrame,
    members: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write one token list per state, covering its residents, and read back all the lists.

    The suppression threshold applies within each state. Each state has its own key, so recipients
    can't link their tokens, and its own partition directory `recipient=<state>`.
    """
    member_states = members.select("bene_id", "state_cd").where(
        col("state_cd").isNotNull()
    )
    org_records = records.where(policy.is_organisation())
    num_tasks = estimate_scan_tasks(org_records) + estimate_scan_tasks(member_states)
    state_records = lookup_join(org_records, member_states, "bene_id", tasks=num_tasks)
    # Materialize so that no task holds the join and aggregation hash tables at the same time.
    state_records = materialize(
        state_records.select("tin", "state_cd", "bene_id", "clm_id"), "residents"
    )
    token = tokenizer.token_under("state_key", col("tin"))
    state_lists = (
        count_people_and_claims(state_records, "state_cd")
        .where(policy.is_large())
        .withColumn("state_key", tokenizer.recipient_key(col("state_cd")))
        .select("state_cd", token.alias("vtin"), "cnt_bene_id", "cnt_clm_id")
    )
    # Partition by a copy of the state, since directory names can't represent every value. Keep it
    # non-nullable, or the writer would re-sort and lose the token order that hides the raw order.
    recipient = coalesce("state_cd", lit(""))
    sorted_lists = state_lists.withColumn("recipient", recipient).orderBy(
        "recipient", "vtin"
    )
    return _write_partitioned(sorted_lists, "recipient", folder).drop("recipient")


def write_claim_extract(
    sources: Sequence[Source],
    token_list: DataFrame,
    folder: str,
    token_columns: Mapping[str, str] = TOKEN_COLUMNS,
) -> DataFrame:
    """Write all claim rows with identifiers replaced by released tokens, and read them back.

    Unreleased identifiers become null. The output is partitioned as `source_table=<name>`.
    Claims are not shuffled as long as the token list is small enough to broadcast.

    Args:
        sources: The claim tables.
        token_list: The saved token list of the release.
        folder: The output directory, where the extract is written as a new version.
        token_columns: A mapping from identifier column names to token column names.
    """
    tokens = tokenized(token_list).select("tin", "vtin")
    extract = union_all(
        _tokenize_rows(source, tokens, token_columns) for source in sources
    )
    return _write_partitioned(extract, "source_table", folder)


def _tokenize_rows(
    source: Source, tokens: DataFrame, token_columns: Mapping[str, str]
) -> DataFrame:
    rows = source.rows.select(*EXTRACT_COLUMNS, *source.id_columns)
    source_id_columns = {column.lower() for column in source.id_columns}
    for id_column, token_column in token_columns.items():
        if id_column.lower() in source_id_columns:
            rows = lookup_join(
                rows, tokens.toDF(id_column, token_column), id_column, "left"
            )
        else:
            rows = rows.withColumn(token_column, lit(None).cast("string"))
    table_name = lit(source.table_name).alias("source_table")
    return rows.select(table_name, *EXTRACT_COLUMNS, *token_columns.values())


def _write_partitioned(
    rows: DataFrame, partition_column: str, folder: str
) -> DataFrame:
    spark = rows.sparkSession
    with VersionedFolder(spark, folder).new_version() as path:
        rows.write.partitionBy(partition_column).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
