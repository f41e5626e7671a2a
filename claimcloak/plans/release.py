"""Run both release stages as one job, and resume the job after a failure."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from claimcloak.errors import ReleaseError
from claimcloak.functions.tokens import FULL_MODULUS, TokenFunction, Tokenizer
from claimcloak.operators.tokenize import with_tokens
from claimcloak.plans.id_list import build_id_list, save_id_list
from claimcloak.plans.run_record import RunRecord
from claimcloak.plans.tables import (
    ID_LIST_TABLE,
    RELEASE_TABLES,
    SUMMARY_TABLE,
    TOKEN_LIST_TABLE,
    StageStatus,
)
from claimcloak.plans.token_list import build_token_list, save_token_list
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.reporting import CONSOLE_REPORTER, Reporter
from claimcloak.sinks.database import Database
from claimcloak.sources.catalog import ColumnMetadata
from claimcloak.sources.discovery import DEFAULT_LAYOUT, Layout, Source
from claimcloak.sources.records import unpivot_identifiers


@dataclass(frozen=True)
class Release:
    """The output of a release. In a dry run, it is returned without being saved."""

    status: StageStatus
    summary: DataFrame
    token_list: DataFrame
    policy: Policy
    sources: Sequence[Source]

    def outcomes(self) -> DataFrame:
        """Return every identifier with its counts, token (if any) and release outcome."""
        tokens_df = self.token_list.select("tin", "vtin")
        outcome = self.policy.outcome(has_token=col("vtin").isNotNull())
        return self.summary.join(tokens_df, "tin", "left").select(
            "tin", "vtin", "cnt_bene_id", "cnt_clm_id", outcome.alias("outcome")
        )

    def with_source_counts(self) -> DataFrame:
        """Return the token list with a `sources` count of (table, column) pairs per identifier."""
        if not self.sources:
            return self.token_list.withColumn("sources", lit(0).cast("bigint"))
        source_cols = ["table_name", "column_name"]
        identifiers_df = unpivot_identifiers(self.sources, *source_cols)
        source_counts_df = identifiers_df.groupBy("tin").agg(
            count_distinct(*source_cols).alias("sources")
        )
        return self.token_list.join(source_counts_df, "tin")

    def table_sizes(self) -> DataFrame:
        """Compute the row counts of all three release tables in one pass over the summary."""
        listed_count = count_if(self.policy.is_listed())
        row_counts_df = self.summary.agg(
            count("*").alias(SUMMARY_TABLE),
            listed_count.alias(ID_LIST_TABLE),
            listed_count.alias(TOKEN_LIST_TABLE),
        )
        return row_counts_df.unpivot(
            [], row_counts_df.columns, "table_name", "total_records"
        )


def run_release(
    claims: Database,
    output: Database,
    key: Any,
    modulus: Any = FULL_MODULUS,
    *,
    dry_run: bool = True,
    where: Column | None = None,
    token_function: TokenFunction | None = None,
    metadata: ColumnMetadata | None = None,
    layout: Layout = DEFAULT_LAYOUT,
    policy: Policy = DEFAULT_POLICY,
    reporter: Reporter = CONSOLE_REPORTER,
) -> Release:
    """Build and save the three release tables from a claims database, scanning the claims once.

    See `build_id_list` and `build_token_list` for the arguments. A dry run returns lazy DataFrames
    computed from the current claims, regardless of what previous runs saved.
    """
    # Fail fast on an invalid key, before the expensive first stage overwrites anything.
    tokenizer = Tokenizer(key, modulus, token_function)
    id_list_result = build_id_list(
        claims,
        output,
        dry_run=dry_run,
        where=where,
        metadata=metadata,
        layout=layout,
        policy=policy,
        tokenizer=tokenizer,
        reporter=reporter,
    )
    if id_list_result.status is StageStatus.SKIPPED:
        token_list = id_list_result.id_list
    elif dry_run:
        reporter.note(f"Dry run: would replace {TOKEN_LIST_TABLE} in {output.name}.")
        token_list = with_tokens(id_list_result.id_list, tokenizer)
    else:
        token_list = _run_stage_two(output, tokenizer, reporter)
    return Release(
        id_list_result.status,
        id_list_result.summary,
        token_list,
        policy,
        id_list_result.sources,
    )


def resume_release(
    output: Database,
    key: Any,
    modulus: Any = None,
    *,
    token_function: TokenFunction | None = None,
    reporter: Reporter = CONSOLE_REPORTER,
) -> DataFrame:
    """Resume the latest release using only its saved state, and return the token list.

    Uses the policy, modulus and table format recorded at the start of the run. Missing tables and
    stale tables from a previous release are rebuilt; a completed release is left unchanged.

    Raises:
        ReleaseError: If the run stopped before its counts were saved.
        TokenKeyError: If tokenisation is still pending and the key, modulus or function doesn't
            match the original run.
    """
    run_record = RunRecord.saved_in(output)
    if run_record is None:
        raise ReleaseError(
            f"No release has begun in {output.name}, so it holds no counts."
        )
    output = Database(output.spark, output.name, run_record.table_format)
    for table in RELEASE_TABLES:
        output.recover(table)
    has_summary = run_record.has_replaced(output, SUMMARY_TABLE)
    if has_summary and not output.is_built_from(ID_LIST_TABLE, SUMMARY_TABLE):
        reporter.note(f"Rebuilding {ID_LIST_TABLE} from {SUMMARY_TABLE}.")
        save_id_list(output, Policy.from_text(run_record.policy))
    if not run_record.has_replaced(output, ID_LIST_TABLE):
        raise ReleaseError(
            f"{output.name} holds no counts of its latest run. Start it anew."
        )
    if output.is_built_from(TOKEN_LIST_TABLE, ID_LIST_TABLE):
        reporter.note(f"The release in {output.name} is already complete.")
        return output.read(TOKEN_LIST_TABLE)
    return _run_stage_two(
        output, run_record.tokenizer(key, modulus, token_function), reporter
    )


def _run_stage_two(
    output: Database, tokenizer: Tokenizer, reporter: Reporter
) -> DataFrame:
    result = build_token_list(
        output,
        tokenizer.key,
        tokenizer.modulus,
        dry_run=False,
        token_function=tokenizer.function,
        reporter=reporter,
    )
    if result.status is StageStatus.SAVED:
        return result.token_list
    # Run standalone, stage two keeps the existing table when the ID list is empty. A full release
    # must overwrite it so that stale tokens aren't left alongside the new counts.
    reporter.note(f"Saving an empty {TOKEN_LIST_TABLE} to match the list.")
    return save_token_list(output, result.token_list)
