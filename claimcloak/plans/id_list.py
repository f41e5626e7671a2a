"""Stage one: count beneficiaries and claims per tax identifier, and suppress small groups."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from claimcloak.functions.tokens import Tokenizer
from claimcloak.operators.counts import (
    LIST_SCHEMA,
    SUMMARY_SCHEMA,
    count_people_and_claims,
    build_suppressed_list,
)
from claimcloak.operators.frames import empty_frame
from claimcloak.operators.ranking import by_volume
from claimcloak.plans.run_record import RunRecord
from claimcloak.plans.tables import ID_LIST_TABLE, SUMMARY_TABLE, StageStatus
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.reporting import CONSOLE_REPORTER, Reporter
from claimcloak.sinks.database import Database
from claimcloak.sources.catalog import ColumnMetadata, open_sources
from claimcloak.sources.discovery import (
    DEFAULT_LAYOUT,
    Layout,
    Source,
    describe_sources,
)
from claimcloak.sources.records import register_records_view, union_records


@dataclass(frozen=True)
class IdListResult:
    """The output of stage one. In a dry run, it is returned without being saved.

    Attributes:
        status: Whether the stage was saved, previewed, or skipped because no source was found.
        summary: Counts for every identifier, before suppression.
        id_list: Identifiers that remain after suppression, with the token column unpopulated.
        sources: The source tables and columns that were aggregated.
    """

    status: StageStatus
    summary: DataFrame
    id_list: DataFrame
    sources: Sequence[Source] = ()


def build_id_list(
    claims: Database,
    output: Database,
    *,
    dry_run: bool = True,
    where: Column | None = None,
    metadata: ColumnMetadata | None = None,
    layout: Layout = DEFAULT_LAYOUT,
    policy: Policy = DEFAULT_POLICY,
    tokenizer: Tokenizer | None = None,
    reporter: Reporter = CONSOLE_REPORTER,
) -> IdListResult:
    """Run stage one on every table in the database that has a tax identifier column.

    If there is no such table, the stage is skipped and existing outputs are left unchanged.

    Args:
        claims: Database to search for source tables.
        output: Database in which `x_tin_list` and `puf_tin_list` are overwritten.
        dry_run: If true (the default), nothing is written.
        where: Filter on the source rows, such as a data year.
        metadata: Column metadata used to select the sources without opening any other table.
        layout: The warehouse's column naming conventions.
        policy: Disclosure policy that determines which identifiers are suppressed.
        tokenizer: The tokenizer that stage two will use. A resumed run rejects any other.
        reporter: Receives progress messages and the top rows of the list.
    """
    sources = open_sources(claims, layout, metadata)
    if not sources:
        reporter.note(
            f"No table of {claims.name} has a tax identifier; nothing was written."
        )
        spark = claims.spark
        return IdListResult(
            StageStatus.SKIPPED,
            empty_frame(spark, SUMMARY_SCHEMA),
            empty_frame(spark, LIST_SCHEMA),
        )
    reporter.note(f"Identifier columns found: {describe_sources(sources)}.")
    if where is not None:
        sources = [source.where(where) for source in sources]

    if dry_run:
        reporter.note(
            f"Dry run: would replace {SUMMARY_TABLE}, {ID_LIST_TABLE} in {output.name}."
        )
        summary_df = summarize_sources(sources)
        return IdListResult(
            StageStatus.PREVIEWED,
            summary_df,
            build_suppressed_list(summary_df, policy),
            sources,
        )

    RunRecord.begin(output, policy, tokenizer)
    summary_df = output.replace(SUMMARY_TABLE, summarize_sources(sources))
    id_list = save_id_list(output, policy)
    reporter.table(
        f"Saved {output.name}.{ID_LIST_TABLE}, most people first:", by_volume(id_list)
    )
    return IdListResult(StageStatus.SAVED, summary_df, id_list, sources)


def summarize_sources(sources: Sequence[Source]) -> DataFrame:
    """Union the sources, register them as a temp view, and aggregate counts per identifier."""
    records_df = union_records(sources)
    register_records_view(records_df)
    return count_people_and_claims(records_df)


def save_id_list(output: Database, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Apply suppression to the saved summary and overwrite the ID list, without reading claims."""
    return output.replace(
        ID_LIST_TABLE,
        build_suppressed_list(output.read(SUMMARY_TABLE), policy),
        input_version=output.version(SUMMARY_TABLE),
        policy=policy.to_text(),
    )
