"""Build pseudonymised releases from claims. Without `--write`, the stages only preview."""

import inspect
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextvars import copy_context
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import col

from claimcloak import trial
from claimcloak.custody.keys import rotate_key
from claimcloak.custody.registry import resolve
from claimcloak.disclosure.audit import audit_submission
from claimcloak.errors import ReleaseError, TokenKeyError
from claimcloak.functions.periods import in_year
from claimcloak.functions.tokens import FULL_MODULUS, TokenFunction, Tokenizer
from claimcloak.operators.ranking import by_volume
from claimcloak.plans.id_list import build_id_list
from claimcloak.plans.publication import publish
from claimcloak.plans.release import resume_release, run_release
from claimcloak.plans.run_record import read_saved_policy
from claimcloak.plans.service_payments import publish_payments
from claimcloak.plans.tables import RELEASE_TABLES, TOKEN_LIST_TABLE, StageStatus
from claimcloak.plans.token_list import build_token_list
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.query_index import discover_queries
from claimcloak.reporting import Reporter
from claimcloak.session import job_session
from claimcloak.sinks.database import Database
from claimcloak.sinks.inventory import build_inventory
from claimcloak.sources.catalog import ColumnMetadata, open_sources
from claimcloak.sources.discovery import DEFAULT_LAYOUT, Layout
from claimcloak.sources.records import union_records
from claimcloak.sources.warehouse import list_tables
from claimcloak.streaming.counts import QuarterlyCountsStream, TokenListStream
from claimcloak.streaming.job import open_streams
from claimcloak.streaming.lines import AdjustmentStream, TokenizedLinesStream
from claimcloak.streaming.monitors import ThresholdCrossingStream, WeeklyQualityStream

KEYED_STREAMS = {"token-list": TokenListStream, "tokenized-lines": TokenizedLinesStream}
PLAIN_STREAMS = {
    "quarterly-counts": QuarterlyCountsStream,
    "threshold-crossings": ThresholdCrossingStream,
    "weekly-quality": WeeklyQualityStream,
    "adjustments": AdjustmentStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except ReleaseError as error:
        print(f"claimcloak: {error}", file=sys.stderr)
        return 1
    return 0


def _run_count(options: Namespace) -> None:
    """Stage one: count people and claims per identifier and suppress small groups."""
    reporter = _build_reporter(options)
    result = build_id_list(
        _claims(options),
        _get_output_database(options),
        dry_run=not options.write,
        where=_build_year_filter(options),
        metadata=_load_column_metadata(options),
        layout=_build_layout(options),
        policy=_build_policy(options),
        reporter=reporter,
    )
    if result.status is StageStatus.PREVIEWED:
        reporter.table("The list would begin with:", by_volume(result.id_list))


def _run_tokenize(options: Namespace) -> None:
    """Stage two: give each identifier of the saved list a token."""
    tokenizer = _tokenizer(options, options.key_file)
    build_token_list(
        _get_output_database(options),
        tokenizer.key,
        tokenizer.modulus,
        dry_run=not options.write,
        token_function=tokenizer.function,
        reporter=_build_reporter(options),
    )


def _run_release(options: Namespace) -> None:
    """Run both stages, and write the public file too if a folder is given."""
    tokenizer = _tokenizer(options, options.key_file)
    reporter = _build_reporter(options)
    release = run_release(
        _claims(options),
        _get_output_database(options),
        tokenizer.key,
        tokenizer.modulus,
        dry_run=not options.write,
        where=_build_year_filter(options),
        token_function=tokenizer.function,
        metadata=_load_column_metadata(options),
        layout=_build_layout(options),
        policy=_build_policy(options),
        reporter=reporter,
    )
    if release.status is StageStatus.PREVIEWED:
        reporter.table("Rows that each table would get:", release.table_sizes())
    elif release.status is StageStatus.SAVED and options.publish_to:
        publish(release.token_list, options.publish_to, release.policy, reporter)


def _run_resume(options: Namespace) -> None:
    """Finish a release that stopped, under its own policy and without reading the claims."""
    resume_release(
        _get_output_database(options),
        _read_key(options.key_file),
        options.modulus,
        token_function=_load_token_function(options),
        reporter=_build_reporter(options),
    )


def _run_publish(options: Namespace) -> None:
    """Write the public file of a saved release."""
    publish(
        _get_output_database(options).read(TOKEN_LIST_TABLE),
        options.folder,
        _load_release_policy(options),
    )


def _run_payments(options: Namespace) -> None:
    """Write the use and payment file: lines and payments per token and service."""
    claim_lines = job_session().table(options.lines)
    tokenizer = _tokenizer(options, options.key_file)
    published = publish_payments(
        claim_lines, tokenizer, options.folder, _build_policy(options)
    )
    _build_reporter(options).table("Published:", published)


def _run_inventory(options: Namespace) -> None:
    """Compare the tables of a release with what can be read from storage, after any drops."""
    output_db = _get_output_database(options)
    for table in options.drop:
        output_db.drop(table)
    _build_reporter(options).table(
        f"{output_db.name}:", build_inventory(output_db, RELEASE_TABLES)
    )


def _run_rotate(options: Namespace) -> None:
    """Reissue a saved release under a new key and save a bridge from old tokens to new."""
    old_tokenizer = _tokenizer(options, options.key_file)
    new_tokenizer = _tokenizer(options, options.new_key_file)
    _build_reporter(options).table(
        "Saved the bridge:",
        rotate_key(_get_output_database(options), old_tokenizer, new_tokenizer),
    )


def _run_resolve(options: Namespace) -> None:
    """Turn a Parquet file of tokens (`vtin`) back into the released identifiers."""
    requests = job_session().read.parquet(options.requests)
    resolved = resolve(
        requests,
        _get_output_database(options).read(TOKEN_LIST_TABLE),
        _load_release_policy(options),
    )
    resolved.write.parquet(options.save_to)


def _run_audit(options: Namespace) -> None:
    """Check a saved list against the claims; any finding makes the command fail."""
    sources = open_sources(
        _claims(options), _build_layout(options), _load_column_metadata(options)
    )
    if options.year:
        sources = [source.where(_build_year_filter(options)) for source in sources]
    submission = job_session().table(options.submission)
    reporter = _build_reporter(options)
    audit = audit_submission(
        submission, union_records(sources), _build_policy(options), reporter
    )
    if not audit.passed:
        reporter.table("Findings:", audit.findings)
        raise ReleaseError(f"{options.submission} must not be published.")


def _run_stream(options: Namespace) -> None:
    """Run a streaming job on the files that have arrived, once or at an interval."""
    spark = job_session()
    policy = _build_policy(options)
    if options.job in KEYED_STREAMS:
        tokenizer = _tokenizer(options, options.key_file)
        job = KEYED_STREAMS[options.job](
            spark, options.folder, tokenizer, policy=policy
        )
    else:
        job = PLAIN_STREAMS[options.job](spark, options.folder, policy=policy)
    streams = open_streams(spark, options.inbox, job.tables)
    if options.every:
        with job.running(streams, processingTime=options.every):
            spark.streams.awaitAnyTermination()
    else:
        job.catch_up(streams)
        _build_reporter(options).table("Caught up:", job.result())


def _run_query(options: Namespace) -> None:
    """Try a ready-made query on a folder of warehouse tables, under a public trial key."""
    context = copy_context()
    context.run(trial.REPORTER.set, _build_reporter(options))
    result = context.run(discover_queries()[options.name], job_session(), options.data)
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        _build_reporter(options).table(f"{options.name}:", result)


def _list_queries(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _claims(options: Namespace) -> Database:
    spark = job_session()
    folder = options.claims_folder
    if folder is None:
        return Database(spark, options.claims)
    return trial.create_claims_database(
        spark, folder, options.tables or list_tables(spark, folder)
    )


def _get_output_database(options: Namespace) -> Database:
    spark = job_session()
    if options.output_location and options.write:
        return Database.create(
            spark, options.output, options.output_location, options.format
        )
    return Database(spark, options.output, options.format)


def _load_column_metadata(options: Namespace) -> ColumnMetadata | None:
    if options.metadata is None:
        return None
    table, catalog, schema = options.metadata
    return ColumnMetadata(job_session().table(table), catalog, schema)


def _build_year_filter(options: Namespace) -> Column | None:
    return in_year(col("clm_thru_dt"), options.year) if options.year else None


def _build_layout(options: Namespace) -> Layout:
    return Layout(
        tuple(options.id_columns),
        options.person_column,
        options.claim_column,
        match_case=not options.ignore_case,
    )


def _build_policy(options: Namespace) -> Policy:
    return Policy(options.threshold, tuple(options.sentinels))


def _load_release_policy(options: Namespace) -> Policy:
    """Load the policy saved with the token table, falling back to the CLI options."""
    return read_saved_policy(
        _get_output_database(options), TOKEN_LIST_TABLE
    ) or _build_policy(options)


def _build_reporter(options: Namespace) -> Reporter:
    return Reporter(show_identifiers=options.show_identifiers)


def _tokenizer(options: Namespace, key_file: Path | None) -> Tokenizer:
    modulus = FULL_MODULUS if options.modulus is None else options.modulus
    return Tokenizer(_read_key(key_file), modulus, _load_token_function(options))


def _read_key(key_file: Path | None) -> str:
    """Read the key from a file, since CLI arguments leak into process lists and shell history."""
    if key_file is None or not key_file.exists():
        raise TokenKeyError("Name an existing file that holds the key.")
    return key_file.read_text("utf-8").rstrip("\r\n")


def _load_token_function(options: Namespace) -> TokenFunction | None:
    return (
        pkgutil.resolve_name(options.token_function) if options.token_function else None
    )


def _add_input_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--claims", help="the catalog database with the claim tables"
    )
    source_group.add_argument(
        "--claims-folder", help="a folder with one <table>.parquet per table"
    )
    parser.add_argument(
        "--tables", nargs="+", help="the folder's tables to use; default: all"
    )
    parser.add_argument(
        "--metadata",
        nargs=3,
        metavar=("TABLE", "CATALOG", "SCHEMA"),
        help="open only the sources that this column-metadata table lists for that database",
    )
    parser.add_argument(
        "--year", type=int, help="use only the claims served in this year"
    )
    parser.add_argument("--id-columns", nargs="+", default=DEFAULT_LAYOUT.id_columns)
    parser.add_argument("--person-column", default=DEFAULT_LAYOUT.person_column)
    parser.add_argument("--claim-column", default=DEFAULT_LAYOUT.claim_column)
    parser.add_argument(
        "--ignore-case", action="store_true", help="when matching column names"
    )


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="the catalog database of the release"
    )
    parser.add_argument(
        "--format", help="of the tables to save; default: the catalog's own"
    )


def _add_write_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--write", action="store_true", help="save the tables; default: dry run"
    )
    parser.add_argument(
        "--output-location", help="create the output database here if it is absent"
    )


def _add_key_options(parser: ArgumentParser) -> None:
    parser.add_argument("--key-file", type=Path, help="a file that holds the token key")
    parser.add_argument(
        "--modulus", type=int, help="default: 2^60, or that of a stopped run"
    )
    parser.add_argument(
        "--token-function", help="your own algorithm, as module:function"
    )


def _add_policy_options(parser: ArgumentParser) -> None:
    parser.add_argument("--threshold", type=int, default=DEFAULT_POLICY.threshold)
    parser.add_argument("--sentinels", nargs="+", default=DEFAULT_POLICY.sentinels)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="claimcloak", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command, output_location=None)
        subparser.add_argument(
            "--show-identifiers", action="store_true", help="don't mask them"
        )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    input_opts = _add_input_options
    output_opts = _add_output_option
    write_opts = _add_write_option
    key_opts = _add_key_options
    policy_opts = _add_policy_options
    add_command("count", _run_count, input_opts, output_opts, write_opts, policy_opts)
    add_command("tokenize", _run_tokenize, output_opts, write_opts, key_opts)
    add_command(
        "release",
        _run_release,
        input_opts,
        output_opts,
        write_opts,
        key_opts,
        policy_opts,
    ).add_argument("--publish-to")
    add_command("resume", _run_resume, output_opts, key_opts)
    add_command("publish", _run_publish, output_opts, policy_opts).add_argument(
        "--folder", required=True
    )
    add_command("rotate", _run_rotate, output_opts, key_opts).add_argument(
        "--new-key-file", type=Path, required=True
    )
    add_command("audit", _run_audit, input_opts, policy_opts).add_argument(
        "--submission", required=True, help="a table"
    )

    inventory_parser = add_command("inventory", _run_inventory, output_opts)
    inventory_parser.add_argument(
        "--drop", nargs="+", choices=RELEASE_TABLES, default=()
    )

    payments_parser = add_command("payments", _run_payments, key_opts, policy_opts)
    payments_parser.add_argument(
        "--lines", required=True, help="the table of claim lines"
    )
    payments_parser.add_argument("--folder", required=True)

    resolve_parser = add_command("resolve", _run_resolve, output_opts, policy_opts)
    resolve_parser.add_argument("--requests", required=True)
    resolve_parser.add_argument(
        "--save-to", required=True, help="a new folder for the answers"
    )

    stream_parser = add_command("stream", _run_stream, key_opts, policy_opts)
    stream_parser.add_argument("job", choices=[*KEYED_STREAMS, *PLAIN_STREAMS])
    stream_parser.add_argument(
        "--inbox", required=True, help="has one subfolder of files per table"
    )
    stream_parser.add_argument(
        "--folder", required=True, help="for the job's outputs and checkpoints"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="a folder with one <table>.parquet per table"
    )
    query_parser.add_argument(
        "--save-to", help="a new folder for the whole result as Parquet"
    )
    add_command("list", _list_queries)
    return parser
