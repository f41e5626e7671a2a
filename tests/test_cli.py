"""End-to-end CLI tests, from claims to publication and key rotation. All keys are synthetic."""

import shutil
from uuid import uuid4

import pytest

from claimcloak import cli
from claimcloak.operators.frames import literal_frame
from claimcloak.plans.publication import read_publication
from claimcloak.sources.warehouse import CLAIM_TABLES, SCHEMAS, table_path
from tests.support import collect_sorted_rows, select


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Run a CLI command in the test SparkSession, check its exit status, and return its output."""
    monkeypatch.setattr(cli, "job_session", lambda: spark)

    def run(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run


@pytest.fixture
def key_file(tmp_path):
    path = tmp_path / "key"
    path.write_text("fixture-key\n")
    return path


def expected_public_rows(data_dir, key):
    statement = f"""
        SELECT vtin, cnt_bene_id, cnt_clm_id FROM listed JOIN listed_tokens USING (tin)
        WHERE secret = '{key}'
    """
    return sorted(select(data_dir, statement))


def test_release_lifecycle(spark, command, key_file, awkward_dir, tmp_path):
    db_name = f"release_{uuid4().hex}"
    public_dir = tmp_path / "public"
    output_args = ("--output", db_name)
    key_args = ("--key-file", key_file)
    claims_args = ("--claims-folder", awkward_dir, "--tables", *CLAIM_TABLES)
    release_args = (
        "release",
        *claims_args,
        *output_args,
        *key_args,
        "--output-location",
        tmp_path / "tables",
    )

    assert "Rows that each table would get" in command(
        *release_args, "--publish-to", public_dir
    )
    assert "The list would begin with" in command(
        "count", *claims_args, *output_args, "--year", 2025
    )
    assert not spark.catalog.databaseExists(db_name) and not public_dir.exists()

    command(*release_args, "--publish-to", public_dir, "--write")
    initial_rows = collect_sorted_rows(read_publication(spark, str(public_dir)))
    assert initial_rows == expected_public_rows(awkward_dir, "fixture-key")
    assert "already complete" in command("resume", *output_args, *key_args)
    token_function_args = (
        "--token-function",
        "claimcloak.functions.portable_token:python_token",
    )
    assert "Saved" in command(
        "tokenize", *output_args, *key_args, *token_function_args, "--write"
    )

    audit_args = ("audit", *claims_args, "--submission", f"{db_name}.puf_vtin_list")
    assert "Audit passed" in command(*audit_args)
    assert "wrong_count" in command(*audit_args, "--year", 2025, status=1)
    requests_path = str(tmp_path / "requests")
    resolved_path = str(tmp_path / "answers")
    read_publication(spark, str(public_dir)).select("vtin").write.parquet(requests_path)
    command(
        "resolve", *output_args, "--requests", requests_path, "--save-to", resolved_path
    )
    assert spark.read.parquet(resolved_path).dropna().count() == len(initial_rows)

    (tmp_path / "new-key").write_text("other-key")
    command("rotate", *output_args, *key_args, "--new-key-file", tmp_path / "new-key")
    command("publish", *output_args, "--folder", public_dir)
    rotated_rows = collect_sorted_rows(read_publication(spark, str(public_dir)))
    assert rotated_rows == expected_public_rows(awkward_dir, "other-key")


def test_validation_errors_print_message_and_exit_with_status_one(
    command, key_file, awkward_dir
):
    release_args = ("release", "--claims-folder", awkward_dir, "--output", "nowhere")
    assert "holds the key" in command(*release_args, status=1)
    assert "archive_claims.tax_num" in command(
        *release_args, "--key-file", key_file, status=1
    )


def test_queries_are_listed_shown_and_saved(spark, command, awkward_dir, tmp_path):
    assert "threshold_sweep: What a release would cover" in command("list")
    assert "nnnnnnnnn" in command("query", "top_tokenized", "--data", awkward_dir)
    command(
        "query",
        "threshold_sweep",
        "--data",
        awkward_dir,
        "--save-to",
        tmp_path / "sweep",
    )
    assert spark.read.parquet(str(tmp_path / "sweep")).count() == 6


def test_dry_run_masks_identifiers_unless_requested(command, awkward_dir):
    dry_run_args = ("query", "build_id_list", "--data", awkward_dir)
    assert "000000001" in command(*dry_run_args, "--show-identifiers")
    assert "000000001" not in command(*dry_run_args)


def test_metadata_driven_release_preserves_format_and_policy(
    spark, command, key_file, awkward_dir, database, tmp_path
):
    catalog_rows = [("main", "claims", "carrier_lines", "tax_num", "STRING")]
    database.replace(
        "metadata", literal_frame(spark, catalog_rows, SCHEMAS["catalog_columns"])
    )
    output_args = ("--output", database.name)
    key_args = ("--key-file", key_file)
    claims_args = (
        "--claims-folder",
        awkward_dir,
        "--tables",
        "carrier_lines",
        "archive_claims",
    )
    metadata_args = ("--metadata", f"{database.name}.metadata", "main", "claims")
    options = ("--threshold", 0, "--format", "orc", "--write")
    command("release", *claims_args, *metadata_args, *output_args, *key_args, *options)

    command("publish", *output_args, "--folder", tmp_path / "public")
    assert (
        read_publication(spark, str(tmp_path / "public"))
        .where("cnt_bene_id <= 10")
        .count()
    )
    assert "orc" in command("inventory", *output_args, "--drop", "x_tin_list")
    assert not database.has("x_tin_list")

    database.attach({"lines": table_path(awkward_dir, "carrier_lines")})
    payments_args = (
        "--lines",
        f"{database.name}.lines",
        "--folder",
        tmp_path / "payments",
    )
    assert "overall_median_amt" in command("payments", *payments_args, *key_args)


def test_stream_processes_available_files_and_exits(command, awkward_dir, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "claim_adjustments").mkdir(parents=True)
    shutil.copy(
        table_path(awkward_dir, "claim_adjustments"), inbox / "claim_adjustments"
    )
    output = command(
        "stream", "adjustments", "--inbox", inbox, "--folder", tmp_path / "job"
    )
    assert "Caught up" in output and "true" in output
