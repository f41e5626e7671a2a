"""End-to-end release tests, from claims to the public file. All keys and identifiers are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from claimcloak import (
    ColumnMetadata,
    Layout,
    Policy,
    Reporter,
    build_id_list,
    build_token_list,
    resume_release,
    run_release,
    trial,
)
from claimcloak.custody.keys import rotate_key
from claimcloak.errors import (
    ReleaseError,
    SourceError,
    TokenCollisionError,
    TokenFunctionError,
    TokenKeyError,
)
from claimcloak.functions.portable_token import python_token
from claimcloak.functions.tokens import FULL_MODULUS, Tokenizer
from claimcloak.operators.counts import LIST_SCHEMA
from claimcloak.operators.frames import literal_frame
from claimcloak.plans.publication import publish, read_publication
from claimcloak.plans.tables import (
    ID_LIST_TABLE,
    SUMMARY_TABLE,
    TOKEN_LIST_TABLE,
    StageStatus,
)
from claimcloak.plans.token_list import (
    FAILURES_TABLE,
    TOKENIZED_TABLE,
    TokenCoverage,
    save_tokenized_and_failed,
)
from claimcloak.reporting import SILENT_REPORTER
from claimcloak.sinks.inventory import build_inventory
from claimcloak.sources.warehouse import SCHEMAS
from tests.support import collect_sorted_rows

KEY = "test-key"
TABLES = (SUMMARY_TABLE, ID_LIST_TABLE, TOKEN_LIST_TABLE)

# Maps each identifier to (person count, claim count, outcome).
EXPECTED = {
    "": (11, 11, "no_token"),
    "000000000": (20, 20, "sentinel"),
    "000000010": (10, 10, "too_small"),
    "000000011": (11, 11, "released"),
    "000000012": (11, 11, "released"),
    "000000013": (6, 6, "too_small"),
    "000000014": (1, 30, "too_small"),
    "000000015": (10, 11, "too_small"),
    "000000016": (11, 11, "released"),
    "000000017": (11, 11, "released"),
    "000000018": (11, 11, "released"),
    "000000019": (11, 1, "released"),
}
EXPECTED_TOKEN_LIST = [
    (
        tin,
        python_token(tin, KEY, FULL_MODULUS) if tin else None,
        person_count,
        claim_count,
    )
    for tin, (person_count, claim_count, outcome) in EXPECTED.items()
    if outcome in ("released", "no_token")
]


def visits(tin, first_id, last_id):
    return [(tin, record_id, record_id) for record_id in range(first_id, last_id + 1)]


@pytest.fixture(scope="module")
def claims(spark):
    """Create three sources with different schemas and near-threshold counts, plus a non-source table."""
    billed_rows = [
        *visits("000000010", 1, 10),
        *visits("000000011", 1, 11),
        *visits("000000012", 1, 6),
        *visits("000000013", 1, 6),
        *[("000000014", 1, claim_id) for claim_id in range(1, 31)],
        *visits("000000015", 1, 10),
        ("000000015", None, 11),
        *[("000000019", person_id, 1) for person_id in range(1, 12)],
        *visits("000000000", 1, 20),
        *visits("", 1, 11),
        *visits(None, 1, 20),
    ]
    owned_rows = [
        row[::-1] for row in visits("000000012", 6, 11) + visits("000000013", 1, 6)
    ]
    dual_tin_rows = [("000000016", *row) for row in visits("000000016", 1, 11)]
    dual_tin_rows += [("000000017", *row) for row in visits("000000018", 1, 11)]
    tables = {
        "billed": (billed_rows, "tax_num string, bene_id bigint, clm_id bigint"),
        "owned": (owned_rows, "clm_id bigint, bene_id int, owng_prvdr_tin_num string"),
        "both": (
            dual_tin_rows,
            "tax_num string, owng_prvdr_tin_num string, bene_id bigint, clm_id bigint",
        ),
        "members": ([(1, "aged")], "bene_id bigint, segment string"),
    }
    database = trial.create_empty_database(spark)
    database.replace_each(
        {name: literal_frame(spark, *table) for name, table in tables.items()}
    )
    return database


@pytest.fixture
def released(claims, database):
    run_release(claims, database, KEY, dry_run=False, reporter=SILENT_REPORTER)
    return database


def versions(database):
    return [database.version(table) for table in TABLES]


def test_release_covers_all_identifiers_and_is_idempotent(spark, claims, released):
    release = run_release(
        claims, released, KEY, dry_run=False, reporter=SILENT_REPORTER
    )
    assert {
        row[0]: row[2:] for row in collect_sorted_rows(release.outcomes())
    } == EXPECTED
    assert collect_sorted_rows(released.read(TOKEN_LIST_TABLE)) == EXPECTED_TOKEN_LIST
    assert collect_sorted_rows(released.read(ID_LIST_TABLE)) == [
        (tin, " " * 20, *counts) for tin, _, *counts in EXPECTED_TOKEN_LIST
    ]
    assert released.table_names() == sorted(TABLES)
    assert spark.table("temp_tin_records").count() == 172


def test_dry_run_is_default_and_writes_nothing(claims, database, capsys):
    release = run_release(claims, database, KEY)
    assert release.status is StageStatus.PREVIEWED
    assert collect_sorted_rows(release.token_list) == EXPECTED_TOKEN_LIST
    assert dict(release.table_sizes().collect()) == dict(
        zip(TABLES, (12, 7, 7), strict=True)
    )
    assert database.table_names() == []
    assert not any(Path(urlparse(database.location).path).iterdir())
    assert (
        "billed.tax_num, both.owng_prvdr_tin_num, both.tax_num"
        in capsys.readouterr().out
    )


def test_dry_runs_and_rejected_runs_preserve_previous_release(spark, claims, released):
    initial_versions = versions(released)

    assert (
        run_release(
            claims, released, KEY, policy=Policy(threshold=5)
        ).token_list.count()
        == 10
    )
    preview = build_token_list(released, "another-key")
    assert (preview.computed, preview.saved) == (TokenCoverage(7, 6, 1, 85.7), None)
    skipped_release = run_release(
        trial.create_empty_database(spark), released, KEY, dry_run=False
    )
    assert (
        skipped_release.status is StageStatus.SKIPPED
        and skipped_release.outcomes().isEmpty()
    )
    with pytest.raises(TokenKeyError):
        run_release(claims, released, None, dry_run=False)
    with pytest.raises(TokenKeyError):
        build_token_list(released, KEY, None, dry_run=False)
    with pytest.raises(TokenCollisionError):
        build_token_list(released, KEY, 2, dry_run=False)

    assert versions(released) == initial_versions
    assert collect_sorted_rows(released.read(TOKEN_LIST_TABLE)) == EXPECTED_TOKEN_LIST


def test_tokenization_hides_raw_identifiers_by_default_and_unpersists_cache(
    released, capsys
):
    result = build_token_list(released, KEY, dry_run=False)
    stdout = capsys.readouterr().out
    assert result.computed == result.saved == TokenCoverage(7, 6, 1, 85.7)
    assert "7 rows, 6 tokenised, 1 failed (85.7% success)" in stdout
    assert EXPECTED_TOKEN_LIST[1][1] in stdout and "000000011" not in stdout

    preview = build_token_list(released, KEY, reporter=Reporter(show_identifiers=True))
    assert "000000011" in capsys.readouterr().out
    assert not preview.token_list.storageLevel.useMemory


def test_allow_collisions_saves_duplicate_tokens(released):
    result = build_token_list(
        released,
        KEY,
        2,
        dry_run=False,
        token_function=lambda *_: "same",
        allow_collisions=True,
    )
    assert {row.vtin for row in result.token_list.collect()} == {"same"}


def test_failures_are_counted_by_type_and_total_failure_preserves_tokens(
    released, capsys
):
    def tokenize_with_errors(tin, key, modulus):
        errors_by_last_digit = {"1": KeyError, "2": SystemExit, "6": KeyError}
        if tin[-1] in errors_by_last_digit:
            raise errors_by_last_digit[tin[-1]](f"{tin} {key}")
        return None if tin.endswith("7") else tin[::-1]

    def always_fail(tin, key, modulus):
        raise NameError(f"{tin} {key}")

    with pytest.raises(TokenFunctionError) as exc_info:
        build_token_list(released, KEY, dry_run=False, token_function=always_fail)
    assert exc_info.value.outcomes == {"NameError": 7}
    assert collect_sorted_rows(released.read(TOKEN_LIST_TABLE)) == EXPECTED_TOKEN_LIST

    result = build_token_list(
        released, KEY, dry_run=False, token_function=tokenize_with_errors
    )
    error_counts = {"IndexError": 1, "KeyError": 2, "SystemExit": 1}
    assert result.outcomes == {**error_counts, "null_result": 1, "token": 2}
    assert result.saved == result.computed and released.table_names() == sorted(TABLES)
    output = "".join(capsys.readouterr()) + str(exc_info.value)
    assert KEY not in output and "000000011" not in output


def test_key_rotation_and_table_drop_leave_no_orphaned_data(released):
    rotate_key(released, Tokenizer(KEY), Tokenizer("another-key"))
    released.drop(SUMMARY_TABLE)
    assert collect_sorted_rows(build_inventory(released, TABLES)) == [
        (ID_LIST_TABLE, 7, 7, True, "parquet"),
        (TOKEN_LIST_TABLE, 7, 7, True, "parquet"),
        (SUMMARY_TABLE, 0, 0, None, None),
    ]
    table_dirs = Path(urlparse(released.location).path).iterdir()
    assert sorted(table_dir.name for table_dir in table_dirs) == released.table_names()


def build_column_metadata(spark, *columns):
    rows = [("main", "claims", *column.split("."), "STRING") for column in columns]
    rows.append(("main", "other", "absent", "tax_num", "STRING"))
    return ColumnMetadata(
        literal_frame(spark, rows, SCHEMAS["catalog_columns"]), "main", "claims"
    )


def test_metadata_selects_source_tables_and_columns(
    spark, claims, database, monkeypatch
):
    tables_read, original_read = [], claims.read
    monkeypatch.setattr(
        claims, "read", lambda table: tables_read.append(table) or original_read(table)
    )
    metadata = build_column_metadata(
        spark, "both.tax_num", "billed.TAX_NUM", "owned.bene_id"
    )
    result = build_id_list(claims, database, metadata=metadata)
    assert [row[0] for row in collect_sorted_rows(result.id_list)] == [
        "000000016",
        "000000017",
    ]
    assert tables_read == ["both"]

    assert (
        build_id_list(claims, database, metadata=build_column_metadata(spark)).status
        is StageStatus.SKIPPED
    )
    for table in ("absent", "members"):
        with pytest.raises(SourceError, match=table):
            build_id_list(
                claims,
                database,
                metadata=build_column_metadata(spark, f"{table}.tax_num"),
            )


def test_broken_view_fails_release_only_if_it_is_a_source(spark, database):
    source_db = trial.create_empty_database(spark)
    lines_df = literal_frame(
        spark, visits("a", 1, 11), "tax_num string, bene_id int, clm_id int"
    )
    source_db.replace("lines", lines_df)

    def add_broken_view(name, column):
        source_db.replace("gone", lines_df)
        spark.sql(
            f"CREATE VIEW {source_db.name}.{name} AS SELECT {column} FROM {source_db.name}.gone"
        )
        source_db.drop("gone")

    add_broken_view("harmless", "bene_id")
    assert build_id_list(source_db, database).id_list.count() == 1
    add_broken_view("stale", "tax_num")
    with pytest.raises(SourceError, match="stale"):
        build_id_list(source_db, database)


def test_empty_id_list_skips_tokenization_but_full_release_clears_stale_tokens(
    claims, released
):
    strict_policy = Policy(threshold=100)
    assert build_id_list(
        claims, released, dry_run=False, policy=strict_policy
    ).id_list.isEmpty()
    result = build_token_list(released, KEY, dry_run=False)
    assert (result.status, result.computed) == (
        StageStatus.SKIPPED,
        TokenCoverage(0, 0, 0, None),
    )
    assert collect_sorted_rows(released.read(TOKEN_LIST_TABLE)) == EXPECTED_TOKEN_LIST

    run_release(claims, released, KEY, dry_run=False, policy=strict_policy)
    assert released.read(TOKEN_LIST_TABLE).isEmpty()


def test_release_overwrites_only_tables_with_matching_names(spark, claims, database):
    for table in (TOKEN_LIST_TABLE, "neighbour"):
        spark.range(3).write.saveAsTable(database.qualified(table))
    run_release(
        claims,
        database,
        KEY,
        dry_run=False,
        where=col("clm_id") == 1,
        reporter=SILENT_REPORTER,
    )
    assert (
        collect_sorted_rows(database.read(TOKEN_LIST_TABLE)) == EXPECTED_TOKEN_LIST[-1:]
    )
    assert database.read("neighbour").count() == 3


@pytest.mark.parametrize("lost", [TABLES[2:], TABLES[1:]])
def test_resume_rebuilds_missing_tables_and_is_idempotent(released, lost):
    summary_version = released.version(SUMMARY_TABLE)
    for table in lost:
        released.drop(table)
    assert collect_sorted_rows(resume_release(released, KEY)) == EXPECTED_TOKEN_LIST
    resumed_versions = versions(released)
    assert collect_sorted_rows(resume_release(released, KEY)) == EXPECTED_TOKEN_LIST
    assert (
        versions(released) == resumed_versions
        and resumed_versions[0] == summary_version
    )


def test_resume_rebuilds_stale_tables_from_previous_release(released):
    new_summary_df = released.read(SUMMARY_TABLE).where(col("tin") == "000000019")
    released.replace(SUMMARY_TABLE, new_summary_df)
    assert (
        collect_sorted_rows(resume_release(released, KEY)) == EXPECTED_TOKEN_LIST[-1:]
    )


def test_resume_fails_without_saved_counts(database):
    with pytest.raises(ReleaseError, match="no counts"):
        resume_release(database, KEY)


def test_id_list_supports_custom_layout_and_policy(spark, database):
    rows = [("a", "p1", "c1"), ("a", "p2", "c1"), ("b", "p1", "c2"), ("-", "p1", "c3")]
    source_db = trial.create_empty_database(spark)
    source_db.replace(
        "visits", literal_frame(spark, rows, "`E.IN` string, Who string, what string")
    )
    layout = Layout(("e.in",), "who", "what", match_case=False)
    result = build_id_list(
        source_db, database, layout=layout, policy=Policy(0, ("-", "b"))
    )
    assert collect_sorted_rows(result.id_list) == [("a", " " * 20, 2, 1)]


def test_invalid_source_schema_fails_release_before_any_write(spark, database):
    source_db = trial.create_empty_database(spark)
    source_db.replace(
        "no_person", literal_frame(spark, [], "tax_num string, clm_id bigint")
    )
    with pytest.raises(SourceError, match="no_person.*bene_id"):
        run_release(source_db, database, KEY, dry_run=False)
    assert database.table_names() == []


def test_token_list_splits_into_tokenized_and_failed_rows(spark, database):
    save_tokenized_and_failed(
        literal_frame(spark, EXPECTED_TOKEN_LIST, LIST_SCHEMA), database
    )
    assert collect_sorted_rows(database.read(FAILURES_TABLE)) == [("", "blank", 11, 11)]
    assert (
        collect_sorted_rows(database.read(TOKENIZED_TABLE)) == EXPECTED_TOKEN_LIST[1:]
    )


def test_public_file_contains_only_tokens_and_counts_sorted_by_token(
    spark, tmp_path, capsys
):
    publish(literal_frame(spark, EXPECTED_TOKEN_LIST, LIST_SCHEMA), str(tmp_path))
    (csv_path,) = tmp_path.glob("*/*.csv")
    header, *lines = csv_path.read_text().splitlines()
    assert header == "vtin,cnt_bene_id,cnt_clm_id"
    assert lines == sorted(
        ",".join(map(str, row[1:])) for row in EXPECTED_TOKEN_LIST[1:]
    )
    assert "withheld 1 " in capsys.readouterr().out


@pytest.mark.parametrize(
    "bad_row",
    [
        ("000000099", EXPECTED_TOKEN_LIST[1][1], 50, 50),
        ("000000099", "V1", 10, 50),
        ("000000000", "V1", 50, 50),
        ("000000099", "000000099", 50, 50),
        ("000000099", "V1", 50, None),
    ],
    ids=["collision", "small", "sentinel", "raw", "incomplete"],
)
def test_rejected_publication_preserves_previous_version(spark, tmp_path, bad_row):
    previous_rows = collect_sorted_rows(
        publish(literal_frame(spark, EXPECTED_TOKEN_LIST, LIST_SCHEMA), str(tmp_path))
    )
    with pytest.raises(ReleaseError):
        publish(
            literal_frame(spark, [*EXPECTED_TOKEN_LIST, bad_row], LIST_SCHEMA),
            str(tmp_path),
        )
    assert collect_sorted_rows(read_publication(spark, str(tmp_path))) == previous_rows


def test_publish_rejects_list_with_only_null_tokens(spark, tmp_path):
    token_list_df = literal_frame(spark, EXPECTED_TOKEN_LIST, LIST_SCHEMA)
    previous_rows = collect_sorted_rows(publish(token_list_df, str(tmp_path)))
    with pytest.raises(ReleaseError, match="None of 6"):
        publish(
            token_list_df.withColumn("vtin", lit(None).cast("string")), str(tmp_path)
        )
    assert collect_sorted_rows(read_publication(spark, str(tmp_path))) == previous_rows
