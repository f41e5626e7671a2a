"""Tests for the key custodian's jobs. All keys, tokens and identifiers are synthetic."""

import pyarrow.parquet as pq
import pytest

from claimcloak.custody import extracts, registry
from claimcloak.custody.keys import BRIDGE_TABLE, rotate_key
from claimcloak.errors import TokenCollisionError, TokenKeyError
from claimcloak.functions.portable_token import python_token
from claimcloak.functions.tokens import FULL_MODULUS, Tokenizer
from claimcloak.operators.counts import LIST_SCHEMA
from claimcloak.operators.frames import literal_frame
from claimcloak.plans.tables import TOKEN_LIST_TABLE
from claimcloak.sources.warehouse import CLAIM_TABLES, read_sources
from tests.support import make_records_df, collect_sorted_rows
from tests.warehouses import WELL_FORMED_TINS

TINS = ["000000001", "000000002", "000000003"]


def token(tin, key):
    return python_token(tin, key, FULL_MODULUS)


def make_token_list(key):
    return [(tin, token(tin, key), 20, 30) for tin in TINS] + [("junk", None, 40, 50)]


@pytest.fixture
def released(spark, database):
    token_list_df = literal_frame(spark, make_token_list("old"), LIST_SCHEMA)
    database.replace(TOKEN_LIST_TABLE, token_list_df, input_version="list-7")
    return database


def test_rotation_retokenizes_list_and_builds_bridge_table_without_identifiers(
    released,
):
    bridge_df = rotate_key(released, Tokenizer("old"), Tokenizer("new"))
    assert collect_sorted_rows(bridge_df) == sorted(
        (token(tin, "old"), token(tin, "new"), 20, 30) for tin in TINS
    )
    assert collect_sorted_rows(released.read(TOKEN_LIST_TABLE)) == make_token_list(
        "new"
    )
    assert released.input_version(TOKEN_LIST_TABLE) == "list-7"


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (Tokenizer("wrong"), Tokenizer("new"), TokenKeyError),
        (Tokenizer("old"), Tokenizer("new", modulus=2), TokenCollisionError),
        (Tokenizer("old"), Tokenizer("new", function=lambda *_: None), TokenKeyError),
    ],
)
def test_failed_rotation_leaves_tables_unchanged(released, old, new, error):
    with pytest.raises(error):
        rotate_key(released, old, new)
    assert collect_sorted_rows(released.read(TOKEN_LIST_TABLE)) == make_token_list(
        "old"
    )
    assert not released.has(BRIDGE_TABLE)


def test_state_releases_are_partitioned_and_tokenized_per_recipient(spark, tmp_path):
    states = ["S1"] * 11 + ["S2"] * 12 + ["S3"] * 10 + [None] * 11
    members_df = literal_frame(
        spark, enumerate(states), "bene_id bigint, state_cd string"
    )
    records_df = make_records_df(
        spark, dict.fromkeys([*WELL_FORMED_TINS, "000000000", "junk"], range(60))
    )
    extracts.write_state_releases(
        records_df, members_df, Tokenizer("key"), str(tmp_path)
    )

    rows_by_partition = {
        path.parent.name: [
            tuple(row.values()) for row in pq.ParquetFile(path).read().to_pylist()
        ]
        for path in tmp_path.glob("*/*/*.parquet")
    }
    assert rows_by_partition == {
        f"recipient={state}": sorted(
            (state, token(tin, f"key/{state}"), n, n) for tin in WELL_FORMED_TINS
        )
        for state, n in (("S1", 11), ("S2", 12))
    }


def test_extract_is_partitioned_by_source_table_and_omits_raw_tins_and_text(
    spark, released, awkward_dir, tmp_path
):
    sources = read_sources(spark, awkward_dir)
    extracts.write_claim_extract(
        sources, released.read(TOKEN_LIST_TABLE), str(tmp_path)
    )
    files = list(tmp_path.glob("*/*/*.parquet"))
    assert {path.parent.name for path in files} == {
        f"source_table={name}" for name in CLAIM_TABLES
    }
    for path in files:
        columns = pq.read_schema(path).names
        assert columns == [
            "clm_id",
            "bene_id",
            "clm_thru_dt",
            "billing_vtin",
            "owner_vtin",
        ]


def test_registry_merge_is_idempotent_and_preserves_issued_tokens(spark, database):
    rows_by_year = {
        2024: [("gone", "V1", 11, 1), ("stays", "V2", 12, 1), ("junk", None, 13, 1)],
        2025: [("stays", "V-rekeyed", 22, 1), ("new", "V3", 23, 1)],
    }
    expected = [
        ("gone", "V1", 2024, 2024, 11),
        ("new", "V3", 2025, 2025, 23),
        ("stays", "V2", 2024, 2025, 22),
    ]
    registry.merge_year(
        database, literal_frame(spark, rows_by_year[2024], LIST_SCHEMA), 2024
    )
    for year in (2025, 2025, 2024):
        merged_df = registry.merge_year(
            database, literal_frame(spark, rows_by_year[year], LIST_SCHEMA), year
        )
        assert collect_sorted_rows(merged_df) == expected


def test_only_unambiguous_released_tokens_are_resolved(spark):
    token_rows = [
        ("a", "V1", 11, 1),
        ("b", "V2", 12, 1),
        ("c", "V2", 13, 1),
        ("d", "V3", 10, 1),
    ]
    token_list_df = literal_frame(spark, [*token_rows, ("e", None, 50, 1)], LIST_SCHEMA)
    requests_df = literal_frame(
        spark, zip(["V1", "V1", "V2", "V3", "V4", None]), "vtin string"
    )
    assert collect_sorted_rows(registry.resolve(requests_df, token_list_df)) == [
        ("V1", 2, "a", 11),
        *[
            (unresolved_token, 1, None, None)
            for unresolved_token in ("V2", "V3", "V4", None)
        ],
    ]
