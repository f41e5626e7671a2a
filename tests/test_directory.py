"""Tests for affiliations and the directory export. All names and identifiers are synthetic."""

import json
from datetime import date, timedelta

from claimcloak.directory import affiliations, listings
from claimcloak.functions.portable_token import python_token
from claimcloak.functions.tokens import FULL_MODULUS, Tokenizer
from claimcloak.operators.frames import literal_frame
from claimcloak.sources.warehouse import SCHEMAS
from tests.support import collect_sorted_rows

TIN = "000000001"
BILLING_SCHEMA = "tin string, npi bigint, bene_id bigint, clm_thru_dt date"


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def test_new_billing_span_starts_only_when_gap_exceeds_90_days(spark):
    visits = [
        (1, 0),
        (1, 0),
        (2, 0),
        (None, 90),
        (1, 180),
        (1, 271),
        (2, 272),
        (None, 400),
    ]
    records_df = literal_frame(
        spark,
        [(TIN, 7, bene_id, day(offset)) for bene_id, offset in visits],
        BILLING_SCHEMA,
    )
    assert collect_sorted_rows(affiliations.build_billing_spans(records_df)) == [
        (7, TIN, day(0), day(180), 3, 2),
        (7, TIN, day(271), day(272), 2, 2),
        (7, TIN, day(400), day(400), 1, 0),
    ]


def test_reconciles_open_ended_overlapping_and_inverted_enrollment_periods(spark):
    billing_rows = [
        (TIN, npi, 1, day(offset)) for npi in (1, 2, 3, 4) for offset in (10, 20, 30)
    ]
    periods = [
        (1, TIN, None, day(20)),
        (1, TIN, day(20), day(21)),
        (1, TIN, day(20), None),
        (2, TIN, day(10), day(20)),
        (2, TIN, day(10), day(20)),
        (3, TIN, day(30), day(10)),
        (5, TIN, None, None),
    ]
    records_df = literal_frame(spark, billing_rows, BILLING_SCHEMA)
    enrollments_df = literal_frame(spark, periods, SCHEMAS["enrollments"])
    assert collect_sorted_rows(
        affiliations.reconcile_affiliations(records_df, enrollments_df)
    ) == [
        (1, TIN, 3, 3, "covered"),
        (2, TIN, 3, 2, "gaps"),
        (3, TIN, 3, 0, "gaps"),
        (4, TIN, 3, 0, "undeclared"),
        (5, TIN, 0, 0, "unused"),
    ]


def test_exported_documents_are_plain_json_lines_without_identifiers(spark, tmp_path):
    provider_name = ' Zoë "Z" O\'Example,\n\\MD '
    billing_rows = [
        (TIN, npi, bene_id, None) for npi in (9, 3) for bene_id in range(11)
    ]
    billing_rows += [("000000002", bene_id, bene_id, None) for bene_id in range(12)]
    providers_df = literal_frame(
        spark, [(9, provider_name)], "npi bigint, prvdr_name string"
    )
    records_df = literal_frame(spark, billing_rows, BILLING_SCHEMA)
    documents_df = listings.build_directory_documents(
        records_df, providers_df, Tokenizer("key")
    )
    listings.export_documents(documents_df, str(tmp_path))

    text = "".join(path.read_text("utf-8") for path in tmp_path.glob("*/*.json"))
    assert TIN not in text
    assert sorted(
        map(json.loads, text.splitlines()), key=lambda row: row["cnt_bene_id"]
    ) == [
        {
            "vtin": python_token(TIN, "key", FULL_MODULUS),
            "cnt_bene_id": 11,
            "provider_list": [
                {"npi": 3, "prvdr_name": None, "cnt_bene_id": 11},
                {"npi": 9, "prvdr_name": provider_name, "cnt_bene_id": 11},
            ],
        },
        {
            "vtin": python_token("000000002", "key", FULL_MODULUS),
            "cnt_bene_id": 12,
            "provider_list": [],
        },
    ]
