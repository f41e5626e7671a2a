"""Test data-quality reports against hand-computed results. Identifiers and remarks are synthetic."""

from tests.by_hand import PLACEHOLDER_TIN, A, B, C, D, billed, owned

CARRIER = ("carrier_lines", "tax_num")
CLINIC = ("clinic_claims", "tax_num")
FACILITY_OWNER_COLUMN = ("facility_claims", "owng_prvdr_tin_num")
CLINIC_OWNER_COLUMN = ("clinic_claims", "owng_prvdr_tin_num")


def test_profile_classifies_values_by_first_fully_matching_format(answer):
    values = [
        None,
        "",
        "  ",
        PLACEHOLDER_TIN,
        A,
        A,
        B,
        "12-3456789",
        "12345678",
        f"{A}\n",
    ]
    lines = [row for value in values for row in billed(value, [1])]
    assert answer(
        "profile_identifier_columns", carrier_lines=lines, clinic_claims=lines[4:5]
    ) == [
        (*CARRIER, "blank", 2, 2, 0.2),
        (*CARRIER, "hyphenated", 1, 1, 0.1),
        (*CARRIER, "missing", 1, 0, 0.1),
        (*CARRIER, "other", 1, 1, 0.1),
        (*CARRIER, "sentinel", 1, 1, 0.1),
        (*CARRIER, "short", 1, 1, 0.1),
        (*CARRIER, "valid", 3, 2, 0.3),
        (*CLINIC_OWNER_COLUMN, "missing", 1, 0, 1.0),
        (*CLINIC, "valid", 1, 1, 1.0),
    ]


def test_identifier_column_detection_requires_majority_of_known_values(answer):
    actual = answer(
        "find_identifier_columns_by_content",
        carrier_lines=billed(A, [1])
        + billed(PLACEHOLDER_TIN, [1])
        + billed("junk", [1]),
        facility_claims=owned(B, [None]),
        enrollments=[{"ein": ein} for ein in (A, A, B, C, None)],
        claim_adjustments=[
            {"new_tax_num": tin} for tin in (A, B, PLACEHOLDER_TIN, "junk")
        ],
    )
    assert [row for row in actual if row[2]] == [
        ("claim_adjustments", "new_tax_num", 4, 2, False),
        ("enrollments", "ein", 3, 2, True),
    ]
    assert len(actual) == 9 and ("members", "segment", 0, 0, False) in actual


def test_source_overlap_counts_distinct_values_and_ignores_null_tins(answer):
    actual = answer(
        "source_overlap",
        carrier_lines=billed(A, [1, 1, 2]) + billed(None, [3]),
        facility_claims=owned(A, [2, 3], clm_id=9),
        clinic_claims=billed(A, [None], owng_prvdr_tin_num=B, clm_id=9),
    )
    assert actual == [
        ("bene_id", False, True, False, 1),
        ("bene_id", True, False, False, 1),
        ("bene_id", True, True, False, 1),
        ("clm_id", False, True, True, 1),
        ("clm_id", True, False, False, 2),
        ("tin", False, False, True, 1),
        ("tin", True, True, True, 1),
    ]


def test_source_is_required_if_tin_falls_below_threshold_without_it(answer):
    actual = answer(
        "trace_identifier_sources",
        carrier_lines=billed(A, [*range(11), 0, None])
        + billed(PLACEHOLDER_TIN, range(11)),
        facility_claims=owned(A, range(2, 12)) + owned(B, range(10)),
    )
    assert actual == [
        (PLACEHOLDER_TIN, *CARRIER, 11, 11, 11, False),
        (A, *CARRIER, 13, 11, 2, True),
        (A, *FACILITY_OWNER_COLUMN, 10, 10, 1, False),
        (B, *FACILITY_OWNER_COLUMN, 10, 10, 10, False),
    ]


def test_claim_conflict_requires_two_distinct_non_null_patients(answer):
    actual = answer(
        "conflicting_claims",
        carrier_lines=billed(None, [1, 1], clm_id=7) + billed(A, [1, None], clm_id=8),
        facility_claims=owned(A, [1, 2], clm_id=None),
        clinic_claims=billed(A, [2], owng_prvdr_tin_num=B, clm_id=7),
    )
    assert actual == [(7, 2, 2, 3)]


def test_tin_is_at_risk_with_fewer_than_eleven_known_members(answer):
    lines = (
        billed(A, [*range(11), 0]) + billed(B, range(1, 12)) + billed(C, range(20, 31))
    )
    actual = answer(
        "verify_people_against_members",
        carrier_lines=lines + billed(D, [*range(10), None]),
        members=[{"bene_id": bene_id} for bene_id in range(11)],
    )
    assert actual == [(A, 11, 11, False), (B, 11, 10, True), (C, 11, 0, True)]


def test_member_links_resolve_through_ids_without_claims_but_not_nulls(answer):
    links = [(0, 50), (1, 50), (50, 0), (2, 2), (3, None), (None, 4)]
    actual = answer(
        "recount_linked_members",
        carrier_lines=billed(A, range(11))
        + billed(B, range(12))
        + billed(C, range(10)),
        member_links=[
            {"old_bene_id": old_id, "new_bene_id": new_id} for old_id, new_id in links
        ],
    )
    assert actual == [(A, 11, 10, False), (B, 12, 11, True)]


def test_tin_format_variants_are_normalized_before_counting(answer):
    variants = [A, "1", "00-0000001", f" {A}\n", "１"]
    lines = [
        row
        for offset, tin in enumerate(variants)
        for row in billed(tin, range(offset, offset + 7))
    ]
    lines += billed(B, range(10)) + billed("00000002X", [11]) + billed("0", range(11))
    assert answer("repair_identifiers", carrier_lines=lines) == [(A, 11, 11, 5)]


def test_corrections_rank_candidates_by_support_then_lowest_tin(answer):
    valid_lines = billed(A, [1], npi=1) + billed(B, [1], npi=2) + billed(C, [1], npi=2)
    malformed_lines = billed("00000000X", [1], npi=1) + billed(
        "00000000X", [1, 1], npi=2
    )
    unmatched_lines = billed("00000000X", [1]) + billed("X00000009", [1], npi=1)
    actual = answer(
        "suggest_identifier_corrections",
        carrier_lines=valid_lines + malformed_lines + unmatched_lines,
    )
    assert actual == [("00000000X", B, 4, 2)]


REMARK_ROWS = [
    *owned(A, [1, 1], remarks=f"{A}, again 00-0000001"),
    *owned(A, [None], remarks=f"x{B}x {PLACEHOLDER_TIN} {C} 1{A}"),
    *owned(A, [2], remarks=""),
    *owned(A, range(11)),
]


def test_remarks_scan_counts_repeated_mentions_of_known_tins(answer):
    lines = billed(B, range(10)) + billed(PLACEHOLDER_TIN, [1])
    actual = answer(
        "scan_remarks_for_identifiers", facility_claims=REMARK_ROWS, carrier_lines=lines
    )
    assert actual == [(A, 4, 1, True), (B, 1, 0, False)]


def test_remarks_scan_requires_matching_record_but_allows_null_patient(answer):
    claims = owned(None, [1, 1, None], remarks=f"{A} {B} {C}") + owned(
        C, [2], remarks=None
    )
    lines = (
        billed(A, [None])
        + billed(C, [*range(10), *range(10), None])
        + billed(D, range(11))
    )
    actual = answer(
        "scan_remarks_for_identifiers", facility_claims=claims, carrier_lines=lines
    )
    assert actual == [(A, 3, 1, False), (C, 3, 1, False)]


def test_remarks_scan_returns_no_rows_without_mentions(answer):
    assert (
        answer("scan_remarks_for_identifiers", facility_claims=owned(A, range(11)))
        == []
    )


def test_redaction_masks_known_and_unknown_tins_but_not_longer_numbers(answer):
    assert answer("redact_remarks", facility_claims=REMARK_ROWS) == [
        (1, "[TIN], again [TIN]", 2),
        (1, "[TIN], again [TIN]", 2),
        (2, "", 0),
        (None, f"x[TIN]x [TIN] [TIN] 1{A}", 3),
    ]
