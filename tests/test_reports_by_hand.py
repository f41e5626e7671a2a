"""Test disclosure, history, directory and schema reports against manually computed results.

All identifiers are synthetic.
"""

from collections import Counter
from datetime import date, datetime

from claimcloak import trial
from claimcloak.functions.portable_token import python_token
from claimcloak.functions.tokens import FULL_MODULUS
from tests.by_hand import PLACEHOLDER_TIN, A, B, C, D, billed, owned


def build_column_metadata_rows(schema, table, catalog="extracts", **columns):
    table_fields = {
        "table_catalog": catalog,
        "table_schema": schema,
        "table_name": table,
    }
    return [
        {**table_fields, "column_name": name, "data_type": dtype}
        for name, dtype in columns.items()
    ]


def test_suppression_loss_excludes_people_covered_by_released_identifiers(answer):
    actual = answer(
        "suppression_summary",
        carrier_lines=billed(B, [*range(5, 15), None]) + billed("", range(10, 21)),
        facility_claims=owned(PLACEHOLDER_TIN, [0, 99]),
        clinic_claims=billed(A, range(11), owng_prvdr_tin_num=A),
    )
    assert actual == [
        ("no_token", 1, 11, 11, 10),
        ("released", 1, 22, 11, 0),
        ("sentinel", 1, 2, 2, 1),
        ("too_small", 1, 11, 10, 4),
    ]


def test_threshold_sweep_keeps_only_groups_strictly_above_threshold(answer):
    lines = (
        billed(A, range(11))
        + billed(B, range(6, 16))
        + billed(C, range(20, 25), clm_id=0)
    )
    lines += billed(PLACEHOLDER_TIN, range(200)) + billed(D, [None], clm_id=77)
    assert answer("threshold_sweep", carrier_lines=lines) == [
        (0, 3, 21, 16),
        (5, 2, 16, 16),
        (10, 1, 11, 11),
        (20, 0, 0, 0),
        (50, 0, 0, 0),
        (100, 0, 0, 0),
    ]


def test_rollup_totals_include_suppressed_quarters_and_undated_rows(answer):
    lines = billed(A, range(11), clm_thru_dt=date(2024, 3, 31))
    lines += billed(A, range(5, 15), clm_thru_dt=date(2024, 4, 1))
    lines += billed(A, range(11), clm_thru_dt=date(1900, 1, 1), clm_id=50)
    lines += billed(A, [0, 20], clm_thru_dt=None) + billed(PLACEHOLDER_TIN, range(11))
    assert answer("period_rollup_counts", carrier_lines=lines) == [
        (A, "1900", 11, 1),
        (A, "1900-Q1", 11, 1),
        (A, "2024", 15, 15),
        (A, "2024-Q1", 11, 11),
        (A, "all", 16, 17),
    ]


def test_small_counties_roll_up_to_state_and_small_states_to_remainder(answer):
    locations = (
        [("S1", "C1")] * 11 + [("S1", "C2")] * 10 + [("S1", None)] + [("S2", "C1")] * 10
    )
    actual = answer(
        "generalize_geography",
        carrier_lines=billed(A, range(33)) + billed(B, [*range(11), *range(22, 32)]),
        members=[
            {"bene_id": person_id, "state_cd": state, "county_cd": county}
            for person_id, (state, county) in enumerate(locations)
        ],
    )
    assert actual == [
        (A, "county", "S1", "C1", 11),
        (A, "rest", "*", "*", 11),
        (A, "state", "S1", "*", 11),
        (B, "county", "S1", "C1", 11),
    ]


def test_differencing_risk_flags_increase_of_ten_but_not_eleven(answer):
    old_ts = datetime(2025, 3, 31, 23, 59, 59)
    new_ts = datetime(2025, 4, 1)
    lines = [
        row
        for tin, old_count, new_count in (
            (A, 11, 21),
            (B, 11, 22),
            (C, 10, 12),
            (D, 11, 11),
        )
        for person_count, load_ts in ((old_count, old_ts), (new_count, new_ts))
        for row in billed(tin, range(person_count), load_ts=load_ts)
    ]
    assert answer("differencing_risk", carrier_lines=lines) == [
        (A, date(2025, 7, 1), 11, 21, 10)
    ]


def test_rounding_counts_up_merges_equivalence_classes(answer):
    sizes = [15] * 10 + [11, 20, 10]
    lines = [
        row for i, size in enumerate(sizes) for row in billed(f"t{i}", range(size))
    ]
    actual = answer("count_fingerprint_risk", carrier_lines=lines)
    assert actual == [(1, 3, 2, 12), (5, 2, 1, 1), (10, 1, 0, 0), (100, 1, 0, 0)]


def test_linkage_risk_flags_token_only_if_true_identifier_has_most_matches(answer):
    tin_npi_pairs = [(A, 1), (A, 2), (B, 3), (B, 4), (C, 5)]
    enrollments = [(1, A), (1, A), (2, A), (2, B), (3, B), (4, C), (6, C)]
    lines = [
        row for tin, npi in tin_npi_pairs for row in billed(tin, range(11), npi=npi)
    ]
    actual = answer(
        "provider_linkage_risk",
        carrier_lines=lines + billed(C, range(10), npi=6),
        enrollments=[{"npi": npi, "ein": ein} for npi, ein in enrollments],
    )
    assert actual == [(A, 2, 1, 0, True), (B, 2, 1, 1, False), (C, 1, 0, 0, False)]


def test_collision_audit_matches_python_reference(answer):
    tins = [f"{number:09d}" for number in range(1, 121)]
    lines = [
        row
        for tin in [*tins, "junk", PLACEHOLDER_TIN]
        for row in billed(tin, range(11))
    ]
    actual = answer(
        "token_collision_audit", carrier_lines=lines + billed("555555555", range(10))
    )
    assert [row[0] for row in actual] == [10**3, 10**6, 10**9, 10**12, FULL_MODULUS]
    for modulus, *metrics in actual:
        group_sizes = Counter(
            python_token(tin, trial.FIXTURE_KEY, modulus) for tin in tins
        ).values()
        assert metrics == [
            120,
            len(group_sizes),
            sum(n for n in group_sizes if n > 1),
            max(group_sizes),
        ]
    assert actual[0][3] > 0


def test_recount_applies_latest_adjustment_and_breaks_ties_by_highest_id(answer):
    adjustments = [
        (9, "U", 0, 0, A, 1),
        (1, "D", 0, None, None, 2),
        (2, "D", 500, None, None, 1),
        (3, "U", 500, 99, B, 1),
        (4, "U", 200, 201, C, 1),
        (5, "d", 300, None, None, 1),
    ]
    fields = ("adj_id", "action_cd", "clm_id", "bene_id", "new_tax_num")
    people_by_tin = {
        A: range(11),
        B: range(100, 110),
        C: range(200, 212),
        D: range(300, 311),
    }
    actual = answer(
        "recount_after_adjustments",
        carrier_lines=[
            row
            for tin in people_by_tin
            for row in billed(tin, people_by_tin[tin], line_num=1) * 2
        ],
        claim_adjustments=[
            dict(
                zip(fields, values, strict=True),
                line_num=1,
                adj_ts=datetime(2025, month, 1),
            )
            for *values, month in adjustments
        ],
    )
    assert actual == [
        (A, "withdrawn", 11, 10),
        (B, "added", 10, 11),
        (C, "recounted", 12, 11),
    ]


def test_release_diff_hides_suppressed_counts(answer):
    old_year = {"clm_thru_dt": date(2024, 12, 31)}
    new_year = {"clm_thru_dt": date(2025, 1, 1)}
    lines = [
        row
        for tin, old_count, new_count in (
            (A, 11, 10),
            (B, 10, 11),
            (C, 11, 11),
            (D, 11, 11),
        )
        for row in billed(tin, range(old_count), **old_year)
        + billed(tin, range(new_count), **new_year)
    ]
    lines += billed(D, [0], clm_id=99, **new_year) + billed(A, [50], clm_thru_dt=None)
    assert answer("release_diff", carrier_lines=lines) == [
        (A, "dropped", 11, 11, None, None),
        (B, "added", None, None, 11, 11),
        (C, "same", 11, 11, 11, 11),
        (D, "changed", 11, 11, 11, 12),
    ]


def test_rolling_window_drops_people_after_twelve_months_without_claims(answer):
    lines = billed(A, range(12), clm_thru_dt=date(2024, 1, 31))
    lines += billed(A, range(2, 13), clm_thru_dt=date(2024, 6, 1), clm_id=70)
    claim_dates = [date(2024, 12, 31), date(2025, 1, 1), date(2025, 6, 1), None]
    lines += [
        row
        for day in claim_dates
        for row in billed(PLACEHOLDER_TIN, [None], clm_thru_dt=day)
    ]
    assert answer("rolling_year_list", carrier_lines=lines) == [
        (A, date(2024, 1, 1), 12, 12),
        (A, date(2024, 6, 1), 13, 13),
        (A, date(2024, 12, 1), 13, 13),
        (A, date(2025, 1, 1), 11, 1),
    ]


def test_claims_runout_includes_entire_cutoff_day(answer):
    lines = billed(A, range(10), load_ts=datetime(2025, 3, 31, 23, 59))
    lines += billed(A, [0, 10], load_ts=datetime(2025, 4, 30, 23, 59))
    lines += billed(PLACEHOLDER_TIN, [11], load_ts=datetime(2025, 5, 1))
    lines += billed(B, range(20, 31), load_ts=datetime(2026, 1, 1))
    assert [row[1:] for row in answer("claims_runout", carrier_lines=lines)] == [
        (0, 0, 10, 2, 23),
        (30, 1, 11, 2, 23),
        (90, 1, 12, 2, 23),
        (180, 1, 12, 2, 23),
    ]


def test_threshold_applies_per_token_provider_pair(answer):
    pair_counts = [
        (A, 1, 11),
        (A, 2, 12),
        (A, 3, 10),
        (A, None, 11),
        ("junk", 1, 11),
        (PLACEHOLDER_TIN, 1, 11),
    ]
    actual = answer(
        "token_provider_pairs",
        carrier_lines=[
            row
            for tin, npi, n in pair_counts
            for row in billed(tin, range(n), npi=npi) * 2
        ],
        providers=[{"npi": 1, "specialty": "eyes", "state_cd": "S1"}],
    )
    token = python_token(A, trial.FIXTURE_KEY, FULL_MODULUS)
    assert actual == [(token, 1, "eyes", "S1", 11, 11), (token, 2, None, None, 12, 12)]


def test_primary_identifier_ranks_by_person_count_then_claim_count_then_lowest_tin(
    answer,
):
    lines = billed(A, range(11), npi=1, clm_id=0) + billed(B, range(9, 20), npi=1)
    lines += (
        billed(D, range(11), npi=2)
        + billed(C, range(11), npi=2)
        + billed(A, [None], npi=2)
    )
    lines += billed(PLACEHOLDER_TIN, range(50), npi=2) + billed(A, range(10), npi=3)
    actual = answer("primary_identifier_per_provider", carrier_lines=lines)
    assert actual == [(1, B, 11, 2, 0.55), (2, C, 11, 3, 1.0)]


def test_schema_validation_requires_exact_column_names_and_types(answer):
    id_columns = {"bene_id": "BIGINT", "clm_id": "BIGINT"}
    columns = [
        *build_column_metadata_rows(
            "db", "fine", tax_num="STRING", tax_num2="STRING", **id_columns
        ),
        *build_column_metadata_rows("db", "loud", TAX_NUM="STRING", **id_columns),
        *build_column_metadata_rows("db", "numeric", tax_num="DECIMAL", **id_columns),
        *build_column_metadata_rows(
            "other", "fine", tax_num="STRING", bene_id="BIGINT", CLM_ID="BIGINT"
        ),
    ]
    assert [
        row[1:] for row in answer("validate_source_schemas", catalog_columns=columns)
    ] == [
        ("db", "fine", "tax_num", True, "STRING", "BIGINT", "BIGINT", True),
        ("db", "loud", "TAX_NUM", False, "STRING", "BIGINT", "BIGINT", False),
        ("db", "numeric", "tax_num", True, "DECIMAL", "BIGINT", "BIGINT", False),
        ("other", "fine", "tax_num", True, "STRING", "BIGINT", None, False),
    ]


def test_schema_drift_reports_case_change_as_removal_and_addition(answer):
    columns = [
        *build_column_metadata_rows(
            "rif2024", "lines", tax_num="STRING", npi="INT", bene_id="BIGINT"
        ),
        *build_column_metadata_rows(
            "rif2025", "lines", TAX_NUM="STRING", npi="BIGINT", bene_id="BIGINT"
        ),
        *build_column_metadata_rows("rif2025", "new", clm_id="BIGINT"),
        *build_column_metadata_rows(
            "rif2025", "elsewhere", catalog="sandbox", clm_id="BIGINT"
        ),
    ]
    assert answer("schema_drift", catalog_columns=columns) == [
        ("lines", "TAX_NUM", "added", None, "STRING", False),
        ("lines", "npi", "retyped", "INT", "BIGINT", False),
        ("lines", "tax_num", "removed", "STRING", None, True),
        ("new", "clm_id", "added", None, "BIGINT", True),
    ]


def test_payments_use_lower_median_and_include_suppressed_groups_in_overall_stats(
    answer,
):
    lines = [
        row for n in range(12) for row in billed(A, [n], service_cd="X", pmt_amt=n - 2)
    ]
    lines += [{**lines[0], "load_ts": datetime(2026, 1, 1)}] + billed(
        A, [None], service_cd="X"
    )
    lines += billed(B, range(10), service_cd="X", pmt_amt=100)
    lines += billed(PLACEHOLDER_TIN, range(30), service_cd="X", pmt_amt=900) + billed(
        A, range(11)
    )
    lines += billed(A, range(11), service_cd="")
    token = python_token(A, trial.FIXTURE_KEY, FULL_MODULUS)
    assert answer("publish_service_payments", carrier_lines=lines) == [
        (token, "", 11, 11, None, None, None),
        (token, "X", 12, 13, 42, 3, 8),
    ]
