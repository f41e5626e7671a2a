"""Test that linked tables disclose no small counts and limit secondary suppression."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from claimcloak.disclosure.queries import protect_linked_tables
from tests.support import select

QUARTERS = ["2024-Q1", "2024-Q2", "2025-Q1", "2025-Q4"]
ALL_CELLS_SQL = """
    SELECT tin, state, period, count(DISTINCT bene_id)
    FROM listed
    JOIN records USING (tin)
    LEFT JOIN members USING (bene_id),
         unnest([coalesce(state_cd, 'unknown'), '*']) AS states (state),
         unnest([
             year(clm_thru_dt) || '-Q' || quarter(clm_thru_dt), year(clm_thru_dt)::VARCHAR, 'all'
         ]) AS periods (period)
    WHERE bene_id IS NOT NULL AND period IS NOT NULL
    GROUP BY ALL
"""


def tabulate(patients):
    """Count patients per (state, period) cell, including margins, from (state, quarters) pairs."""
    return Counter(
        (state, period)
        for home_state, quarters in patients
        for state in (home_state, None)
        for period in {"all", *quarters, *(quarter[:4] for quarter in quarters)}
    )


def find_small_differences(cells):
    """Return keys of shown cells that reveal a count of 1-10 when subtracted from a shown margin."""
    shown_counts = {
        cell[:3]: cell.cnt_bene_id for cell in cells if cell.status == "shown"
    }
    return [
        (tin, state, period)
        for (tin, state, period), count in shown_counts.items()
        for margin in product([tin], [state, "*"], [period, period[:4], "all"])
        if 1 <= shown_counts.get(margin, count) - count <= 10
    ]


@pytest.mark.parametrize("warehouse", ["sample_dir", "awkward_dir"])
def test_shown_counts_are_exact_and_margins_leave_no_small_residual(
    spark, request, warehouse
):
    data_dir = request.getfixturevalue(warehouse)
    expected = {row[:3]: row[3] for row in select(data_dir, ALL_CELLS_SQL)}
    cells = protect_linked_tables(spark, data_dir).collect()
    assert sorted(cell[:3] for cell in cells) == sorted(expected)

    shown_keys = set()
    suppressed_by_margin = defaultdict(int)
    for tin, state, period, status, count in cells:
        expected_count = expected[tin, state, period]
        assert (status == "primary") == (expected_count <= 10)
        assert count == (expected_count if status == "shown" else None)
        if status == "shown":
            shown_keys.add((tin, state, period))
        elif state != "*":
            suppressed_by_margin[tin, "*", period] += expected_count
    assert all((tin, "*", "all") in shown_keys for tin, _, _ in expected)
    assert all(
        residual > 10
        for margin, residual in suppressed_by_margin.items()
        if margin in shown_keys
    )
    assert not find_small_differences(cells)
    status_counts = Counter(cell.status for cell in cells)
    assert 0 < status_counts["secondary"] < status_counts["shown"]
