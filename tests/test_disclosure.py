"""Tests for noise, audits and suppression boundaries. All seeds and identifiers are synthetic."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from math import exp, tanh

import pytest
from pyspark.sql.functions import col, lit

from claimcloak.disclosure import cells, queries, risk
from claimcloak.disclosure.audit import audit_submission
from claimcloak.disclosure.noise import with_noise
from claimcloak.errors import TokenKeyError
from claimcloak.operators import joins
from claimcloak.operators.frames import literal_frame
from claimcloak.sinks.scratch import materialize
from tests.support import make_records_df, collect_sorted_rows, select, make_table_df


def sample_noise(spark, seed, people=50):
    id_list_df = spark.range(20_000).select(
        col("id").cast("string").alias("tin"), lit(people).alias("cnt_bene_id")
    )
    return [
        noisy_count - people
        for _, noisy_count in collect_sorted_rows(with_noise(id_list_df, seed))
    ]


def test_noise_is_two_sided_geometric(spark):
    draws = sample_noise(spark, "seed")
    frequency = Counter(draws)
    for k in range(-6, 7):
        assert frequency[k] / len(draws) == pytest.approx(
            tanh(0.25) * exp(-abs(k) / 2), abs=0.01
        )


def test_noise_is_deterministic_per_seed_and_count(spark):
    draws = sample_noise(spark, "seed")
    assert sample_noise(spark, "seed") == draws
    for other_draws in (
        sample_noise(spark, "another seed"),
        sample_noise(spark, "seed", people=51),
    ):
        assert sum(
            a == b for a, b in zip(draws, other_draws, strict=True)
        ) < 0.15 * len(draws)
    with pytest.raises(TokenKeyError):
        sample_noise(spark, "")


def test_noisy_release_contains_exactly_the_listed_identifiers(spark, awkward_dir):
    exact_counts = dict(select(awkward_dir, "SELECT tin, cnt_bene_id FROM listed"))
    noisy_counts = dict(queries.noisy_count_release(spark, awkward_dir).collect())
    assert noisy_counts.keys() == exact_counts.keys() and noisy_counts != exact_counts
    assert all(abs(noisy_counts[tin] - exact_counts[tin]) <= 30 for tin in exact_counts)


def test_audit_reports_each_violation_and_passes_valid_submission(spark):
    true_counts = {
        "right": 11,
        "miscounted": 12,
        "uncounted": 12,
        "small": 10,
        "left out": 11,
    }
    records_df = make_records_df(
        spark, {tin: range(n) for tin, n in {**true_counts, "000000000": 30}.items()}
    )
    submitted_counts = {
        "right": 11,
        "miscounted": 13,
        "uncounted": None,
        "small": 11,
        "invented": 40,
    }
    schema = "tin string, cnt_bene_id bigint"

    invalid_df = literal_frame(
        spark, {**submitted_counts, "000000000": 30}.items(), schema
    )
    audit = audit_submission(invalid_df, records_df)
    assert not audit.passed
    assert collect_sorted_rows(audit.findings) == [
        ("000000000", "sentinel", 30, 30),
        ("invented", "too_small", 40, 0),
        ("left out", "missing", None, 11),
        ("miscounted", "wrong_count", 13, 12),
        ("small", "too_small", 11, 10),
        ("uncounted", "wrong_count", None, 12),
    ]
    valid_df = literal_frame(
        spark, [row for row in true_counts.items() if row[1] > 10], schema
    )
    assert audit_submission(valid_df, records_df).passed


def test_secondary_suppression_applies_unless_suppressed_total_exceeds_threshold(spark):
    states = ["A"] * 11 + ["B"] * 11 + ["C"] * 10 + [None]
    members_df = literal_frame(
        spark, enumerate(states), "bene_id bigint, state_cd string"
    )
    records_df = make_records_df(
        spark, {"ten hidden": range(32), "eleven hidden": range(33)}
    )
    assert collect_sorted_rows(cells.build_state_cells(records_df, members_df)) == [
        ("eleven hidden", "A", "shown", 11),
        ("eleven hidden", "B", "shown", 11),
        ("eleven hidden", "C", "primary", None),
        ("eleven hidden", "unknown", "primary", None),
        ("ten hidden", "A", "secondary", None),
        ("ten hidden", "B", "shown", 11),
        ("ten hidden", "C", "primary", None),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_placeholder_tins_are_dropped_before_materializing_join_input(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(joins, "materialize", materialize_spy)
    member_rows = [(0, "A"), (0, "A"), (1, None), (None, "B")]
    members_df = literal_frame(spark, member_rows, "bene_id bigint, state_cd string")
    bene_ids_by_tin = {
        "000000000": range(30),
        None: range(30),
        "": [*range(12), *range(12), None],
    }
    assert collect_sorted_rows(
        cells.build_state_cells(make_records_df(spark, bene_ids_by_tin), members_df)
    ) == [
        ("", "A", "primary", None),
        ("", "unknown", "secondary", None),
    ]
    assert [collect_sorted_rows(df) for df in materialized_dfs] == [
        [("", bene_id) for bene_id in range(12)]
    ]


def test_dominance_is_flagged_only_above_75_percent(spark):
    def make_claim_lines(tin, max_amount):
        amounts = [max_amount, "13.50", *["1.00"] * 9, "-4.00"]
        return [
            {
                "tax_num": tin,
                "bene_id": bene_id,
                "pmt_amt": Decimal(amount),
                "load_ts": load_ts,
            }
            for bene_id, amount in enumerate(amounts)
            for load_ts in (datetime(2025, 1, 1), datetime(2025, 2, 1))
        ]

    lines_df = make_table_df(
        spark,
        "carrier_lines",
        make_claim_lines("at", "13.50") + make_claim_lines("over", "13.51"),
    )
    assert collect_sorted_rows(risk.flag_dominated_totals(lines_df)) == [
        ("at", 11, Decimal("36.00"), Decimal("27.00"), False),
        ("over", 11, Decimal("36.01"), Decimal("27.01"), True),
    ]
