"""Tests for exact deduplication. All text is synthetic."""

from hashlib import sha256

import pytest

from claimcloak.llm import queries
from claimcloak.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import assert_matches_sql, documents
from tests.support import get_query_plan, collect_sorted_rows

LONG_TEXT = "word " * 200_000
ROWS = [
    (1, "a b"),
    (2, "ab"),
    (3, "a\x0b\tb"),
    (4, "a \nb"),
    (None, "a  b"),
    (5, "a\xa0b"),
    (6, None),
    (7, ""),
    (8, " "),
    (9, "twice"),
    (9, "twice"),
    (10, LONG_TEXT + "x"),
    (11, LONG_TEXT + "y"),
    *[(doc_id, "hot text") for doc_id in range(100, 120)],
    (120, "hot  text"),
]
EXPECTED = [
    *[(doc_id, 3, 5, doc_id == 3) for doc_id in (1, 2, 3, 4)],
    (5, 5, 1, True),
    *[(doc_id, 8, 3, doc_id == 8) for doc_id in (6, 7, 8)],
    (9, 9, 2, False),
    (9, 9, 2, True),
    (10, 10, 1, True),
    (11, 11, 1, True),
    *[(doc_id, 120, 21, doc_id == 120) for doc_id in range(100, 121)],
    (None, 3, 5, False),
]


@pytest.mark.parametrize(
    "heavy_share", [0.001, 0.3, 1.0], ids=["all heavy", "one", "none"]
)
def test_keeps_same_rows_regardless_of_hot_key_threshold(spark, heavy_share):
    docs = documents(spark, ROWS)
    marked_df = mark_exact_duplicates(docs, heavy_share=heavy_share)
    assert collect_sorted_rows(marked_df.drop("text_sha256")) == EXPECTED
    assert (
        marked_df.where("doc_id = 4").first().text_sha256 == sha256(b"ab").hexdigest()
    )

    deduped_df = drop_exact_duplicates(docs, heavy_share=heavy_share)
    assert deduped_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduped_df)] == [
        3,
        5,
        8,
        9,
        10,
        11,
        120,
    ]


def test_deduplicates_hot_keys_before_shuffle_without_python_udfs(spark):
    plan = get_query_plan(drop_exact_duplicates(documents(spark, ROWS[-21:])))
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, queries.exact_duplicates, sample_dir)
