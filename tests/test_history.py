"""Tests for incremental loads, adjustments and release history. All identifiers are synthetic."""

from datetime import date

import pytest

from claimcloak.errors import ReleaseError
from claimcloak.history import adjustments, releases
from claimcloak.history.incremental import IncrementalList
from claimcloak.operators.frames import literal_frame
from claimcloak.policy import Policy
from claimcloak.sources.warehouse import read_records, read_table
from tests.support import make_records_df, collect_sorted_rows, select


def test_batches_are_counted_exactly_once_despite_replays_and_failed_upsert(
    spark, database, monkeypatch
):
    batches = {
        1: make_records_df(spark, {"early": range(11), "late": [*range(6), None]}),
        2: make_records_df(spark, {"early": range(5, 15), "late": range(10)}),
        4: make_records_df(spark, {"late": [10], "000000000": range(30)}),
    }
    IncrementalList(database, buckets=3).apply(1, batches[1])

    failing_job = IncrementalList(database)
    monkeypatch.setattr(failing_job.counts, "upsert", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_job.apply(2, batches[2])

    for batch_id in (4, 4, 2, 1):
        restarted_job = IncrementalList(database)
        restarted_job.apply(batch_id, batches[batch_id])
        assert collect_sorted_rows(restarted_job.id_list()) == [
            ("early", 15, 15, 1),
            ("late", 11, 11, 4),
        ]
    with pytest.raises(ReleaseError, match="renumber"):
        restarted_job.apply(3, batches[1])


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_null_ids_duplicates_and_empty_batches_do_not_affect_counts(
    spark, database, id_type
):
    batches = [
        [("a", 1, 1), ("a", 1, 1), ("a", None, 2), (None, 5, 5)],
        [],
        [("b", None, None)],
        [("a", 1, 1), ("a", 2, None), ("a", 2, None), ("", 1, 1), ("", 2, 1)],
    ]
    incremental = IncrementalList(database, Policy(threshold=1))
    for batch_id, rows in enumerate(batches, start=1):
        records_df = literal_frame(
            spark, rows, "tin string, bene_id bigint, clm_id bigint"
        )
        id_columns = {
            name: records_df[name].cast(id_type) for name in ("bene_id", "clm_id")
        }
        incremental.apply(batch_id, records_df.withColumns(id_columns))
    assert collect_sorted_rows(incremental.id_list()) == [("", 2, 1, 4), ("a", 2, 2, 4)]
    assert incremental.ledger.parts() == [1, 2, 3, 4]


def test_merge_quarantines_invalid_rows_and_is_idempotent(spark, awkward_dir, database):
    lines_df = read_table(spark, awkward_dir, "carrier_lines")
    feed_df = read_table(spark, awkward_dir, "claim_adjustments")
    duplicated_feed_result = collect_sorted_rows(
        adjustments.save_merged_lines(lines_df, feed_df.union(feed_df), database)
    )
    assert (
        collect_sorted_rows(adjustments.save_merged_lines(lines_df, feed_df, database))
        == duplicated_feed_result
    )

    has_null_key = "clm_id IS NULL OR line_num IS NULL"
    has_unknown_action = "coalesce(action_cd, '') NOT IN ('U', 'D')"
    rejected_feed_df = database.read(adjustments.FEED_QUARANTINE_TABLE)
    assert collect_sorted_rows(
        rejected_feed_df.drop("reject_reason")
    ) == collect_sorted_rows(feed_df.where(f"{has_null_key} OR {has_unknown_action}"))
    assert {row.reject_reason for row in rejected_feed_df.collect()} == {
        "null_key",
        "unknown_action",
    }
    rejected_lines_df = database.read(adjustments.LINES_QUARANTINE_TABLE)
    assert collect_sorted_rows(rejected_lines_df) == collect_sorted_rows(
        lines_df.where(has_null_key)
    )


@pytest.mark.parametrize(
    ("day", "cut"),
    [(date(2024, 12, 31), "2024-10-01"), (date(2025, 1, 1), "2025-01-01")],
)
def test_as_of_query_reproduces_past_release(spark, sample_dir, day, cut):
    history_df = releases.build_list_history(read_records(spark, sample_dir, "load_ts"))
    expected_sql = f"""
        SELECT tin, count(DISTINCT bene_id) AS people, count(DISTINCT clm_id) FROM records
        WHERE load_ts < '{cut}' AND tin <> '000000000' GROUP BY tin HAVING people > 10
    """
    assert collect_sorted_rows(releases.get_list_as_of(history_df, day)) == sorted(
        select(sample_dir, expected_sql)
    )
