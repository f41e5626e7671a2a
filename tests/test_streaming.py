"""Streaming jobs match a reference result despite out-of-order rows, duplicates and batch replay.

The key and all rows are synthetic test data.
"""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimcloak.errors import TokenKeyError
from claimcloak.functions.portable_token import python_token
from claimcloak.functions.tokens import FULL_MODULUS, Tokenizer
from claimcloak.streaming.counts import QuarterlyCountsStream, TokenListStream
from claimcloak.streaming.job import STATE_SETTINGS, open_streams
from claimcloak.streaming.lines import AdjustmentStream, TokenizedLinesStream
from claimcloak.streaming.monitors import ThresholdCrossingStream, WeeklyQualityStream
from tests.support import collect_sorted_rows
from tests.warehouses import build_arrow_schema, generate_edge_case_rows

ROWS = generate_edge_case_rows(seed=2)
CARRIER_LINES = ROWS["carrier_lines"]
SENTINEL = "000000000"
ID_COLUMNS = [
    ("carrier_lines", "tax_num"),
    ("facility_claims", "owng_prvdr_tin_num"),
    ("clinic_claims", "tax_num"),
    ("clinic_claims", "owng_prvdr_tin_num"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on two batches of randomly ordered rows and return its result after each.

    The checkpoint commit log is cleared between runs to simulate a crash just after writing
    output, so the restarted job replays the first batch.
    """

    def run_job(job_class, *args):
        results = []
        for batch_index in (0, 1):
            job = job_class(spark, str(tmp_path / "job"), *args)
            for table in job.tables:
                shuffled = random.Random(0).sample(ROWS[table], len(ROWS[table]))
                input_dir = tmp_path / "inbox" / table
                input_dir.mkdir(parents=True, exist_ok=True)
                batch = pa.Table.from_pylist(
                    shuffled[batch_index::2], build_arrow_schema(table)
                )
                pq.write_table(batch, input_dir / f"{batch_index}.parquet")
            for commit in tmp_path.glob("job/checkpoints/*/commits/*"):
                commit.unlink()
            job.catch_up(open_streams(spark, str(tmp_path / "inbox"), job.tables), 2)
            results.append(collect_sorted_rows(job.result()))
        assert (
            not spark.streams.active
            and spark.conf.get("spark.sql.shuffle.partitions") == "4"
        )
        assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
        return results

    return run_job


def token(tin):
    try:
        return python_token(tin or "", "key", FULL_MODULUS)
    except ValueError:
        return None


def get_publishable_counts(keyed_rows):
    """Count distinct beneficiaries and claims per publishable key. Each key starts with a TIN."""
    bene_ids = defaultdict(set)
    claim_ids = defaultdict(set)
    for key, row in keyed_rows:
        bene_ids[key].add(row["bene_id"])
        claim_ids[key].add(row["clm_id"])
    counts = [
        (*key, len(bene_ids[key] - {None}), len(claim_ids[key] - {None}))
        for key in bene_ids
    ]
    return sorted(
        row for row in counts if row[0] not in (None, SENTINEL) and row[-2] > 10
    )


def read_side_output(spark, tmp_path, name):
    return spark.read.parquet(str(tmp_path / "job" / name))


def test_token_list(run):
    intermediate, final = run(TokenListStream, Tokenizer("key"))
    counts = get_publishable_counts(
        ((row[column],), row) for table, column in ID_COLUMNS for row in ROWS[table]
    )
    assert final == [
        (tin, token(tin), people, claims) for tin, people, claims in counts
    ]
    assert 0 < len(intermediate) < len(final) and all(
        row[2] > 10 for row in intermediate
    )


def test_rejects_restart_with_different_key_or_modulus(spark, tmp_path):
    TokenListStream(spark, str(tmp_path), Tokenizer("key"))
    for tokenizer in (Tokenizer("another key"), Tokenizer("key", modulus=1000)):
        with pytest.raises(TokenKeyError):
            TokenListStream(spark, str(tmp_path), tokenizer)


def test_running_job_processes_each_new_file(spark, tmp_path):
    job = AdjustmentStream(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "claim_adjustments"
    input_dir.mkdir()
    base_row = {"clm_id": 1, "line_num": 1, "adj_ts": datetime(2025, 1, 1)}
    streams = open_streams(spark, str(tmp_path), job.tables)
    with job.running(streams, processingTime="200 milliseconds") as queries:
        for adj_id, action, expected_adj_id in [(5, "U", 5), (7, "D", 7), (6, "U", 7)]:
            row = {**base_row, "adj_id": adj_id, "action_cd": action}
            batch = pa.Table.from_pylist([row], build_arrow_schema("claim_adjustments"))
            pq.write_table(batch, tmp_path / "upload")
            (tmp_path / "upload").rename(input_dir / f"{adj_id}.parquet")
            for query in queries:
                query.processAllAvailable()
            assert [row.adj_id for row in job.result().collect()] == [expected_adj_id]


def test_quarterly_counts(run, spark, tmp_path):
    on_time_rows, late_count = [], 0
    for row in CARRIER_LINES:
        service_date = row["clm_thru_dt"]
        if service_date and row["tax_num"] is not None:
            quarter_start = date(
                service_date.year, (service_date.month - 1) // 3 * 3 + 1, 1
            )
            quarter_end = (quarter_start + timedelta(95)).replace(day=1) - timedelta(1)
            if (row["load_ts"].date() - quarter_end).days > 90:
                late_count += 1
            else:
                on_time_rows.append(((row["tax_num"], quarter_start), row))
    assert run(QuarterlyCountsStream)[-1] == get_publishable_counts(on_time_rows) != []
    assert read_side_output(spark, tmp_path, "late_lines").count() == late_count


def test_threshold_crossings(run):
    first_seen = defaultdict(dict)
    for row in sorted(CARRIER_LINES, key=lambda row: row["load_ts"]):
        if row["tax_num"] not in (None, SENTINEL) and row["bene_id"] is not None:
            first_seen[row["tax_num"]].setdefault(row["bene_id"], row["load_ts"])
    load_times = {
        tin: list(ts_by_bene.values()) for tin, ts_by_bene in first_seen.items()
    }
    intermediate, final = run(ThresholdCrossingStream)
    assert final == sorted(
        (tin, ts[0], ts[10]) for tin, ts in load_times.items() if len(ts) > 10
    )
    assert intermediate and not set(intermediate) <= set(final)


def test_weekly_quality(run):
    metrics = defaultdict(lambda: [0] * 5)
    for table, column in ID_COLUMNS:
        for row in ROWS[table]:
            load_date = row["load_ts"].date()
            tin = row[column]
            counts = metrics[table, column, load_date - timedelta(load_date.weekday())]
            counts[0] += 1
            counts[
                1 if tin is None else 2 if tin == SENTINEL else 3 if token(tin) else 4
            ] += 1
    assert run(WeeklyQualityStream)[-1] == sorted(
        (*key, *row) for key, row in metrics.items()
    )


def test_tokenized_lines(run, spark, tmp_path):
    valid_rows = [
        (row["clm_id"], row["line_num"], row["bene_id"], token(row["tax_num"]))
        for row in CARRIER_LINES
        if token(row["tax_num"]) and row["tax_num"] != SENTINEL
    ]
    assert Counter(run(TokenizedLinesStream, Tokenizer("key"))[-1]) == Counter(
        set(valid_rows)
    )
    assert read_side_output(spark, tmp_path, "quarantine").count() == len(
        CARRIER_LINES
    ) - len(valid_rows)
    output_df = read_side_output(spark, tmp_path, "tokenized_lines")
    assert output_df.columns == ["clm_id", "line_num", "bene_id", "vtin"]


def test_adjustments(run, spark, tmp_path):
    latest, rejected_count = {}, 0
    for row in sorted(
        ROWS["claim_adjustments"], key=lambda row: (row["adj_ts"], row["adj_id"])
    ):
        key = (row["clm_id"], row["line_num"])
        if None in key or row["action_cd"] not in ("U", "D"):
            rejected_count += 1
        elif row["action_cd"] == "D":
            latest[key] = (row["adj_id"], True, None, None)
        else:
            latest[key] = (row["adj_id"], False, row["bene_id"], row["new_tax_num"])
    assert run(AdjustmentStream)[-1] == sorted(
        (*key, *row) for key, row in latest.items()
    )
    assert read_side_output(spark, tmp_path, "quarantine").count() == rejected_count
