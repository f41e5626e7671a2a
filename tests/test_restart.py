"""Test that resuming after a crash at any step gives identical output or raises. Keys are synthetic."""

from itertools import count

import pytest
from pyspark.sql.functions import col

from claimcloak import Database, Policy, resume_release, run_release, trial
from claimcloak.errors import ReleaseError, TokenKeyError
from claimcloak.functions.portable_token import python_token
from claimcloak.plans.run_record import read_saved_policy
from claimcloak.plans.tables import ID_LIST_TABLE, RELEASE_TABLES, TOKEN_LIST_TABLE
from claimcloak.reporting import SILENT_REPORTER
from tests.by_hand import A, B, C
from tests.support import make_records_df, collect_sorted_rows

KEY = "test-key"
MODULUS = 10**12
STRICT = Policy(threshold=20)
# The new run filters out bene_id 0 so that its counts also differ from the previous release's.
NEW_RUN_OPTIONS = {
    "dry_run": False,
    "where": "bene_id > 0",
    "policy": STRICT,
    "reporter": SILENT_REPORTER,
}
EXPECTED = [(A, python_token(A, KEY, MODULUS), 21, 21)]


class SimulatedCrash(BaseException):
    """Simulated cluster failure. Extends BaseException to bypass error handlers, as a real crash would."""


class CrashingDatabase(Database):
    """Database that raises SimulatedCrash after a given number of catalog or data file changes."""

    def __init__(self, database: Database, crash_after: int) -> None:
        super().__init__(database.spark, database.name)
        self.changes_left = crash_after

    def remember(self, name, text):
        super().remember(name, text)
        self._count_change()

    def _fill(self, table, df):
        super()._fill(table, df)
        self._count_change()

    def _sql(self, statement, table, /, **values):
        result = super()._sql(statement, table, **values)
        if not statement.startswith("SHOW"):
            self._count_change()
        return result

    def _count_change(self):
        self.changes_left -= 1
        if not self.changes_left:
            raise SimulatedCrash


@pytest.fixture(scope="module")
def claims(spark):
    database = trial.create_empty_database(spark)
    records_df = make_records_df(
        spark, {A: range(22), B: range(21), C: range(12)}
    ).coalesce(1)
    database.replace("lines", records_df.withColumn("tax_num", col("tin")).drop("tin"))
    return database


def test_resume_after_crash_at_each_step_recovers_or_raises(claims, database):
    outcomes = []
    for crash_after in count(1):
        if not outcomes or outcomes[-1] == "resumed":
            run_release(
                claims, database, "old-key", dry_run=False, reporter=SILENT_REPORTER
            )
        try:
            run_release(
                claims,
                CrashingDatabase(database, crash_after),
                KEY,
                MODULUS,
                **NEW_RUN_OPTIONS,
            )
            break
        except SimulatedCrash:
            try:
                assert (
                    collect_sorted_rows(
                        resume_release(database, KEY, reporter=SILENT_REPORTER)
                    )
                    == EXPECTED
                )
                assert read_saved_policy(database, TOKEN_LIST_TABLE) == STRICT
                outcomes.append("resumed")
            except ReleaseError as exc:
                assert "no counts" in str(exc)
                outcomes.append("refused")
        assert database.table_names() == sorted(RELEASE_TABLES)
    # Crash points: save the run record, then per table: create, write, mark complete, drop old, rename.
    assert outcomes == ["refused"] * 3 + ["resumed"] * 13
    assert collect_sorted_rows(database.read(TOKEN_LIST_TABLE)) == EXPECTED


def test_resume_rejects_mismatched_token_settings_and_works_without_summary(
    claims, database
):
    run_release(
        claims,
        Database(database.spark, database.name, "orc"),
        KEY,
        MODULUS,
        **NEW_RUN_OPTIONS,
    )
    for table in set(RELEASE_TABLES) - {ID_LIST_TABLE}:
        database.drop(table)
    for overrides in (
        {"key": "other"},
        {"modulus": 10**9},
        {"token_function": python_token},
    ):
        with pytest.raises(TokenKeyError):
            resume_release(database, **{"key": KEY, **overrides})
    assert KEY not in database.recall("run")
    assert (
        collect_sorted_rows(resume_release(database, KEY, reporter=SILENT_REPORTER))
        == EXPECTED
    )
    assert database.details(TOKEN_LIST_TABLE)["Provider"] == "orc"
