"""Test that tables, versioned folders and scratch storage handle failed and repeated writes."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from claimcloak import trial
from claimcloak.errors import ReleaseError
from claimcloak.operators.frames import empty_frame, literal_frame
from claimcloak.sinks.database import Database
from claimcloak.sinks.filesystem import exists, fits_size_limit
from claimcloak.sinks.inventory import build_inventory
from claimcloak.sinks.keyed_table import KeyedTable
from claimcloak.sinks.ledger import Ledger
from claimcloak.sinks.scratch import (
    cached,
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
)
from claimcloak.sinks.versions import VersionedFolder
from tests import warehouses
from tests.support import make_failing_df, get_query_plan, collect_sorted_rows


def test_table_can_be_overwritten_from_itself_with_new_schema(spark, tmp_path):
    database = Database.create(
        spark, "spark_catalog.spaced_out", str(tmp_path / "a folder")
    )
    database.replace("numbers", spark.range(3))
    database.replace(
        "numbers", database.read("numbers").selectExpr("id * 2 AS `twice it`")
    )
    assert database.read("numbers").columns == ["twice it"]
    assert collect_sorted_rows(database.read("numbers")) == [(0,), (2,), (4,)]
    assert fits_size_limit(database.read("numbers"), 10**6)
    assert not fits_size_limit(database.read("numbers"), 10)


def test_failed_write_preserves_existing_table_and_creates_no_new_table(
    spark, database
):
    database.replace("kept", spark.range(3))
    for table in ("kept", "never_made"):
        with pytest.raises(PySparkException):
            database.replace(table, make_failing_df(spark.range(5)))
    assert database.table_names() == ["kept"]
    assert database.read("kept").count() == 3
    inventory_df = build_inventory(database, ["kept", "never_made"]).select(
        "table_name", "stored_rows"
    )
    assert collect_sorted_rows(inventory_df) == [("kept", 3), ("never_made", 0)]


def test_format_is_configurable_and_inventory_counts_orphaned_data(spark, database):
    database.replace("numbers", spark.range(3))
    Database(spark, database.name, "orc").replace("numbers", spark.range(5))
    assert collect_sorted_rows(build_inventory(database, ["numbers"])) == [
        ("numbers", 5, 5, True, "orc")
    ]
    spark.range(2).write.parquet(f"{database.location}/numbers.versions/1")
    assert build_inventory(database, ["numbers"]).first().stored_rows == 7
    with pytest.raises(ReleaseError, match="format"):
        Database(spark, database.name, "orc LOCATION '/'")


def test_create_rejects_existing_table_and_drop_is_idempotent(spark, database):
    database.create_table("once", spark.range(1))
    with pytest.raises(ReleaseError, match="already exists"):
        database.create_table("once", spark.range(2))
    database.drop("once")
    database.drop("once")
    assert not database.has("once")


def test_trial_database_is_dropped_at_exit_without_deleting_external_files(
    spark, tmp_path, monkeypatch
):
    exit_handlers = []
    monkeypatch.setattr(
        trial.atexit, "register", lambda *args: exit_handlers.append(args)
    )
    original_get = spark.conf.get
    conf_overrides = {"spark.sql.catalogImplementation": "hive"}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda *args: conf_overrides.get(args[0]) or original_get(*args),
    )
    database = trial.create_claims_database(
        spark, warehouses.write(tmp_path), ["members"]
    )

    ((cleanup, cleanup_arg),) = exit_handlers
    cleanup(cleanup_arg)
    assert not spark.catalog.databaseExists(database.name)
    assert (tmp_path / "members.parquet").exists()


def test_versioned_folder_ignores_uncommitted_versions(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(ReleaseError):
        folder.current_path()
    with folder.new_version() as committed_path:
        spark.range(1).write.parquet(committed_path)
    with pytest.raises(ZeroDivisionError), folder.new_version() as uncommitted_path:
        spark.range(2).write.parquet(uncommitted_path)
        raise ZeroDivisionError
    assert [version.path for version in folder.in_use()] == [committed_path]


def test_upserts_match_dict_semantics_across_compactions_and_replays(spark, tmp_path):
    schema = "name string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, key=["name"], fan_in=2)
    assert table.read().isEmpty()
    expected = {}
    batches = [{"a": 1, "b": 1}, {"a": None}, {}, {"c": 3, "b": 0}, {"a": 5}, {"c": 6}]
    for batch_id, updates in enumerate(batches):
        assert table.upsert(literal_frame(spark, updates.items(), schema), batch_id)
        assert not table.upsert(literal_frame(spark, [("a", 99)], schema), batch_id)
        expected |= updates
        assert dict(table.read().collect()) == expected
    assert get_query_plan(table.read()).count("FileScan") == 2

    matched_df = table.lookup(
        materialize(literal_frame(spark, [("a",), ("z",)], "name string"), "keys")
    )
    assert collect_sorted_rows(matched_df) == [("a", 5)]
    assert get_query_plan(matched_df).index(
        "Exchange hashpartitioning"
    ) < get_query_plan(matched_df).index("LeftSemi")


@pytest.mark.usefixtures("no_broadcast")
def test_ledger_deduplicates_without_shuffling_stored_rows(spark, database):
    ledger = Ledger(database, "seen")
    ledger.add(1, spark.range(50).selectExpr("id % 20 AS value"))
    ledger.add(10, spark.range(15, 23).toDF("value"))
    assert ledger.parts() == [1, 10] and database.table_names() == ["seen"]
    assert collect_sorted_rows(ledger.read(10)) == [(20,), (21,), (22,)]

    unseen_df = ledger.unseen(spark.range(100).selectExpr("id % 25 AS value"))
    assert get_query_plan(unseen_df).count(
        "Exchange"
    ) == 1 and "Bucketed: true" in get_query_plan(unseen_df)
    assert collect_sorted_rows(unseen_df) == [(23,), (24,)]


@pytest.mark.usefixtures("no_broadcast")
def test_ledger_add_shuffles_new_rows_once(spark, database, monkeypatch):
    ledger, plans = Ledger(database, "seen"), []
    ledger.add(1, spark.range(19, -1, -1).toDF("value"))

    def capture_query_plan(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_query_plan(writer._df))
            write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, capture_query_plan(getattr(DataFrameWriter, name))
        )
    ledger.add(2, spark.range(100).selectExpr("id % 23 AS value"))
    assert [plan.count("Exchange") for plan in plans] == [1, 0]
    assert "LessThanOrEqual(value,22)" in plans[-1]
    assert collect_sorted_rows(ledger.read(2)) == [(20,), (21,), (22,)]
    values_per_file = [
        pq.read_table(uri)["value"].to_pylist()
        for uri in database.read("seen").inputFiles()
    ]
    assert sum(map(len, values_per_file)) == 23 and all(
        values == sorted(values) for values in values_per_file
    )


@pytest.mark.parametrize("values", [[], [1], [1, 2, 2]])
def test_ledger_retry_overwrites_uncommitted_partition_even_with_no_new_rows(
    spark, database, values
):
    ledger = Ledger(database, "seen", buckets=3)
    ledger.add(1, empty_frame(spark, "value bigint"))
    ledger.add(2, spark.range(2).toDF("value"))
    spark.range(7, 9).toDF("value").write.parquet(f"{database.location}/seen/part=3")
    with pytest.raises(PySparkException):
        ledger.add(3, make_failing_df(spark.range(5).toDF("value")))
    assert ledger.parts() == [1, 2] and database.table_names() == ["seen"]

    ledger.add(3, literal_frame(spark, [(value,) for value in values], "value bigint"))
    ledger.add(4, empty_frame(spark, "value bigint"))
    assert ledger.parts() == [1, 2, 3, 4]
    assert collect_sorted_rows(database.read("seen")) == [
        (0, 2),
        (1, 2),
        *[(2, 3)] * (2 in values),
    ]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_materialize_writes_to_checkpoint_dir_and_truncates_lineage(spark):
    counts_df = materialize(spark.range(5).groupBy("id").count(), "counts")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in counts_df.inputFiles()
    )
    assert counts_df.count() == 5 and "Aggregate" not in get_query_plan(counts_df)


def test_materialize_with_cleanup_deletes_intermediate_files(spark):
    intermediate_files = []

    def build_result():
        intermediate_df = materialize(spark.range(5), "halfway")
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.where("id > 2")

    assert collect_sorted_rows(
        materialize_with_cleanup(spark, build_result, "outcome")
    ) == [(3,), (4,)]
    assert intermediate_files and not any(
        exists(spark, path) for path in intermediate_files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ReleaseError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(7)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory
