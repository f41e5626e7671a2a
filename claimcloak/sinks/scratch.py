"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimcloak.errors import ReleaseError
from claimcloak.sinks.filesystem import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared scratch path, valid until its scope or the application ends."""
    return f"{_scope.get() or _create_run_folder(spark, _get_checkpoint_dir(spark))}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once, write it to scratch space and read it back.

    This truncates lineage like `checkpoint()`. Parquet is used so that downstream steps get
    column pruning, predicate pushdown and accurate size statistics for join planning.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build_df` and delete any intermediates it materialized."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _write_and_reload(build_df(), path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context and delete it on exit."""
    scope_dir = new_scratch_path(spark, "scope")
    reset_token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(reset_token)
        filesystem, hadoop_path = resolve_hadoop_path(spark, scope_dir)
        filesystem.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit, even on error."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ReleaseError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimcloak-"))
    return sc.getCheckpointDir()


@cache
def _create_run_folder(spark: SparkSession, shared_folder: str) -> str:
    """Create this run's private directory. It holds raw identifiers, so it is deleted on exit."""
    run_dir = f"{shared_folder.rstrip('/')}/claimcloak-{uuid4().hex}"
    filesystem, hadoop_path = resolve_hadoop_path(spark, run_dir)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return run_dir
