"""Shared helpers for the predefined queries.

Each package has a `queries` module whose functions take a session and a directory of warehouse
tables, run one job end to end, and return its result. These are trial runs: tokens are generated
with a publicly known key, and all output is written to scratch space. A production release calls
the same jobs with its own key and databases.
"""

import atexit
from collections.abc import Iterable
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimcloak.functions.tokens import Tokenizer
from claimcloak.operators.counts import count_people_and_claims, build_suppressed_list
from claimcloak.operators.tokenize import with_tokens
from claimcloak.plans.tables import ID_LIST_TABLE, TOKEN_LIST_TABLE
from claimcloak.reporting import CONSOLE_REPORTER, Reporter
from claimcloak.sinks.database import Database
from claimcloak.sinks.scratch import new_scratch_path
from claimcloak.sources.warehouse import (
    CLAIM_TABLES,
    REGISTRY_TABLES,
    read_records,
    table_path,
)

# Publicly known keys for trial runs. They provide no security.
FIXTURE_KEY = "fixture-key"
OTHER_KEY = "other-key"
NOISE_SEED = "fixture-seed"
TOKENIZER = Tokenizer(FIXTURE_KEY)

# Reporter for trial runs. The default masks identifiers; callers can override it.
REPORTER: ContextVar[Reporter] = ContextVar("trial_reporter", default=CONSOLE_REPORTER)


def create_empty_database(spark: SparkSession) -> Database:
    """Create a database in scratch space. If the catalog is persistent, drop it on exit."""
    database = Database.create(
        spark, f"trial_{uuid4().hex}", new_scratch_path(spark, "database")
    )
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        atexit.register(_drop_database, database)
    return database


def create_claims_database(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] = CLAIM_TABLES + REGISTRY_TABLES,
) -> Database:
    """Create a database of external tables backed by the files in `data_dir`."""
    database = create_empty_database(spark)
    database.attach({table: table_path(data_dir, table) for table in tables})
    return database


def id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsuppressed identifiers in the current claims, with a blank token."""
    return build_suppressed_list(count_people_and_claims(read_records(spark, data_dir)))


def token_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsuppressed identifiers in the current claims, with their trial tokens."""
    return with_tokens(id_list(spark, data_dir), TOKENIZER)


def create_id_list_database(spark: SparkSession, data_dir: str) -> Database:
    """Create a database containing `puf_tin_list`, the input to stage two."""
    database = create_empty_database(spark)
    database.replace(ID_LIST_TABLE, id_list(spark, data_dir))
    return database


def create_token_list_database(spark: SparkSession, data_dir: str) -> Database:
    """Create a database containing `puf_vtin_list`, the input to jobs on a completed release."""
    database = create_empty_database(spark)
    database.replace(TOKEN_LIST_TABLE, token_list(spark, data_dir))
    return database


def _drop_database(database: Database) -> None:
    """Drop the database. Attached tables are external, so their files are not deleted."""
    if SparkSession.getActiveSession() is not None:
        database.spark.sql(
            "DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": database.name}
        )
