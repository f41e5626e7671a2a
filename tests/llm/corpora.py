"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimcloak.llm.sql import get_corpus_sql
from claimcloak.operators.frames import literal_frame
from claimcloak.sources.warehouse import table_path

# Output and internal column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMNS = (
    "key row repeat place size score kept copies copy shard number length offset leaf line node "
    "group winner precedence text_sha256 stratum layout host rank part vector a.b"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) tuples, adding columns with conflicting names."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        literal_frame(spark, padded_rows, "doc_id long, text string, source string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.select("*", *[lit("extra").alias(name) for name in extra_columns])


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words that are very unlikely to share a passage with another call."""
    stems = ["w", "é", "Long-Word-", "語"]
    return [f"{rng.choice(stems)}{rng.randrange(10**6)}" for _ in range(num_words)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def assert_matches_sql(spark: SparkSession, query, data_dir: str) -> None:
    """Assert that the query matches its DuckDB reference SQL in column names, types and rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = pa.table(connection.sql(get_corpus_sql(query)))
    actual = query(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in expected.schema.names]
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )
