"""Base classes and helpers for streaming jobs: inputs, storage, startup and recovery."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimcloak.errors import TokenKeyError
from claimcloak.functions.tokens import Tokenizer
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.session import temporarily
from claimcloak.sinks import filesystem
from claimcloak.sinks.keyed_table import KeyedTable
from claimcloak.sources.warehouse import SCHEMAS

Streams = Mapping[str, DataFrame]

# Tokenized to fingerprint a key. Any well-formed TIN works.
PROBE_TIN = "123456789"

# Exact distinct counts keep every ID in state, which outgrows the heap. These settings store the
# state on executor disks and apply unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def open_streams(
    spark: SparkSession, input_dir: str, tables: Iterable[str], **options: Any
) -> dict[str, DataFrame]:
    """Stream Parquet files recursively from `<input_dir>/<table>`, using the declared schemas.

    Options such as `maxBytesPerTrigger` are passed to Spark's file source.
    """
    return {
        table: spark.readStream.schema(SCHEMAS[table])
        .options(recursiveFileLookup=True, **options)
        .parquet(f"{input_dir}/{table}")
        for table in tables
    }


class StreamJob(ABC):
    """A streaming job that stores its outputs and checkpoints in one shared directory.

    A job started on an existing directory resumes from the checkpoints there.

    Attributes:
        tables: The warehouse tables that the job expects as streams.
        schema: The schema of the result table, as a DDL string.
        key: The key columns used to upsert the result.
        newest_by: See `KeyedTable`.
    """

    tables: tuple[str, ...]
    schema: str
    key: Sequence[str]
    newest_by: Sequence[str] = ()

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.policy = policy

    @abstractmethod
    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by names that must be stable across restarts."""

    @cached_property
    def saved(self) -> KeyedTable:
        """The table that the job upserts its result into."""
        result_dir = f"{self.folder}/result"
        return KeyedTable(self.spark, result_dir, self.schema, self.key, self.newest_by)

    def result(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""
        return self.saved.read()

    @contextmanager
    def running(
        self, streams: Streams, state_partitions: int | None = None, **trigger: Any
    ) -> Iterator[list[StreamingQuery]]:
        """Start the job's streaming queries and stop them when the context exits.

        Args:
            streams: The job's `tables` as streams.
            state_partitions: The number of state store partitions, which can't change after the
                first run. Defaults to the session's number of shuffle partitions.
            trigger: Spark trigger options, such as `processingTime="5 minutes"`.
        """
        conf = {
            name: self.spark.conf.get(name, default)
            for name, default in STATE_SETTINGS.items()
        }
        if state_partitions is not None:
            conf["spark.sql.shuffle.partitions"] = str(state_partitions)
        queries = []
        try:
            with temporarily(self.spark, conf):
                for name, writer in self.writers(streams).items():
                    writer.option(
                        "checkpointLocation", f"{self.folder}/checkpoints/{name}"
                    )
                    queries.append(
                        (writer.trigger(**trigger) if trigger else writer).start()
                    )
            yield queries
        finally:
            for query in queries:
                query.stop()

    def catch_up(self, streams: Streams, state_partitions: int | None = None) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        with self.running(streams, state_partitions, availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()

    def _append(self, df: DataFrame, name: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")


class TokenizingJob(StreamJob):
    """A job that issues tokens. Its directory is bound to the first tokenization key used."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tokenizer: Tokenizer,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(spark, folder, policy)
        self.tokenizer = tokenizer
        probe = spark.range(1, numPartitions=1).select(tokenizer.token(lit(PROBE_TIN)))
        fingerprint = hashlib.sha256(str(probe.first()[0]).encode()).hexdigest()
        stored_fingerprints = filesystem.list_child_names(
            spark, f"{folder}/key_fingerprint"
        )
        if not stored_fingerprints:
            filesystem.create_marker(spark, f"{folder}/key_fingerprint/{fingerprint}")
        elif stored_fingerprints != [fingerprint]:
            raise TokenKeyError(
                f"{folder} holds tokens of another key. Use a new folder."
            )


def upsert_into(table: KeyedTable, updates: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts a stateful query's updated rows in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # A replayed batch is already committed, but must be computed to advance Spark's state.
            batch_df.write.format("noop").mode("append").save()

    return updates.writeStream.outputMode("update").foreachBatch(upsert_batch)
