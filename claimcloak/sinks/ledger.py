"""An append-only table of distinct rows, bucketed so that anti-joins don't shuffle it."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimcloak.functions.names import quoted
from claimcloak.operators.frames import empty_frame
from claimcloak.operators.joins import prefilter_history
from claimcloak.session import temporarily
from claimcloak.sinks.database import WORK_SUFFIX, Database

WRITE_SETTINGS = {
    # Coalescing would make one task hash and sort the rows of several buckets together.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # Each task holds one bucket, so the writer doesn't need to sort rows by bucket.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Dynamic mode is required to overwrite one partition while reading the others.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


class Ledger:
    """A managed table, bucketed on all its data columns and partitioned by an integer `part`.

    Files are sorted by the first column, so a comparison reads only the pages whose min/max range
    overlaps the new rows. A partition appears in the catalog only once it is fully written.

    Args:
        database: The database that contains the table.
        table: The table name.
        buckets: The bucket count. It is fixed when the first partition is added, so size it for
            years of data. Defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self, database: Database, table: str, buckets: int | None = None
    ) -> None:
        self.database = database
        self.spark = database.spark
        self.table = table
        self.buckets = int(
            database.properties(table).get("buckets")
            or buckets
            or self.spark.conf.get("spark.sql.shuffle.partitions")
        )

    def parts(self) -> list[int]:
        """Return the IDs of the committed partitions in ascending order."""
        if not self.database.has(self.table):
            return []
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {self.database.qualified(self.table)}"
        )
        return sorted(
            int(row.partition.removeprefix("part=")) for row in partitions_df.collect()
        )

    def read(self, partition_id: int) -> DataFrame:
        """Return the rows in one partition."""
        return (
            self.database.read(self.table)
            .where(col("part") == partition_id)
            .drop("part")
        )

    def unseen(
        self, df: DataFrame, *, in_buckets: bool = False, span: tuple | None = None
    ) -> DataFrame:
        """Return the distinct input rows that are not yet in the ledger.

        Args:
            df: The materialized rows to compare. Must not contain nulls.
            in_buckets: Whether the rows are already deduplicated and bucketed like the ledger.
            span: See `prefilter_history`.
        """
        bucketed_df = df if in_buckets else self._bucketed(df)
        if not self.database.has(self.table):
            return bucketed_df
        existing_df = prefilter_history(self.database.read(self.table), df, span)
        return bucketed_df.join(existing_df, df.columns, "left_anti")

    def add(self, partition_id: int, df: DataFrame) -> None:
        """Write the rows that are not yet in the ledger to a new partition.

        The rows are shuffled into buckets for deduplication, and that partitioning is reused for
        the anti-join against the ledger and for the write.
        """
        columns = ", ".join(map(quoted, df.columns))
        layout = f"CLUSTERED BY ({columns}) INTO {self.buckets} BUCKETS"
        with temporarily(self.spark, WRITE_SETTINGS):
            if self.database.has(self.table):
                self._write_unseen(partition_id, self._bucketed(df), layout)
            else:
                self.database.create_empty(
                    self.table,
                    df.withColumn("part", lit(partition_id)).schema,
                    f"PARTITIONED BY (part) {layout}",
                    buckets=str(self.buckets),
                )
                self._write(partition_id, self._bucketed(df))

    def _bucketed(self, df: DataFrame) -> DataFrame:
        """Deduplicate the rows and repartition them into buckets.

        This takes a single shuffle if the shuffle partition count equals the bucket count.
        """
        return df.distinct().repartition(self.buckets, *df.columns)

    def _write_unseen(self, partition_id: int, df: DataFrame, layout: str) -> None:
        """Write new rows via a work table, because plain files would lose bucketing metadata."""
        work_table = self.table + WORK_SUFFIX
        sort_key = df.columns[0]
        bounds = Observation()
        observed = df.observe(
            bounds, F.min(sort_key).alias("low"), F.max(sort_key).alias("high")
        )
        self.database.drop(work_table)
        try:
            self.database.create_empty(work_table, df.schema, layout)
            work_df = self.database.append(work_table, observed)
            key_range = bounds.get["low"], bounds.get["high"]
            self._write(
                partition_id, self.unseen(work_df, in_buckets=True, span=key_range)
            )
        finally:
            self.database.drop(work_table)

    def _write(self, partition_id: int, df: DataFrame) -> None:
        """Overwrite the partition, clearing any files left by an interrupted attempt."""
        table = self.database.qualified(self.table)
        partition_df = df.sortWithinPartitions(*df.columns).withColumn(
            "part", lit(partition_id)
        )
        partition_df.write.insertInto(table, overwrite=True)
        if partition_id not in self.parts():
            # Dynamic overwrite creates no partition for empty input, so register it explicitly.
            self.spark.sql(
                f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION (part = {partition_id:d}) TABLE {{rows}}",
                {"table": table},
                rows=empty_frame(self.spark, df.schema),
            )
