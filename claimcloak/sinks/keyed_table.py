"""A merge-on-read table that accepts numbered batches of upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, lit
from pyspark.sql.types import StructType

from claimcloak.operators.frames import empty_frame, union_all
from claimcloak.operators.joins import lookup_join
from claimcloak.operators.ranking import first_per_key
from claimcloak.sinks.versions import Version, VersionedFolder


class KeyedTable:
    """A table with one current row per key, stored in a versioned Parquet directory.

    Upserts write only the changed rows, and reads select the latest row per key. Whenever `fan_in`
    versions accumulate at one level, they are compacted into one version at the next level. After
    n batches, a row has been rewritten only about log n times and a read merges about log n
    versions.

    Args:
        spark: The session to read with.
        folder: The table's storage directory.
        schema: The table schema, as a DDL string.
        key: The primary key columns. A batch must contain at most one row per key.
        newest_by: Ordering columns. The row with the greatest values is kept, regardless of its
            batch. By default, and on ties, the later batch takes precedence.
        fan_in: The number of versions compacted at a time; at least 2.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        fan_in: int = 8,
    ) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, folder)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.newest_by = list(newest_by)
        self.fan_in = fan_in

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(
            [self._stored(version) for version in self.versions.in_use()]
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the latest rows for the materialized `keys`, filtering before merging versions."""
        union_df = self._stacked(
            [self._stored(version) for version in self.versions.in_use()]
        )
        return self._first_of(
            lookup_join(union_df, keys.select(*self.key), self.key, "left_semi")
        )

    def last_batch(self) -> int | None:
        """Return the ID of the last applied batch, if any."""
        latest = self.versions.latest()
        return latest.number if latest else None

    def upsert(self, updates_df: DataFrame, batch_id: int) -> bool:
        """Insert or replace rows by key, and return whether the batch was applied.

        Batch IDs must increase. A batch whose ID is no higher than the last is treated as a
        replay and skipped.
        """
        active = list(self.versions.in_use())
        if active and batch_id <= active[0].number:
            return False
        level = 0
        while sum(version.level == level for version in active) + 1 >= max(
            self.fan_in, 2
        ):
            level += 1
        dfs_to_compact = [
            self._stored(version) for version in active if version.level < level
        ]
        with self.versions.new_version(batch_id, level) as path:
            self._newest([updates_df.to(self.schema), *dfs_to_compact]).write.parquet(
                path
            )
        return True

    def _stored(self, version: Version) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(version.path)

    def _newest(self, batches_newest_first: list[DataFrame]) -> DataFrame:
        if len(batches_newest_first) == 1:
            return batches_newest_first[0]
        return self._first_of(self._stacked(batches_newest_first))

    def _stacked(self, batches_newest_first: list[DataFrame]) -> DataFrame:
        batches = batches_newest_first or [empty_frame(self.spark, self.schema)]
        return union_all(
            df.withColumn("_age", lit(age)) for age, df in enumerate(batches)
        )

    def _first_of(self, union_df: DataFrame) -> DataFrame:
        order_by = [*map(desc, self.newest_by), asc("_age")]
        return first_per_key(union_df, self.key, order_by).drop("_age")
