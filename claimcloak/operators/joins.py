"""Skew-tolerant joins between a large DataFrame and a lookup table with one row per key."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    width_bucket,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from claimcloak.session import get_conf_bytes
from claimcloak.sinks.filesystem import fits_size_limit
from claimcloak.sinks.scratch import materialize

# A key with over 1/SALT_BUCKETS of the rows is hot and is split into SALT_BUCKETS buckets. So there
# are fewer than SALT_BUCKETS hot keys, and no salted key has much more than that fraction of rows.
SALT_BUCKETS = 1000
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_HITS = 10
MAX_RANGES = 16


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    costly_rows: bool = False,
    tasks: int = 0,
) -> DataFrame:
    """Broadcast the lookup if its files fit the broadcast threshold; otherwise use a salted join.

    Args:
        rows: The large side of the join. Salting scans it twice.
        lookup: A stored or materialized table, with at most filters or projections applied.
        on: The join key columns, which must have the same names on both sides.
        how: `inner`, `left`, `left_semi` or `left_anti`.
        costly_rows: Materialize `rows` before salting to avoid recomputing an upstream shuffle.
        tasks: The minimum number of tasks for a salted join. If 0, Spark plans the join.
    """
    key = [on] if isinstance(on, str) else list(on)
    if fits_size_limit(lookup, _get_broadcast_threshold(rows.sparkSession)):
        return rows.join(broadcast(lookup), key, how)
    rows = materialize(rows, "join-rows") if costly_rows else rows
    return salted_join(rows, lookup, key, how, tasks)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: list[str], how: str, tasks: int = 0
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their lookup rows to every bucket."""
    hot_hashes = hot_key_hashes(rows, key)
    if not hot_hashes:
        return _partitioned_join(rows, lookup, key, how, tasks)
    is_hot = xxhash64(*key).isin(hot_hashes)
    # Include the input partition id in the hash so exact duplicates are distributed too.
    row_salt = pmod(xxhash64("*", spark_partition_id()), lit(SALT_BUCKETS)).cast("int")
    lookup_salts = when(is_hot, sequence(lit(0), lit(SALT_BUCKETS - 1))).otherwise(
        lit([0])
    )
    # Equal keys only hash to the same value if their types match.
    schema = rows.schema.toNullable()
    lookup = lookup.withColumns(
        {name: col(name).try_cast(schema[name].dataType) for name in key}
    )
    rows = rows.withColumn("_salt", when(is_hot, row_salt).otherwise(0))
    lookup = lookup.withColumn("_salt", explode(lookup_salts))
    return _partitioned_join(rows, lookup, [*key, "_salt"], how, tasks).drop("_salt")


def hot_key_hashes(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Return hashes of the most frequent keys. Sampling affects the query plan, not the result."""
    sampled_hashes = (
        rows.select(*key)
        .sample(SAMPLE_FRACTION, seed=0)
        .select(xxhash64(*key).alias("hash"))
    )
    top_hashes = (
        sampled_hashes.rollup("hash")
        .count()
        .orderBy(desc("count"))
        .limit(SALT_BUCKETS + 1)
    )
    hash_counts = dict(top_hashes.collect())
    total = hash_counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in hash_counts.items()
        if count >= max(total / SALT_BUCKETS, MIN_SAMPLE_HITS)
    ]


def prefilter_history(
    history: DataFrame, lookup_keys: DataFrame, span: tuple | None = None
) -> DataFrame:
    """Prune rows of a large table that cannot match `lookup_keys`, without shuffling the table.

    Range filters on the first column of the materialized `lookup_keys` are pushed down to the file
    scan. If the keys fit the broadcast threshold, a broadcast semi join then keeps only matches.
    Pass that column's (min, max) as `span`, if known, to save a scan.
    """
    leading_col = col(lookup_keys.columns[0])
    ranges = [span or lookup_keys.agg(F.min(leading_col), F.max(leading_col)).first()]
    low, high = ranges[0]
    if isinstance(lookup_keys.schema[0].dataType, IntegralType) and low != high:
        bucket = width_bucket(leading_col, lit(low), lit(high), MAX_RANGES - 1).alias(
            "stretch"
        )
        bucket_bounds = lookup_keys.groupBy(bucket).agg(
            F.min(leading_col), F.max(leading_col)
        )
        ranges = bucket_bounds.drop("stretch").collect()
    in_range = history.where(
        reduce(or_, [leading_col.between(*bounds) for bounds in ranges])
    )
    if fits_size_limit(lookup_keys, _get_broadcast_threshold(history.sparkSession)):
        return in_range.join(broadcast(lookup_keys), lookup_keys.columns, "left_semi")
    return in_range


def _partitioned_join(
    rows: DataFrame, lookup: DataFrame, key: list[str], how: str, tasks: int
) -> DataFrame:
    if tasks:
        # Without the merge hint, Spark may underestimate a narrow projection of a large lookup and
        # broadcast it, so every task would hold all of its rows.
        rows = rows.repartition(tasks, *key)
        lookup = lookup.repartition(tasks, *key).hint("merge")
    return rows.join(lookup, key, how)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
