"""Co-locate equal ids in partitions whose size stays bounded as the input grows.

By default, Spark sizes partitions by compressed bytes. Ids compress well, so a task gets millions
of rows, which take over ten times as much space in its hash tables and sort buffers.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, when, xxhash64

from claimcloak.operators.joins import SALT_BUCKETS, hot_key_hashes
from claimcloak.session import get_conf_bytes, temporarily
from claimcloak.sinks.filesystem import estimate_input_bytes, fits_size_limit

SHARD_COLUMN = "_shard"
STORED_BYTES_PER_TASK = 8 * 1024**2
TASKS_FILLED_PER_SCAN = 4
SCAN_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"


def estimate_scan_tasks(rows: DataFrame) -> int:
    """Estimate the task count from input file sizes; return 0 if there are no input files."""
    return ceil(estimate_input_bytes(rows) / STORED_BYTES_PER_TASK)


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Return enough partitions for the input files and all cores, or the session's if no files."""
    spark = rows.sparkSession
    scan_tasks = estimate_scan_tasks(rows)
    if scan_tasks:
        return max(scan_tasks, spark.sparkContext.defaultParallelism)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_scan_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the file split size, keeping the session's setting if it is smaller.

    A task that feeds a wide shuffle buffers all the rows of its split.
    """
    max_split_bytes = TASKS_FILLED_PER_SCAN * STORED_BYTES_PER_TASK
    split_bytes = min(max_split_bytes, get_conf_bytes(spark, SCAN_SIZE_SETTING))
    return temporarily(spark, {SCAN_SIZE_SETTING: str(split_bytes)})


def repartition_by_shard(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition so grouping or windowing by `key` and `SHARD_COLUMN` needs no further shuffle.

    The first key column defines a group, such as an identifier. A small group stays in one or a few
    partitions, so partial aggregation shrinks its data before the next shuffle. A hot group is
    distributed across all partitions. A hot key can't be split, so its rows are first deduplicated
    within each task.

    Args:
        rows: Input rows; duplicates may be dropped. Hot key detection rescans them, so materialize
            them first if they come from a shuffle.
        key: The columns to co-locate rows by. Nulls are treated as equal.
    """
    num_partitions = estimate_shuffle_partitions(rows)
    group_col = key[0]
    hot_groups = (
        []
        if fits_size_limit(rows, STORED_BYTES_PER_TASK)
        else hot_key_hashes(rows, [group_col])
    )
    if hot_groups and (hot_keys := hot_key_hashes(rows, key)):
        is_hot = xxhash64(*key).isin(hot_keys)
        rows = rows.where(~is_hot).unionByName(rows.where(is_hot).distinct())
    # Other groups have at most about 1/SALT_BUCKETS of the rows, so need few task-sized shards.
    hot_shards = max(SALT_BUCKETS, num_partitions)
    default_shards = ceil(num_partitions / SALT_BUCKETS)
    num_shards = when(xxhash64(group_col).isin(hot_groups), hot_shards).otherwise(
        default_shards
    )
    shard = pmod(xxhash64(*key), num_shards)
    return rows.repartition(num_partitions, group_col, shard).withColumn(
        SHARD_COLUMN, shard
    )
