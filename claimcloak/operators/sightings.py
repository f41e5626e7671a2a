"""Count distinct IDs over many overlapping periods without duplicating records per period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    floor,
    lag,
    lit,
    octet_length,
    sequence,
    when,
)

from claimcloak.operators.shards import SHARD_COLUMN, repartition_by_shard

MASK_BITS = 62


def with_previous_occurrence(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    horizon: int | None = None,
    *,
    keep_shard: bool = False,
) -> DataFrame:
    """Deduplicate by key and period, and add the key's `previous` period (null if none).

    Within any time range, exactly one occurrence of a key has no previous occurrence in that
    range. Counting those rows gives the distinct key count, and unlike distinct counts these
    counts are additive. Each key's periods are encoded as one bitmask per block of periods, which
    lets Spark use fast hash aggregation without limiting the date range.

    Args:
        df: Input occurrences, which may contain duplicates.
        key_cols: Columns that make up the key.
        time_col: Non-null integer column holding a day, month or quarter index.
        horizon: Optional lookback limit. A previous period further back may be reported as null.
            Blocks then overlap instead of being ordered, which avoids a sort.
        keep_shard: Include `SHARD_COLUMN` in the output. Grouping by it and the first key column
            requires no shuffle.
    """
    overlap = horizon if horizon is not None and horizon <= MASK_BITS // 2 else 0
    stride = MASK_BITS - overlap
    period = col(time_col).cast("long")
    block = floor(period / stride)
    if overlap:
        block = explode(sequence(block, floor((period + overlap) / stride)))
    block_start = col("_block") * stride - overlap
    mask = col("_mask")
    bit = col("_bit")
    masks_df = (
        repartition_by_shard(df.select(*key_cols, time_col), key_cols)
        .withColumn("_block", block)
        .groupBy(*key_cols, SHARD_COLUMN, "_block")
        .agg(bit_or(_bit_mask(period - block_start)).alias("_mask"))
    )

    block_window = Window.partitionBy(*key_cols, SHARD_COLUMN).orderBy("_block")
    prev_block_max = (
        lit(None)
        if overlap
        else lag(block_start + _highest_set_bit(mask)).over(block_window)
    )
    non_overlap_bits = mask.bitwiseAND(-1 << overlap)
    lower_bits = mask.bitwiseAND(_bit_mask(bit) - 1)
    prev_period = when(
        lower_bits != 0, block_start + _highest_set_bit(lower_bits)
    ).otherwise(col("_earlier"))
    return (
        masks_df.where(non_overlap_bits != 0)
        .withColumn("_earlier", prev_block_max)
        .withColumn(
            "_bit",
            explode(
                sequence(
                    _lowest_set_bit(non_overlap_bits),
                    _highest_set_bit(non_overlap_bits),
                )
            ),
        )
        .where(bit_get(mask, bit) == 1)
        .withColumns(
            {
                time_col: (block_start + bit).cast("int"),
                "previous": prev_period.cast("int"),
            }
        )
        .select(
            *key_cols, time_col, "previous", *([SHARD_COLUMN] if keep_shard else [])
        )
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def _lowest_set_bit(mask: Column) -> Column:
    return bit_count(mask.bitwiseXOR(mask - 1)) - 1


def _highest_set_bit(mask: Column) -> Column:
    return octet_length(F.bin(mask)) - 1
