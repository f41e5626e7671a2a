"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates.

    The unions form a balanced tree because Spark takes O(n^2) steps to analyse a chain of n unions.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("There is nothing to stack.")
    if len(frames) == 1:
        return frames[0]
    midpoint = len(frames) // 2
    return union_all(frames[:midpoint]).unionByName(union_all(frames[midpoint:]))


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a typed DataFrame the optimizer knows is empty, so joins against it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)


def literal_frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame of literals via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def explode_literals(values: Sequence[int], data_type: str = "int") -> Column:
    """Explode each row into one row per distinct value in a short list of literals."""
    return explode(
        array(*[lit(value).cast(data_type) for value in sorted(set(values))])
    )


def fill_missing_levels(
    counts: DataFrame, column: str, levels: Sequence[int]
) -> DataFrame:
    """Return one row per level, zero-filling levels that are missing from `counts`."""
    schema = f"{column} {counts.schema[column].dataType.simpleString()}"
    levels_df = literal_frame(
        counts.sparkSession, [(level,) for level in set(levels)], schema
    )
    return levels_df.join(counts, column, "left").fillna(0)
