"""Rank rows without shuffling an entire table or large group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, zeroifnull

from claimcloak.operators.joins import lookup_join
from claimcloak.sinks.scratch import materialize


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep the first `count` rows per key, with a 1-based row number in `rank_col` if given.

    Spark also applies a constant `row_number` limit within each task before the shuffle, so a
    hot key shuffles at most `count` rows per task.
    """
    row_number_col = rank_col or "_place"
    ranked = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.where(col(row_number_col) <= count).drop("_place")


def by_volume(id_list: DataFrame) -> DataFrame:
    """Sort by descending patient count, breaking ties by identifier."""
    return id_list.orderBy(desc("cnt_bene_id"), "tin")


def with_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a rank column equal to one plus the number of rows with a greater value.

    Ranks are computed from a histogram instead of a window over all rows. This suits rounded
    scores and counts: counts that sum to n have at most sqrt(2n) + 1 distinct values.
    """
    df = materialize(df, "ranked-rows")
    preceding_window = Window.orderBy(desc(value_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = zeroifnull(F.sum("count").over(preceding_window)) + 1
    ranks = df.groupBy(value_col).count().select(value_col, rank.alias(rank_col))
    return lookup_join(df, materialize(ranks, "ranks"), value_col).select(
        *df.columns, rank_col
    )
