"""Exact medians of groups of any size, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, shiftright, signum

from claimcloak.operators.joins import lookup_join
from claimcloak.sinks.scratch import materialize

# Adjacent bins differ by 0.1%, so signed twelve-digit amounts occupy fewer than 50,000 bins.
BINS_PER_E = 1000


def compute_lower_medians(
    df: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Return the lower `median` for each key that has at least one non-null value.

    A log-scale histogram locates the bin containing the median, and only that bin's distinct
    values are sorted. Key columns must not be null.
    """
    amount = col(value_col)
    bin_number = signum(amount) * floor(log1p(F.abs(amount)) * BINS_PER_E)
    value_counts = df.where(amount.isNotNull()).groupBy(*key, value_col).count()
    value_counts = materialize(
        value_counts.withColumn("bin", bin_number.cast("long")), "value-counts"
    )

    key_window = Window.partitionBy(*key)
    median_rank = shiftright(F.sum("count").over(key_window) + 1, 1)
    preceding_count = F.sum("count").over(key_window.orderBy("bin")) - col("count")
    median_bins = (
        value_counts.groupBy(*key, "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", median_rank - preceding_count)
        .where(col("place").between(1, col("count")))
        .drop("count")
    )
    return (
        lookup_join(
            value_counts, materialize(median_bins, "middle-bins"), [*key, "bin"]
        )
        .withColumn("reached", F.sum("count").over(key_window.orderBy(value_col)))
        .where(col("reached") >= col("place"))
        .groupBy(*key)
        .agg(F.min(value_col).alias("median"))
    )
