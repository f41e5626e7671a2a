"""Approximate counts, size quantiles and heavy hitters for TINs."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
)

from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sources.discovery import Source
from claimcloak.sources.records import union_records

# 2^13 registers give a standard error of 1.2%. Low-cardinality sketches use a sparse
# representation, so the many small TINs take only a few bytes each and are nearly exact.
PREVIEW_HLL_LG_CONFIG_K = 13
# The relative rank error of a reported quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# The error of a frequent-items sketch with m counters is at most 3.5 / m of the row count.
COUNTERS_PER_VALUE = 7


def estimate_counts(records: DataFrame) -> DataFrame:
    """Estimate distinct people and claims per TIN with one shuffle of bounded-size sketches."""
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(column, PREVIEW_HLL_LG_CONFIG_K)).alias(name)
        for name, column in (("est_people", "bene_id"), ("est_claims", "clm_id"))
    ]
    return records.groupBy("tin").agg(*estimates)


def estimate_size_quantiles(
    summary: DataFrame, percentiles: Sequence[int], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate percentiles of the person and claim counts across non-sentinel TINs.

    Uses mergeable quantile summaries to avoid a sort.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        summary.where(~policy.is_sentinel())
        .unpivot([], ["cnt_bene_id", "cnt_clm_id"], "measure", "size")
        .groupBy("measure")
        .agg(percentile_approx("size", probabilities, QUANTILE_ACCURACY).alias("sizes"))
        .select("measure", inline(arrays_zip(lit(list(percentiles)), "sizes")))
        .toDF("measure", "percentile", "est_value")
    )


def find_frequent_values(
    sources: Sequence[Source], min_share: float = 0.004
) -> DataFrame:
    """Find values whose estimated count, `est_rows`, is at least `min_share` of a TIN column.

    Each task emits one frequent-items sketch per column, regardless of input size. The estimation
    error is at most `min_share` / 4 of the column's row count.
    """
    group_keys = ["table_name", "column_name"]
    top_k = ceil(2 / min_share)
    sketch = expr(f"approx_top_k(tin, {top_k}, {COUNTERS_PER_VALUE * top_k})")
    return (
        union_records(sources, *group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("filled"), sketch.alias("frequent"))
        .select(*group_keys, "filled", inline("frequent").alias("tin", "est_rows"))
        .where(col("est_rows") >= min_share * col("filled"))
        .drop("filled")
    )
