"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Each source gets a target word count. Its documents are assigned consecutive intervals whose lengths
are their expected copy counts, all shifted by one random offset. A document is emitted once for
every integer in its interval (Madow, 1949). Documents are ordered by size, so the sampled word
count differs from the target by less than the size of the source's largest document.

A null source is treated as its own source. Null or empty text has no words and is never sampled.
Duplicate rows and rows with null ids are treated as ordinary documents, and text is never
truncated. Empty input returns no rows. The result depends only on the rows and the seed, which
also breaks ties in size, and is independent of partitioning.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from claimcloak.llm.documents import (
    document_key,
    deduplicate_by_key,
    text_or_empty,
    word_count,
)
from claimcloak.operators.joins import lookup_join, salted_join
from claimcloak.sinks.scratch import materialize

# Expected copy counts are fixed-point numbers, so their sums are exact in any order.
FRACTION_BITS = 24

type Weights = Mapping[str | None, float] | Column


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled.

    Args:
        docs: `doc_id`, `text` and `source`; other columns are ignored.
        weights: A mapping from source to weight, or a weight expression over `source` and
            `source_size`. Sources without a positive weight are excluded.
        budget_share: Word budget, as a fraction of the total word count.
        max_copies: Caps each target at this multiple of the source's word count. Any excess is
            redistributed among the other sources by weight.
        seed: Random seed for the sampling offsets.

    Returns:
        One row per input row: `doc_id`, `source`, `size` and `source_size` in words, the source's
        `target`, the document's `copies`, and its `key` from `document_key("source")`.
    """
    doc_sizes = docs.select(
        document_key("source").alias("key"),
        struct("source").alias("stratum"),
        word_count(text_or_empty()).alias("size"),
        monotonically_increasing_id().alias("row"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    targets = _compute_source_targets(doc_sizes, weights, budget_share, max_copies)

    sampling_rate = col("target") / col("source_size") * (1 << FRACTION_BITS)
    expected_copies = when(
        col("size") > 0, F.round(sampling_rate).cast("long")
    ).otherwise(0)
    intervals = _with_prefix_sums(
        lookup_join(doc_sizes, targets, "stratum").withColumn(
            "expected", expected_copies
        ),
        order=[col("size"), xxhash64(lit(seed), "key"), col("row")],
    )
    end = col("prefix_sum") + pmod(xxhash64(lit(seed), "stratum"), 1 << FRACTION_BITS)
    start = end - col("expected")
    copies = shiftright(end, FRACTION_BITS) - shiftright(start, FRACTION_BITS)
    return intervals.select(
        "key.doc_id",
        "stratum.*",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "key",
    )


def mix_sources(docs: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Return the mixed corpus, with each full row repeated as many times as `plan_mix` assigns."""
    sampled = (
        plan_mix(docs, weights, **options)
        .where(col("copies") > 0)
        .select("key", explode(sequence(lit(1), "copies")).alias("copy"))
    )
    # Duplicate rows share a key. Unique ids let the salted join spread them across tasks.
    sampled = materialize(
        sampled.select("key", monotonically_increasing_id().alias("copy")), "taken"
    )
    unique_docs = deduplicate_by_key(docs, document_key("source"))
    return salted_join(sampled, unique_docs, ["key"], "inner").select("row.*")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute the `source_size` and `target` word counts of each source."""
    weight = col("weight")
    max_words = col("source_size") * max_copies
    sources = (
        doc_sizes.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("stratum.source"))
        .withColumn(
            "weight", greatest(_source_weight(weights).cast("double"), lit(0.0))
        )
    )
    sources = materialize(sources, "sources")

    # Water-filling: raise the level (words per unit of weight) until no more sources hit their cap.
    level = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * level)
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = least(weight * level, max_words.cast("double"))
    return sources.select("stratum", "source_size", target.alias("target"))


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Column):
        return weights
    weight = lit(0.0)
    named_weights = {
        source: float(value) for source, value in weights.items() if source is not None
    }
    if named_weights:
        weight_map = map_from_arrays(
            lit(list(named_weights)), lit(list(named_weights.values()))
        )
        weight = try_element_at(weight_map, "source")
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(weight)


def _with_prefix_sums(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add `prefix_sum`, the inclusive running total of `expected` within each source.

    Rows are split into evenly sized range partitions, so a large source is summed by many tasks.
    """
    partitioned = df.repartitionByRange("stratum", *order).withColumn(
        "slice", spark_partition_id()
    )
    partitioned = materialize(partitioned, "slices")

    def running_total(window: Window) -> Column:
        return F.sum("expected").over(window.rowsBetween(Window.unboundedPreceding, 0))

    preceding_total = running_total(
        Window.partitionBy("stratum").orderBy("slice")
    ) - col("expected")
    partition_offsets = (
        partitioned.groupBy("stratum", "slice")
        .agg(F.sum("expected").alias("expected"))
        .select("stratum", "slice", preceding_total.alias("slice_start"))
    )
    local_prefix_sum = running_total(
        Window.partitionBy("stratum", "slice").orderBy(*order)
    )
    joined = lookup_join(
        partitioned,
        materialize(partition_offsets, "slice-starts"),
        ["stratum", "slice"],
    )
    return joined.withColumn("prefix_sum", col("slice_start") + local_prefix_sum)
