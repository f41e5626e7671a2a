"""Exact Jaccard similarity checks on shingle sets.

Each row of a sets table has a `node`, its set size `n_shingles`, its distinct `shingles` and their
`bitmap`. Two sets are linked if their intersection is at least `min_percent` of their union.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from claimcloak.llm.shingles import BITMAP_WORDS
from claimcloak.operators.joins import lookup_join
from claimcloak.sinks.scratch import materialize

# Target sets per task for one shingle; more frequent shingles are salted across several tasks.
SETS_PER_SLICE = 1000


def verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Flag each node pair (`a`, `b`) as `linked` if its full sets meet the Jaccard threshold.

    `pairs` should be materialised and may be heavily skewed on `a`.
    """

    def select_side(name: str) -> DataFrame:
        return sets.select(
            col("node").alias(name), col("shingles").alias(f"{name}_set")
        )

    joined = lookup_join(
        lookup_join(pairs, select_side("b"), "b"), select_side("a"), "a"
    )
    overlap = size(array_intersect("a_set", "b_set")).cast("long")
    union_size = size("a_set") + size("b_set") - overlap
    return joined.select(
        "a", "b", (100 * overlap >= min_percent * union_size).alias("linked")
    )


def find_cross_group_candidates(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate pairs (`a`, `b`) covering every link between sets with a different `group`.

    `sets` should be materialised. Uses prefix filtering with a positional bound (Xiao et al., 2008)
    and a bitmap bound (Sandes et al., 2020). Sets that share boilerplate or a long passage but
    little else are pruned before pairing, and members of a large group are never paired with each
    other.
    """
    postings = materialize(_build_prefixes(sets, min_percent), "prefixes")
    shingle_stats = (
        postings.groupBy("shingle", "group")
        .agg(count("*").alias("sets"), F.min("n_shingles").alias("smallest"))
        .groupBy("shingle")
        .agg(
            count("*").alias("groups"),
            max_by("group", "sets").alias("main_group"),
            F.min("smallest").alias("smallest"),
            ceil(F.sum("sets") / SETS_PER_SLICE).alias("slices"),
        )
        .where(col("groups") > 1)
    )
    postings = lookup_join(
        postings, materialize(shingle_stats, "prefix-shingles"), "shingle"
    )
    postings = postings.where(col("reach") >= col("smallest"))
    postings = materialize(
        lookup_join(postings, sets.select("node", "bitmap"), "node"), "postings"
    )

    def select_side(df: DataFrame, name: str, salt: Column) -> DataFrame:
        fields = struct("node", "group", "n_shingles", "reach", "bitmap")
        return df.select("shingle", salt.alias("slice"), fields.alias(name))

    salted_postings = select_side(postings, "x", pmod(xxhash64("node"), "slices"))
    minority_postings = select_side(
        postings.where(col("group") != col("main_group")),
        "y",
        explode(sequence(lit(0), col("slices") - 1)),
    )
    x, y = col("x"), col("y")
    hamming_distance = reduce(
        add,
        [bit_count(x.bitmap[i].bitwiseXOR(y.bitmap[i])) for i in range(BITMAP_WORDS)],
    )
    is_candidate = (
        (x.group != y.group)
        & (x.n_shingles <= y.reach)
        & (y.n_shingles <= x.reach)
        & (
            hamming_distance * (100 + min_percent)
            <= (x.n_shingles + y.n_shingles) * (100 - min_percent)
        )
    )
    return (
        salted_postings.join(minority_postings, ["shingle", "slice"])
        .where(is_candidate)
        .select(least(x.node, y.node).alias("a"), greatest(x.node, y.node).alias("b"))
        .distinct()
    )


def _build_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix: shingles that could be the rarest shared with a cross-group match.

    The overlap can then contain only that shingle and more frequent ones, which gives `reach`, an
    upper bound on the size of the matching set.
    """
    postings = sets.select(
        "node", "group", "n_shingles", explode("shingles").alias("shingle")
    )
    cross_group_shingles = (
        postings.groupBy("shingle")
        .agg(
            count("*").alias("frequency"),
            (F.min("group") != F.max("group")).alias("crosses"),
        )
        .where("crosses")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "shingle")
    max_overlap = col("most_shared")
    set_size = col("n_shingles")
    max_match_size = floor(max_overlap * (100 + min_percent) / min_percent) - set_size
    return (
        lookup_join(
            postings, materialize(cross_group_shingles, "shingle-counts"), "shingle"
        )
        .withColumn("most_shared", row_number().over(frequency_window).cast("long"))
        .where(100 * max_overlap >= min_percent * set_size)
        .select("shingle", "node", "group", "n_shingles", max_match_size.alias("reach"))
    )
