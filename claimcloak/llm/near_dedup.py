"""Near-duplicate detection using MinHash LSH with tensored banding.

Each distinct shingle set gets a small collection of half keys, and every pair of those is the
key of one hash table (Andoni and Indyk, 2006). By default 20 halves of 3 minhashes make 190 tables
with keys of 6, from 60 minhashes instead of 1,140. Two sets with similarity 0.8 share no bucket
with probability 1.3e-5, and at 0.85 with 2e-7.

Buckets are never expanded into all pairs. Members are verified against the bucket's most typical
member, and the bucket is resolved if they all end up connected. Members of unresolved buckets,
regardless of size, go through an exact search for the missing edges. Every edge is verified on
the full shingle sets.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    isnull,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftleft,
    size,
    struct,
    xxhash64,
)

from claimcloak.llm.documents import document_key, deduplicate_by_key
from claimcloak.llm.set_similarity import find_cross_group_candidates, verify_pairs
from claimcloak.llm.shingles import with_sets, with_sketches
from claimcloak.operators.components import connected_components
from claimcloak.operators.joins import lookup_join
from claimcloak.sinks.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text becomes a single shingle.
        min_percent: Minimum Jaccard similarity for a match, as a percentage.
        halves: Half keys per set. Higher values reduce false negatives.
        half_size: Minhashes per half key. Higher values reduce false-positive candidates.
    """

    shingle_words: int = 5
    min_percent: int = 80
    halves: int = 20
    half_size: int = 3

    def __post_init__(self):
        if min(self.shingle_words, self.half_size) < 1 or self.halves < 2:
            raise ValueError(
                "Shingles and half keys can't be empty, and a key needs two halves."
            )
        if not 0 < self.min_percent <= 100:
            raise ValueError("The similarity must be a percentage above zero.")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        p_half_match = similarity**self.half_size
        return (1 - p_half_match) ** (self.halves - 1) * (
            1 + (self.halves - 1) * p_half_match
        )


DEFAULT_SIMILARITY = SimilarityConfig()


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Assign each row to its connected component of near-duplicate documents.

    Full texts are compared, ignoring ASCII case. Null or empty text never matches. Duplicate rows
    get the same result, and null ids sort last. Empty input returns no rows.

    Args:
        docs: `doc_id` and `text`; other columns are ignored.
        similarity: Similarity threshold and LSH parameters.

    Returns:
        One row per input row: `doc_id`, `n_shingles`, `component_id` (the component's smallest
        id), `kept` (whether this is that document), and its `key` from `document_key()`.
    """
    texts = docs.select(document_key().alias("key"), col("text").alias("text"))
    sketches = with_sketches(
        texts, similarity.shingle_words, similarity.halves, similarity.half_size
    )
    sketches = materialize(
        sketches.withColumn("row", monotonically_increasing_id()), "sketches"
    )

    # Deduplicate identical shingle sets into one node before searching.
    nodes = (
        sketches.where(col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min("row").alias("node"),
            F.min(struct(isnull("key.doc_id").alias("lacks_id"), "key")).alias("first"),
            first("halves").alias("halves"),
        )
    )
    nodes = materialize(nodes, "nodes")
    grouped = _with_group(
        nodes.drop("halves"),
        _find_connected_components(texts, nodes, similarity),
        "node",
    )
    grouped = materialize(grouped, "groups")
    canonical_keys = grouped.groupBy("group").agg(F.min("first").key.alias("leader"))
    canonical_lookup = lookup_join(
        grouped, materialize(canonical_keys, "leaders"), "group"
    )
    canonical_lookup = materialize(
        canonical_lookup.select("fingerprint", "leader"), "led-nodes"
    )

    doc_fingerprints = sketches.select("key", "n_shingles", "fingerprint")
    canonical_key = coalesce("leader", "key")
    return lookup_join(
        doc_fingerprints, canonical_lookup, "fingerprint", "left"
    ).select(
        "key.doc_id",
        "n_shingles",
        canonical_key.doc_id.alias("component_id"),
        (canonical_key == col("key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns regardless of their names."""
    canonical_keys = (
        mark_near_duplicates(docs, similarity).where("kept").select("key").distinct()
    )
    return (
        deduplicate_by_key(docs, document_key())
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _find_connected_components(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `component` of each `node` that has at least one edge."""
    star_pairs = materialize(_build_star_pairs(_build_lsh_keys(nodes)), "stars")
    shingle_sets = materialize(
        _build_candidate_sets(star_pairs, nodes, texts, similarity.shingle_words),
        "sets",
    )
    star_pairs = materialize(
        verify_pairs(star_pairs, shingle_sets, similarity.min_percent), "verified-stars"
    )
    components = connected_components(star_pairs.where("linked"), "a", "b")

    unresolved = materialize(
        _find_unresolved_members(star_pairs, components), "unsettled"
    )
    if unresolved.isEmpty():
        return components
    unresolved_sets = materialize(
        lookup_join(shingle_sets, unresolved, "node"), "contested-sets"
    )
    candidate_pairs = materialize(
        find_cross_group_candidates(unresolved_sets, similarity.min_percent), "pairs"
    )
    new_edges = verify_pairs(
        candidate_pairs, unresolved_sets, similarity.min_percent
    ).where("linked")
    return connected_components(new_edges.select("a", "b").union(components), "a", "b")


def _build_lsh_keys(nodes: DataFrame) -> DataFrame:
    """Return each node's `table_key`s and `typicality`, the total frequency of its shared halves.

    Half keys unique to one node can't be part of a shared key, so they are skipped.
    """
    halves = nodes.select("node", explode("halves").alias("half"))
    shared_halves = materialize(
        halves.groupBy("half").count().where(col("count") > 1), "shared-halves"
    )
    candidate_nodes = (
        lookup_join(halves, shared_halves, "half")
        .groupBy("node")
        .agg(collect_list("half").alias("halves"), F.sum("count").alias("typicality"))
        .where(size("halves") > 1)
    )
    later_halves = F.slice("halves", col("place") + 2, size("halves"))
    table_key = col("half").bitwiseXOR(col("other_half"))
    return (
        materialize(candidate_nodes, "sharing-nodes")
        .select("*", posexplode("halves").alias("place", "half"))
        .select("node", "typicality", "half", explode(later_halves).alias("other_half"))
        .select("node", "typicality", table_key.alias("table_key"))
    )


def _build_star_pairs(lsh_keys: DataFrame) -> DataFrame:
    """Pair each member `b` of a bucket with the bucket's most typical member `a`."""
    # Break ties consistently across tables, so each node is paired with few distinct centres.
    tie_breaker = pmod(xxhash64("node"), 1 << 16)
    centre = max_by("node", shiftleft("typicality", 16) + tie_breaker)
    centres = (
        lsh_keys.groupBy("table_key")
        .agg(centre.alias("a"), count("*").alias("members"))
        .where(col("members") > 1)
        .drop("members")
    )
    return (
        lookup_join(
            lsh_keys.drop("typicality"), materialize(centres, "centres"), "table_key"
        )
        .select("a", col("node").alias("b"))
        .where(col("a") != col("b"))
        .distinct()
    )


def _build_candidate_sets(
    star_pairs: DataFrame, nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Rebuild the full shingle set of each node in `star_pairs` from one of its texts."""
    candidate_nodes = star_pairs.select(
        explode(array("a", "b")).alias("node")
    ).distinct()
    candidate_keys = nodes.join(candidate_nodes, "node", "left_semi").select(
        "node", "n_shingles", "first.key"
    )
    candidate_texts = deduplicate_by_key(texts, col("key")).join(candidate_keys, "key")
    return with_sets(
        candidate_texts.select("node", "n_shingles", "row.text"), shingle_words
    )


def _find_unresolved_members(star_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return each member's `node` and `group` for stars whose members span multiple components."""
    members = materialize(
        _with_group(star_pairs.select("a", "b"), components, "b"), "star-members"
    )
    # The centre has been compared with every member, so only edges between members can be missing.
    split_stars = (
        members.groupBy("a")
        .agg((F.min("group") != F.max("group")).alias("is_split"))
        .where("is_split")
    )
    unresolved = lookup_join(
        members, materialize(split_stars, "split-stars"), "a", "left_semi"
    )
    return unresolved.select(col("b").alias("node"), "group").distinct()


def _with_group(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add the node's component as `group`; an isolated node forms its own group."""
    joined = lookup_join(
        df, components.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined.withColumn("group", coalesce("component", node_col)).drop("component")
