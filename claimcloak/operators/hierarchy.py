"""Resolve the roots of a parent-child hierarchy in O(log depth) passes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, struct, when

from claimcloak.operators.joins import lookup_join
from claimcloak.sinks.scratch import materialize

# Each pass appends this many segments to a node's path, quadrupling its length.
JOINS_PER_PASS = 3


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Add each node's root (`top`) and `depth` to a DataFrame of `node` and `parent`.

    Every parent must also appear as a node. A null parent marks a root. Cycles are broken at their
    smallest node, which becomes the root and is returned with a null `parent`.
    """
    resolved = _run_pointer_jumping(parents)
    columns = ["node", "parent", "top", col("steps").cast("int").alias("depth")]
    # Pointer jumping finds a cycle's smallest node, but may overcount steps by looping around it.
    # Break each cycle, then resolve its nodes and their descendants again.
    cyclic_paths = resolved.where("circular")
    if cyclic_paths.isEmpty():
        return resolved.select(*columns)
    parent = when(col("node") != col("top"), col("parent")).alias("parent")
    recomputed = _run_pointer_jumping(cyclic_paths.select("node", parent))
    return resolved.where(~col("circular")).unionByName(recomputed).select(*columns)


def _run_pointer_jumping(parents: DataFrame) -> DataFrame:
    """Extend each node's path segment by pointer jumping until its root is found.

    A segment is `steps` long, has `lowest` as its smallest node and ends just before `ahead`.
    """
    is_root = col("parent").isNull()
    segments = materialize(
        parents.select(
            "node",
            "parent",
            col("parent").alias("ahead"),
            (~is_root).cast("bigint").alias("steps"),
            col("node").alias("lowest"),
            when(is_root, col("node")).alias("top"),
            lit(False).alias("circular"),
        ),
        "stretches",
    )
    is_unresolved = col("top").isNull()
    while not segments.where(is_unresolved).isEmpty():
        active_paths = segments.where(is_unresolved)
        for _ in range(JOINS_PER_PASS):
            active_paths = _extend_paths(active_paths, segments)
        segments = materialize(
            segments.where(~is_unresolved).unionByName(active_paths), "stretches"
        )
    return segments


def _extend_paths(active_paths: DataFrame, segments: DataFrame) -> DataFrame:
    """Append the segment starting at each path's `ahead`, which is null once the root is found."""
    next_segments = segments.select(
        col("node").alias("ahead"), struct("*").alias("next")
    )
    # A path that visits its smallest node twice has traversed a full cycle.
    has_cycle = col("lowest").eqNullSafe(col("next.lowest"))
    root = coalesce("top", "next.top", when(has_cycle, col("lowest")))
    return lookup_join(active_paths, next_segments, "ahead", "left").select(
        "node",
        "parent",
        when(root.isNull(), col("next.ahead")).alias("ahead"),
        (col("steps") + coalesce("next.steps", lit(0))).alias("steps"),
        least("lowest", "next.lowest").alias("lowest"),
        root.alias("top"),
        (col("circular") | has_cycle | col("next.circular").eqNullSafe(True)).alias(
            "circular"
        ),
    )
