"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the lowest random priority, which removes a
constant fraction of the nodes regardless of graph topology (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). The iteration count is logarithmic in the
size of the largest component, regardless of its diameter, and the edge count never increases.
"""

from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from claimcloak.operators import stars
from claimcloak.operators.joins import lookup_join
from claimcloak.sinks.scratch import materialize, materialize_with_cleanup

# Serialize the module with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(stars)


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, *, task_edges: int = 1_000_000
) -> DataFrame:
    """Label each connected `node` with its `component`, identified by an arbitrary member node.

    Edge direction, duplicate edges, self-loops and edges with a null endpoint are ignored.
    Each task holds about `task_edges` edges at a time. The result is materialized.
    """
    edges = df.select(col(src_col).alias("a"), col(dst_col).alias("b"))
    build_components = partial(_contract_graph, edges, task_edges)
    return materialize_with_cleanup(df.sparkSession, build_components, "components")


def _contract_graph(edges: DataFrame, task_edges: int) -> DataFrame:
    merge_maps = []
    for seed in count():
        edges = materialize(_assign_priorities(edges, seed), "edges")
        if edges.count() <= task_edges:
            break
        edges = materialize(_compress_local_paths(edges, task_edges), "stars")
        merge_maps.append(materialize(_find_min_neighbours(edges), "merges"))
        edges = _relabel_nodes(
            _relabel_nodes(edges.select("a", "b"), "a", merge_maps[-1]),
            "b",
            merge_maps[-1],
        )

    # The remaining edges fit in one task, which reduces each component to a single star graph.
    components = _find_min_neighbours(
        _compress_local_paths(edges.coalesce(1), task_edges)
    )
    while merge_maps:
        components = _relabel_nodes(
            merge_maps.pop(), "component", materialize(components, "components")
        )
    return components


def _assign_priorities(edges: DataFrame, seed: int) -> DataFrame:
    """Deduplicate edges, drop self-loops and assign new random priorities to the endpoints."""
    return (
        edges.where(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
        .withColumns({f"{side}_priority": xxhash64(lit(seed), side) for side in "ab"})
    )


def _compress_local_paths(edges: DataFrame, task_edges: int) -> DataFrame:
    """Apply path compression to the edges within each partition."""
    compress_paths = partial(stars.as_stars, edges_at_once=task_edges)
    return edges.mapInArrow(compress_paths, edges.schema.toNullable())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Map each node to the lowest-priority node among itself and its neighbours."""
    endpoints = [
        struct(col(f"{side}_priority").alias("priority"), col(side).alias("id"))
        for side in "ab"
    ]
    return (
        edges.select(
            least(*endpoints).alias("lower"), explode(array("a", "b")).alias("node")
        )
        .groupBy("node")
        .agg(F.min("lower")["id"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    """Replace each node in `column` with the node it was merged into, if any."""
    targets = merge_map.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined = lookup_join(df, targets, column, "left")
    return joined.withColumn(column, coalesce("_target", column)).select(*df.columns)
