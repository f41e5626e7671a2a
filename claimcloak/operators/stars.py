"""The partition-local step of `connected_components`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def as_stars(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of edges to star graphs centred on each component's lowest-priority node.

    Input and output batches both have the columns `a`, `b`, `a_priority` and `b_priority`.
    """
    for edges in _coalesce_batches(batches, edges_at_once):
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[node_indices] = np.concatenate(
            [edges["a_priority"], edges["b_priority"]]
        )

        priority_order = np.argsort(priority)
        rank = np.argsort(priority_order)
        root = _label_components(*rank[node_indices].reshape(2, -1), len(rank))
        is_leaf = root != np.arange(len(root))
        centres = priority_order[root[is_leaf]]
        leaves = priority_order[is_leaf]
        yield pa.record_batch(
            {
                "a": endpoints.dictionary.take(centres),
                "b": endpoints.dictionary.take(leaves),
                "a_priority": priority[centres],
                "b_priority": priority[leaves],
            }
        )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine whole batches into tables of at least `rows` rows. The last may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _label_components(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the smallest index in its connected component."""
    root = np.arange(nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
