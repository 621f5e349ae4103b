"""Union-find contraction of the graph edges within a single task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.kernels.bundles import Batches, coalesce_batches

_CHUNK_BYTES = 32 * 1024 * 1024


def merge_edges(batches: Batches) -> Batches:
    """Replace each chunk of edges with edges from each node to the smallest node in its connected component."""
    yield from map(_to_star_edges, coalesce_batches(batches, _CHUNK_BYTES))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    src, dst = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns)
    root = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(root[children])], schema=edges.schema
    )
