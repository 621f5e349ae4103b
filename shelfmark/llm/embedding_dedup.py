"""Detect near-duplicate embeddings with an exact range join on the distance between normalized vectors.

Pivots sampled from the data partition each label's vectors into Voronoi cells: a vector's home cell is that
of its nearest pivot. The segment between two matching vectors in different cells crosses the cell boundary,
so by the triangle inequality their distances to it sum to at most the radius ``r``. It is therefore enough
for one cell to replicate its vectors within ``r`` of the boundary to the other, or for both to replicate
those within ``r / 2``. Replicas are flagged with ``is_guest``. Each cell is then joined independently
(Das Sarma, He and Chaudhuri, "ClusterJoin", 2014).
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size, xxhash64

from shelfmark.llm.arrays import from_binary, to_binary, to_lists, union_edges
from shelfmark.llm.batches import map_groups
from shelfmark.llm.frames import (
    join_lookup,
    assign_component_ids,
    unnest_columns,
    nest_columns,
    split_into_tiles,
)
from shelfmark.plans.checkpoints import checkpoint

_MAX_PIVOTS = 512
# With fewer pivots, most vectors are near every boundary, so probing in both directions would double the replicas.
_PIVOTS_FOR_MUTUAL_PROBES = 32
# Upper bound on the rounding error of a distance, which is largest near 0.
_TOLERANCE = 1e-6
_MATMUL_BATCH_ROWS = 256
_CELL_ASSIGNMENT_SCHEMA = "struct<cell: long, is_guest: boolean, yields_to: long>"


def link_embeddings(
    embeddings: DataFrame, min_cosine: float = 0.93, block_values: int = 500_000
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` vectors have a cosine of at least ``min_cosine``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum ``vec_id``
    in the row's connected component) and ``kept`` (whether the row's own id is that minimum).

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different lengths are never linked. Duplicate rows link to each other
    and get the same result. A row with a null id is linked as usual but is never marked as kept. Empty
    input produces empty output.

    Args:
        block_values: Roughly half the number of vector elements that one task compares at a time.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    is_valid = "label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    df = nest_columns(
        embeddings, id=col("vec_id"), label=col("label"), vector=col("embedding")
    )
    df = df.withColumn(
        "node",
        expr(f"if({is_valid}, unhex(md5(to_json(struct(label, vector)))), NULL)"),
    )
    points = checkpoint(
        df.where("node IS NOT NULL")
        .groupBy(xxhash64("label", size("vector")).alias("space"), "node", "vector")
        .agg(expr("count(*) AS copies"))
    )
    cell_assignments = checkpoint(
        _partition_into_cells(points, math.sqrt(2 - 2 * min_cosine), block_values)
    )
    tiles = split_into_tiles(
        cell_assignments, "size(vector) + 8", block_values, "is_guest"
    )
    tile_links = checkpoint(
        map_groups(
            tiles.select(
                "tile",
                "node",
                "vector",
                "visited",
                "copies",
                "is_guest",
                "yields_to",
                "side",
            ),
            partial(_join_tile, min_cosine),
            "node binary, root binary, n_links long",
        )
    )
    degrees = (
        tile_links.select("node", "n_links")
        .union(points.where("copies > 1").selectExpr("node", "copies - 1"))
        .groupBy("node")
        .agg(expr("sum(n_links) AS n_links"))
    )
    components = assign_component_ids(
        df.select("id", "node"), tile_links.select("node", "root").where("node != root")
    )
    linked_df = join_lookup(
        df, degrees.join(components, "node"), "node", "left"
    ).selectExpr(
        "row",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
        "coalesce(id = coalesce(component_id, id), false) AS kept",
    )
    return unnest_columns(linked_df, "n_links", "component_id", "kept")


def _partition_into_cells(
    points: DataFrame, radius: float, block_values: int
) -> DataFrame:
    """Return one row per vector and cell (``group``). Pivots are replicated to each bounded chunk of their space.

    Two vectors replicated to each other's cells would be matched twice. To deduplicate the pair, one replica
    sets ``yields_to`` to its home cell and skips home vectors whose ``visited`` bitmap contains that cell.
    All other rows set ``yields_to`` to -1.
    """
    space_stats = points.groupBy("space").agg(
        expr(f"ceil(sum(size(vector) + 64) / {block_values}) AS chunks"),
        expr(
            f"ceil(count(*) / least(sqrt(count(*)) / 8, {_MAX_PIVOTS})) AS vectors_per_pivot"
        ),
    )
    points_with_stats = join_lookup(points, space_stats, "space")
    members = points_with_stats.selectExpr(
        "pmod(xxhash64(node), chunks) AS chunk", "false AS is_pivot", *points.columns
    )
    pivots = points_with_stats.where(
        "pmod(xxhash64(node, 'pivot'), vectors_per_pivot) = 0"
    ).selectExpr("explode(sequence(0, chunks - 1))", "true", *points.columns)
    chunks = members.union(pivots).selectExpr(
        "xxhash64(space, chunk) AS chunk", "is_pivot", *points.columns
    )
    vector_type = points.schema["vector"].dataType.simpleString()
    schema = f"cells array<{_CELL_ASSIGNMENT_SCHEMA}>, visited binary, space long, node binary, vector {vector_type}, copies long"
    return (
        map_groups(chunks, partial(_choose_cells, radius), schema)
        .selectExpr("inline(cells)", "visited", *points.columns)
        .selectExpr(
            "xxhash64(space, cell) AS group",
            "is_guest",
            "yields_to",
            "visited",
            "node",
            "vector",
            "copies",
        )
    )


def _choose_cells(
    radius: float, _: pa.Array, is_pivot: pa.Array, *point: pa.Array
) -> tuple:
    _, nodes, vectors, _ = point
    is_member = pc.invert(is_pivot)
    members = _normalize_rows(vectors.filter(is_member))
    if is_pivot.true_count:
        pivots = _normalize_rows(
            vectors.filter(is_pivot).take(pc.sort_indices(nodes.filter(is_pivot)))
        )
    else:
        pivots = members[:1]
    cosines = members @ pivots.T
    home_cell = cosines.argmax(axis=1)
    cells = np.arange(len(pivots))
    # For each pair of cells, pick one as the primary that probes the other. Parity balances the load.
    is_primary = (cells > cells[:, None]) == ((cells + cells[:, None]) % 2 == 0)
    probe_radius = radius * (
        0.5 if len(pivots) >= _PIVOTS_FOR_MUTUAL_PROBES else is_primary
    )
    # A vector's cosines with two pivots differ by its distance to their boundary times the distance between them.
    max_cosine_gap = (
        probe_radius * np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0)) + _TOLERANCE
    )
    is_assigned = (
        cosines.max(axis=1, keepdims=True) - cosines <= max_cosine_gap[home_cell]
    )

    row, cell = np.nonzero(is_assigned)
    is_guest = cell != home_cell[row]
    yields_to = np.where(
        is_guest & ~is_primary[home_cell[row], cell], home_cell[row], -1
    )
    assignments = pa.StructArray.from_arrays(
        [cell, is_guest, yields_to], ["cell", "is_guest", "yields_to"]
    )
    bitmaps = np.packbits(is_assigned, axis=1)
    row_indices = np.arange(len(members) + 1)
    return (
        to_lists(assignments, np.searchsorted(row, row_indices)),
        to_binary(bitmaps.ravel(), row_indices * bitmaps.shape[1]),
        *(column.filter(is_member) for column in point),
    )


def _join_tile(
    min_cosine: float,
    _: pa.Array,
    nodes: pa.Array,
    vectors: pa.Array,
    visited: pa.Array,
    *flags: pa.Array,
) -> tuple:
    """Return each linked node with its component root and link count, both local to the tile."""
    copies, is_guest, yields_to, side = (
        column.to_numpy(zero_copy_only=False) for column in flags
    )
    bitmaps = from_binary(visited)[0].reshape(len(nodes), -1)
    # Pad with an all-false column for the sentinel cell -1, to which no vector is assigned.
    is_assigned = np.unpackbits(bitmaps, axis=1, count=8 * bitmaps.shape[1] + 1).view(
        bool
    )
    normalized = _normalize_rows(vectors)
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    home_rows = np.flatnonzero((side <= 0) & ~is_guest)
    candidates = np.flatnonzero(side >= 0)
    is_right_only = (side > 0) | is_guest
    for start in range(0, len(home_rows), _MATMUL_BATCH_ROWS):
        left = home_rows[start : start + _MATMUL_BATCH_ROWS]
        # Compare each pair of home vectors in the same block once, with the lower index on the left.
        right = candidates[is_right_only[candidates] | (candidates > left[0])]
        src, dst = np.nonzero(
            (normalized[left] @ normalized[right].T >= min_cosine)
            & (is_right_only[right] | (right > left[:, None]))
        )
        is_counted = ~is_assigned[left[src], yields_to[right[dst]]]
        src = left[src[is_counted]]
        dst = right[dst[is_counted]]
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        roots = union_edges(roots, src, dst)
    linked_rows = np.flatnonzero(n_links)
    return nodes.take(linked_rows), nodes.take(roots[linked_rows]), n_links[linked_rows]


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact and prevents overflow when extreme values are squared.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
