"""Connected components for graphs of any diameter.

Large-star and small-star steps alternate, as in Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), so that long chains shrink geometrically. Each task also contracts its local
edges, and leaf nodes are deferred until the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.rows import stacked
from shelfmark.kernels.union_find import merge_edges
from shelfmark.plans.checkpoints import Staged, stage
from shelfmark.plans.joins import skew_join


def component_roots(edges: DataFrame) -> Staged:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    The roots themselves are omitted.
    """
    active_edges = edges.toDF("node", "root")
    deferred_leaves = []
    while True:
        # Small-star step: co-locate each node's edges before contracting them.
        colocated = active_edges.hint("rebalance", "node").sortWithinPartitions("node")
        stars = stage(
            colocated.mapInArrow(merge_edges, active_edges.schema.toNullable())
        )
        unresolved = stage(_find_unresolved_nodes(stars.frame))
        if unresolved.is_empty:
            break
        deferred_leaves.append(
            skew_join(stars.frame, unresolved, "node", "anti", stored=True)
        )
        active_edges = _advance_roots(
            skew_join(stars.frame, unresolved, "node", "semi", stored=True), unresolved
        )
    for leaves in reversed(deferred_leaves):
        stars = stage(stars.frame.union(_advance_roots(leaves, stars)))
    return stars


def label_clusters(
    members: DataFrame, edges: DataFrame, cluster_column: str, size_column: str
) -> DataFrame:
    """Cluster items by the connected component of their node.

    Args:
        members: Two columns: a unique item id, and its node or null for a singleton.
        edges: A two-column edge list.
        cluster_column: The output column for the smallest item id in each cluster.
        size_column: The output column for the number of items in each cluster.
    """
    item_roots = skew_join(
        members.toDF("item", "node"), component_roots(edges), "node", "left"
    )
    item_roots = item_roots.selectExpr("item", "coalesce(root, node) AS root")
    clusters = (
        item_roots.where("root IS NOT NULL")
        .groupBy("root")
        .agg(expr("min(item) AS first_item"), expr("count(*) AS n_items"))
        .where("n_items > 1")
    )
    return skew_join(item_roots, clusters, "root", "left").selectExpr(
        f"item AS {members.columns[0]}",
        f"coalesce(first_item, item) AS {cluster_column}",
        f"coalesce(n_items, 1) AS {size_column}",
    )


def _find_unresolved_nodes(stars: DataFrame) -> DataFrame:
    """Return the nodes that point to a root and have at least one other edge, each with its smallest root."""
    return (
        stars.selectExpr(
            stacked(["node", "root"], [("node", "root"), ("root", "NULL")])
        )
        .groupBy("node")
        .agg(expr("min(root) AS root"), expr("count(*) AS degree"))
        .where("root IS NOT NULL AND degree > 1")
        .drop("degree")
    )


def _advance_roots(edges: DataFrame, parents: Staged) -> DataFrame:
    """Replace the root of each edge with its parent in ``parents``, if it has one."""
    joined = skew_join(
        edges, parents.select("node AS root", "root AS next_root"), "root", "left"
    )
    return joined.selectExpr("node", "coalesce(next_root, root) AS root")
