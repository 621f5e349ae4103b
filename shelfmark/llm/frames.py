"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from shelfmark.plans.checkpoints import Staged, stage
from shelfmark.plans.components import component_roots

# Executors that run NumPy alongside the JVM have little memory left for broadcast hash tables.
_BROADCAST_THRESHOLD_BYTES = 24 * 1024 * 1024


def nest_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with the added ``temp_cols``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unnest_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Reverse :func:`nest_columns` and append ``output_cols``, replacing any nested columns with the same names."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *output_cols
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Staged,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has one row per join key.

    The lookup is checkpointed to measure its size, and broadcast if it is small. Otherwise a sort-merge
    join shuffles both sides, which lets adaptive query execution split skewed partitions. In neither
    case is ``df``, which may be the whole corpus, persisted or scanned twice.
    """
    staged = lookup if isinstance(lookup, Staged) else stage(lookup)
    should_broadcast = (
        staged.fits_broadcast and staged.size <= _BROADCAST_THRESHOLD_BYTES
    )
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        staged.frame.hint("broadcast" if should_broadcast else "merge"), join_keys, how
    )


def assign_component_ids(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node (``root``) and minimum id (``component_id``) of its connected component.

    Args:
        members: Two columns, an id and its node. Ids that share a node are connected; null nodes are ignored.
        edges: An edge list with two node columns.

    Isolated nodes with a single id are omitted, since that id is its own component id.
    """
    nodes = (
        members.toDF("id", "node")
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(expr("min(id) AS id"), expr("count(*) AS n_ids"))
    )
    node_roots = join_lookup(nodes, component_roots(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components = node_roots.groupBy("root").agg(
        expr("min(id) AS component_id"), expr("sum(n_ids) AS size")
    )
    return join_lookup(node_roots, components.where("size > 1"), "root").select(
        "node", "root", "component_id"
    )


def split_into_tiles(
    df: DataFrame, weight_expr: str, block_weight: int, is_guest: str = "false"
) -> DataFrame:
    """Split each oversized ``group`` into bounded tiles, so that each pair of its rows is compared in exactly one.

    Rows are hash-partitioned by ``node`` into blocks of about ``block_weight``, and a tile is one block
    or a pair of blocks. Adds ``tile`` and ``side``, which is 0 for a self-join tile and otherwise -1 or 1.
    Two rows that both satisfy ``is_guest`` might not share a tile. ``df`` is scanned twice.
    """
    oversized_groups = (
        df.groupBy("group")
        .agg(
            expr(f"sum({weight_expr}) AS total"),
            expr(f"sum(if({is_guest}, {weight_expr}, 0)) AS visiting"),
        )
        .where(f"total > {block_weight}")
        .selectExpr(
            "group",
            f"greatest(ceil((total - visiting) / {block_weight}), 1) AS hosts",
            f"ceil(visiting / {block_weight}) AS guests",
        )
    )
    block_expr = f"if({is_guest}, hosts + pmod(xxhash64(node), guests), pmod(xxhash64(node), hosts))"
    num_tiles_expr = f"coalesce(if({is_guest}, hosts, hosts + guests), 1)"
    return (
        join_lookup(df, oversized_groups, "group", "left")
        .selectExpr(
            "*",
            f"coalesce({block_expr}, 0) AS block",
            f"explode(sequence(0, {num_tiles_expr} - 1)) AS other",
        )
        .selectExpr(
            *df.columns,
            "xxhash64(group, least(block, other), greatest(block, other)) AS tile",
            "int(sign(block - other)) AS side",
        )
    )
