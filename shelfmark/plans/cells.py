"""Salting for joins in which one key may be hot on both sides.

The rows of a hot key are partitioned over a grid: each left row belongs to one grid row and each right
row to one grid column, so every left-right pair shares exactly one cell. The grids are sized from
measured counts, as in Okcan and Riedewald, "Processing Theta-Joins using MapReduce" (2011). All
other keys have a single cell and are never replicated. Cells are packed into bundles of equal work.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr

from shelfmark.plans.checkpoints import checkpoint

# Work below this fraction of the budget does not justify a separate task.
_MIN_BUNDLE_FRACTION = 0.05
# Cells are smaller than bundles, so that bundles stay balanced when several keys are hot.
_CELLS_PER_BUNDLE = 2
_PARTITIONS_PER_CORE = 8
_MAX_BROADCAST_GRIDS = 4_000_000


@dataclass(frozen=True)
class BundleBudget:
    """The capacity of one bundle, in input rows or in pairs of rows with equal keys.

    A left row counts as ``left_cost`` rows, so a high cost gives cells with few left rows.
    """

    rows: int
    pairs: int
    left_cost: int = 1


@dataclass(frozen=True)
class GridPartitioning:
    """Both sides of a join, with each row assigned a ``_cell`` and a ``_bundle``."""

    left: DataFrame
    right: DataFrame
    on: list[str]
    partitions: int

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so that each partition gets the same number of bundles."""
        return df.repartitionById(self.partitions, "_bundle")

    def join(self, how: str = "inner") -> DataFrame:
        """Join the right table to the left one, cell by cell."""
        left, right = self.left, self.right
        # Spark would push a semi or anti join below the repartition, shuffling its rows twice.
        if how not in ("semi", "anti"):
            left, right = self.place(left), self.place(right)
        return right.join(left.hint("merge"), [*self.on, "_cell", "_bundle"], how).drop(
            "_cell", "_bundle"
        )


def split_into_cells(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    budget: BundleBudget,
    *,
    weights: tuple[str, str] = ("1", "1"),
    copy_right: bool = True,
) -> GridPartitioning:
    """Partition a join on ``on`` into bundles that stay approximately within ``budget``.

    Both tables are scanned twice, first to count their keys. The salt is a hash of a row's content
    and input partition id, which also spreads exact duplicates and is reproducible on task retry.

    Args:
        weights: SQL expressions for the weight of a left and a right row, where an ordinary row is 1.
        copy_right: If False, each right row stays in a single cell, as outer and anti joins require.
    """
    key_sql = f"xxhash64({', '.join(on)}) AS _key"
    observation = Observation()
    is_hot_sql = f"work > {_MIN_BUNDLE_FRACTION}"
    hot_keys = checkpoint(
        _estimate_work_by_key(left, right, key_sql, budget, weights)
        .observe(
            observation,
            expr("coalesce(sum(work), 0) AS work"),
            expr(f"count_if({is_hot_sql}) AS n_heavy"),
        )
        .where(is_hot_sql)
    )
    total_work = max(observation.get["work"], _MIN_BUNDLE_FRACTION)
    num_cores = left.sparkSession.sparkContext.defaultParallelism
    num_bundles = math.ceil(
        max(2, total_work, min(num_cores, total_work // _MIN_BUNDLE_FRACTION))
    )
    # Round up to a multiple of the core count; one leftover bundle would leave all other cores idle.
    if num_bundles > num_cores:
        num_bundles += -num_bundles % num_cores
    grids = _size_grids(
        hot_keys, _CELLS_PER_BUNDLE * num_bundles / total_work, copy_right
    )
    if observation.get["n_heavy"] <= _MAX_BROADCAST_GRIDS:
        grids = broadcast(grids)
    return GridPartitioning(
        left=_replicate_to_cells(left, key_sql, grids, num_bundles, is_left=True),
        right=_replicate_to_cells(right, key_sql, grids, num_bundles, is_left=False),
        on=list(on),
        partitions=min(num_bundles, num_cores * _PARTITIONS_PER_CORE),
    )


def _estimate_work_by_key(
    left: DataFrame,
    right: DataFrame,
    key_sql: str,
    budget: BundleBudget,
    weights: tuple[str, str],
) -> DataFrame:
    """Return each key's weighted row count on both sides and its estimated ``work``, in units of one bundle."""
    return (
        left.selectExpr(
            key_sql,
            f"double({weights[0]}) * {budget.left_cost} AS n_left",
            "0D AS n_right",
        )
        .union(right.selectExpr(key_sql, "0D", f"double({weights[1]})"))
        .groupBy("_key")
        .agg(expr("sum(n_left) AS n_left"), expr("sum(n_right) AS n_right"))
        .selectExpr(
            "*",
            f"(n_left + n_right) / {budget.rows} + n_left * n_right / {budget.pairs} AS work",
        )
    )


def _size_grids(
    hot_keys: DataFrame, cells_per_work: float, copy_right: bool
) -> DataFrame:
    """Compute ``_height`` and ``_width`` for each key that needs several cells; square cells minimize replication."""
    height_sql = (
        "round(sqrt(cells * n_left / greatest(n_right, 1)))" if copy_right else "1"
    )
    return (
        hot_keys.selectExpr("*", f"round(work * {cells_per_work}D) AS cells")
        .where("cells > 1")
        .selectExpr("*", f"int(least(cells, greatest({height_sql}, 1))) AS _height")
        .selectExpr("_key", "_height", "int(round(cells / _height)) AS _width")
    )


def _replicate_to_cells(
    df: DataFrame, key_sql: str, grids: DataFrame, num_bundles: int, is_left: bool
) -> DataFrame:
    """Replicate each row to all cells of one grid row (left) or of one grid column (right)."""
    salted_dim, replicated_dim = (
        ("_height", "_width") if is_left else ("_width", "_height")
    )
    cell_sql = "_own * _width + _crossed" if is_left else "_crossed * _width + _own"
    hashable_columns = ", ".join(
        name for name, dtype in df.dtypes if "map<" not in dtype
    )
    return (
        df.selectExpr(
            "*", key_sql, f"xxhash64({hashable_columns}, spark_partition_id()) AS _salt"
        )
        .join(grids, "_key", "left")
        .selectExpr(
            "*",
            f"pmod(_salt, coalesce({salted_dim}, 1)) AS _own",
            f"explode(sequence(0, coalesce({replicated_dim}, 1) - 1)) AS _crossed",
        )
        .selectExpr(
            *df.columns,
            f"coalesce({cell_sql}, 0) AS _cell",
            f"int(pmod(_key % {num_bundles} + coalesce({cell_sql}, 0), {num_bundles})) AS _bundle",
        )
    )
