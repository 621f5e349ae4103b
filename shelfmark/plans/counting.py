"""Exact distinct counts over unions of sets, without exploding the sets.

Items that belong to exactly the same sets are interchangeable, so they are collapsed into one
*equivalence class*. A work with a million copies then adds one row to each count that includes it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.plans.checkpoints import checkpoint
from shelfmark.plans.joins import skew_join


def item_classes(
    members: DataFrame, set_columns: Sequence[str], item_columns: Sequence[str]
) -> DataFrame:
    """Return one row per set and equivalence class, with ``set_columns``, ``class_id`` and ``class_size``."""
    members = checkpoint(
        members.selectExpr(*dict.fromkeys([*set_columns, *item_columns])).distinct()
    )
    set_key_sql = f"to_json(struct({', '.join(set_columns)}))"
    # Two order-independent 64-bit hashes of all the sets that an item belongs to.
    fingerprint_sql = " || ' ' || ".join(
        f"hex(bit_xor(xxhash64({seed}, {set_key_sql})))" for seed in (1, 2)
    )
    classes = members.groupBy(*item_columns).agg(expr(f"{fingerprint_sql} AS class_id"))
    members_with_class = skew_join(members, classes, item_columns, stored=True)
    return members_with_class.groupBy(*set_columns, "class_id").agg(
        expr("count(*) AS class_size")
    )


def count_items(
    classes: DataFrame, group_columns: Sequence[str], count_column: str
) -> DataFrame:
    """Count the distinct items in each group of :func:`item_classes` rows, as ``count_column``."""
    distinct_classes = classes.selectExpr(
        *group_columns, "class_id", "class_size"
    ).distinct()
    return distinct_classes.groupBy(*group_columns).agg(
        expr(f"sum(class_size) AS {count_column}")
    )
