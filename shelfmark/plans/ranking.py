"""Top-k selection, over a whole DataFrame or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Ordering = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {k}")


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_by, order_by, 1, "_rank").drop("_rank")


def top_k(df: DataFrame, order_by: Ordering, k: int, rank_col: str) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank as the first column. The limit is applied before the window."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")
