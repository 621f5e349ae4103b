"""Equi-joins that keep tasks balanced regardless of input size and data skew."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfmark.plans.cells import BundleBudget, split_into_cells
from shelfmark.plans.checkpoints import Staged, broadcast_limit, checkpoint, stage
from shelfmark.plans.concurrency import task_count

_BUDGET = BundleBudget(rows=2_000_000, pairs=10_000_000)
# The Bloom filter gets one 64-bit word per this many bytes of the broadcast limit, so its measured size is 1/8 of it.
_BYTES_PER_BLOOM_WORD = 256


def skew_join(
    rows: DataFrame,
    lookup: DataFrame | Staged,
    on: str | Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "inner",
    *,
    stored: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which is expected to be the smaller side.

    If ``lookup`` fits the broadcast limit, it is broadcast to avoid shuffling ``rows``. Otherwise
    hot keys are salted across several tasks. Salting scans ``rows`` twice (the first time only its
    join keys), so it is checkpointed unless ``stored`` says it is read directly from a table. Inner
    and semi joins first apply a Bloom filter, so that few unmatched rows are shuffled.
    """
    on = [on] if isinstance(on, str) else list(on)
    staged = lookup if isinstance(lookup, Staged) else stage(lookup)
    if staged.fits_broadcast:
        return rows.join(broadcast(staged.frame), on, how)
    lookup_df = (
        staged.frame.select(*on).distinct() if how in ("semi", "anti") else staged.frame
    )
    rows = (
        _apply_bloom_filter(rows, staged.frame, on)
        if how in ("inner", "semi")
        else rows
    )
    rows = rows if stored else checkpoint(rows)
    return split_into_cells(
        lookup_df, rows, on, _BUDGET, copy_right=how == "inner"
    ).join(how)


def expanding_join(
    rows: DataFrame, lookup: Staged, on: str | Sequence[str]
) -> DataFrame:
    """Run an inner :func:`skew_join` whose output may be much larger than ``rows``.

    Spark sizes partitions by their input, so without a repartition a small aggregate would stay
    in a few tasks regardless of the join's fan-out.
    """
    if lookup.fits_broadcast:
        rows = rows.repartition(task_count(rows.sparkSession))
    return skew_join(rows, lookup, on)


def _apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep rows whose join key is in ``lookup``, plus some false positives, using a fixed-size Bloom filter."""
    n_words = broadcast_limit(rows.sparkSession) // _BYTES_PER_BLOOM_WORD
    if n_words < 1:
        return rows
    hash_sql = f"xxhash64({', '.join(on)}) AS _hash"
    word_index_sql = f"pmod(shiftright(_hash, 18), {n_words})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    hashes_by_word = lookup.selectExpr(hash_sql).groupBy(
        expr(f"{word_index_sql} AS _word")
    )
    bloom_filter = checkpoint(
        hashes_by_word.agg(expr(f"bit_or({bitmask_sql}) AS _bits"))
    )
    might_match = expr(f"{word_index_sql} = _word AND (({bitmask_sql}) & ~_bits) = 0")
    return (
        rows.selectExpr("*", hash_sql)
        .join(broadcast(bloom_filter), might_match)
        .drop("_hash", "_word", "_bits")
    )
