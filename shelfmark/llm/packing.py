"""Best-fit packing of tokenized documents into training sequences.

Only documents longer than a sequence are split, as in Ding et al., "Fewer Truncations Improve Language
Modeling" (2024). Best-fit decreasing needs only a histogram of piece lengths, so one plan is computed
for all pieces, using memory that depends only on the capacity. Spark ranks the pieces of each length
within hash buckets (*lots*) to distribute the work, and a piece's rank determines its position in the plan.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from tokenizers import Encoding, Tokenizer

from shelfmark.llm.arrays import sizes_to_offsets, expand_row_indices, to_binary
from shelfmark.llm.batches import flat_map, cache_per_worker
from shelfmark.llm.token_memo import TOKEN_ID, TokenCache
from shelfmark.llm.words import Words
from shelfmark.plans.checkpoints import scratch_path

_SLICE_BYTES = 2 * 1024 * 1024
_WORDS_PER_CALL = 48
_MAX_HOT_IDS = 1000
_PROBE_TEXT = " Two  words,\tit's\n\n12 more. "


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    lot_size: int = 20_000,
) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the
    document), ``length``, ``ids`` (four little-endian bytes each), ``sequence_id`` and ``offset``. Other
    columns are dropped. Each document ends with ``eos_id``, so a null or empty text yields a piece of
    length 1. Rows with null or duplicate ids are packed like any others, pieces of equal length are
    ordered by lot and then by id, and an empty input produces no rows.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file; it only needs to exist on the driver.
        lot_size: Target number of documents per ranking bucket. It does not affect packing efficiency.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_chunker = cache_per_worker(
        spark, partial(_DocumentChunker, tokenizer_json, capacity, eos_id)
    )
    pieces = flat_map(
        documents.select("text", "doc_id"),
        lambda texts, doc_ids: get_chunker().cut(texts, doc_ids),
        "doc_id long, piece int, start long, length long, ids binary",
        _SLICE_BYTES,
    )
    # Pieces are counted before they are placed. Materialize them as Parquet so the counts can skip the ids column.
    path = scratch_path(spark, "pieces")
    bucketed = pieces.withColumn("lot", _packing_group(documents, lot_size))
    bucketed.write.parquet(path, compression="zstd")
    bucketed = spark.read.schema(bucketed.schema).parquet(path)
    plan = spark.sparkContext.broadcast(
        _PackingPlan(dict(bucketed.groupBy("length").count().collect()), capacity)
    )

    @arrow_udf("sequence_id long, offset long")
    def assign_positions(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        positions = plan.value.places(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    lot_offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY lot) - count AS earlier"
    )
    rank_expr = "earlier + row_number() OVER (PARTITION BY lot, length ORDER BY doc_id, piece, ids) - 1"
    lot_offsets = (
        bucketed.groupBy("lot", "length")
        .count()
        .selectExpr("lot", "length", lot_offset_expr)
    )
    return (
        bucketed.join(lot_offsets.hint("shuffle_hash"), ["lot", "length"])
        .withColumn("rank", expr(rank_expr))
        .withColumn("place", assign_positions("length", "rank"))
        .select(*pieces.columns, "place.*")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output to one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_parts = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


class BestFitPacker:
    """A best-fit bin packer that indexes open bins by free space, with a segment tree over the available sizes."""

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._first_leaf = 1 << capacity.bit_length()
        self._offers = [False] * (2 * self._first_leaf)
        self._bins: list[list[range]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, or a new one if none fits; return the bin and the offset."""
        [(bins, offset, _)] = self.place_many(length, 1)
        return bins[0], offset

    def place_many(self, length: int, n_items: int) -> list[tuple[range, int, int]]:
        """Place items of equal length in order; return runs of (bin range, start offset, items per bin)."""
        runs = []
        while n_items:
            free_space = self._tightest(length) or self._capacity
            # The best-fitting bin remains the best fit for as long as another item fits.
            items_per_bin = min(free_space // length, n_items)
            n_bins_needed = n_items // items_per_bin
            if free_space == self._capacity:
                bins = range(self._opened, self._opened + n_bins_needed)
                self._opened += n_bins_needed
            else:
                available_bins = self._bins[free_space].pop()
                bins = available_bins[::-1][:n_bins_needed]
                if unused_bins := available_bins[:-n_bins_needed]:
                    self._bins[free_space].append(unused_bins)
                self._update(free_space)
            if remaining_space := free_space - items_per_bin * length:
                self._bins[remaining_space].append(bins)
                self._update(remaining_space)
            runs.append((bins, self._capacity - free_space, items_per_bin))
            n_items -= items_per_bin * len(bins)
        return runs

    def _tightest(self, length: int) -> int | None:
        """Return the smallest free space of at least ``length``, or None, by a successor search in the segment tree."""
        node = self._first_leaf + length
        while not self._offers[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node + (not self._offers[2 * node])
        return node - self._first_leaf

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        has_bins = bool(self._bins[free_space])
        while node and self._offers[node] != has_bins:
            self._offers[node] = has_bins
            has_bins |= self._offers[node ^ 1]
            node >>= 1


class _PackingPlan:
    """Best-fit decreasing piece positions, computed from a histogram of piece lengths."""

    def __init__(self, length_counts: dict[int, int], capacity: int):
        packer = BestFitPacker(capacity)
        lengths = sorted(length_counts, reverse=True)
        runs = [
            run
            for length in lengths
            for run in packer.place_many(length, length_counts[length])
        ]
        self._runs = np.array(
            [
                (bins.start, bins.step, offset, per_bin)
                for bins, offset, per_bin in runs
            ],
            np.int64,
        )
        self._starts = sizes_to_offsets(
            [len(bins) * per_bin for bins, _, per_bin in runs]
        )
        self._longer = np.zeros(capacity + 1, np.int64)
        self._longer[lengths] = sizes_to_offsets(
            [length_counts[length] for length in lengths]
        )[:-1]

    def places(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence id and offset, given its zero-based rank among pieces of the same length."""
        global_ranks = self._longer[lengths] + ranks
        run_index = np.searchsorted(self._starts, global_ranks, "right") - 1
        first_bin, step, offset, per_bin = self._runs[run_index].T
        bin_index, index_in_bin = np.divmod(
            global_ranks - self._starts[run_index], per_bin
        )
        return first_bin + step * bin_index, offset + index_in_bin * lengths


def _packing_group(documents: DataFrame, lot_size: int) -> Column:
    """Return a piece's lot: a hash bucket of its ``doc_id`` and ``piece``, salted for hot ids."""
    n_lots = max(1, math.ceil(documents.count() / lot_size))
    return pmod(
        xxhash64("doc_id", "piece", _skew_salt(documents, lot_size)), lit(n_lots)
    )


def _skew_salt(documents: DataFrame, lot_size: int) -> Column:
    """Salt ids that exceed ``lot_size`` rows with the partition id; other rows' lots do not depend on partitioning."""
    hot_key_counts = (
        documents.groupBy(xxhash64(col("doc_id").cast("long")))
        .count()
        .where(f"count > {lot_size}")
    )
    hot_keys = [
        key for key, _ in hot_key_counts.orderBy(desc("count")).take(_MAX_HOT_IDS)
    ]
    return when(xxhash64("doc_id").isin(hot_keys), spark_partition_id())


class _DocumentChunker:
    """Tokenizes texts and splits them into pieces of at most ``capacity`` tokens."""

    def __init__(self, tokenizer_json: str, capacity: int, eos_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._capacity = capacity
        self._end_id = eos_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # If the tokenizer drops whitespace, a text's ids are its words' ids concatenated, so they can be cached per word.
        drops_spaces = self._encode(_PROBE_TEXT).ids == [
            i for word in _PROBE_TEXT.split() for i in self._encode(word).ids
        ]
        self._memo = TokenCache(self._encode_words) if drops_spaces else None

    def cut(self, texts: pa.Array, doc_ids: pa.Array) -> tuple:
        ids, bounds = self._tokenize(texts)
        ids = np.insert(ids, bounds[1:], self._end_id)
        doc_lengths = np.diff(bounds) + 1
        row_indices, piece_indices = expand_row_indices(
            -(-doc_lengths // self._capacity)
        )
        starts = piece_indices * self._capacity
        lengths = np.minimum(doc_lengths[row_indices] - starts, self._capacity)
        return (
            doc_ids.take(row_indices),
            piece_indices,
            starts,
            lengths,
            to_binary(ids, sizes_to_offsets(lengths) * TOKEN_ID.itemsize),
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._memo is None:
            encoded = [
                np.array(self._encode(text or "").ids, TOKEN_ID)
                for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), sizes_to_offsets(
                [len(ids) for ids in encoded]
            )
        words = Words(texts)
        id_bytes, bounds = self._memo.ids(words, words.bounds)
        return id_bytes.view(TOKEN_ID), bounds // TOKEN_ID.itemsize

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode a few dozen words per call, which is fastest, and split the ids per word using the token offsets."""
        for batch in batched(words, _WORDS_PER_CALL):
            encoded = self._encode(" ".join(batch))
            id_bytes, offsets = (
                np.array(encoded.ids, TOKEN_ID).tobytes(),
                encoded.offsets,
            )
            word_starts = accumulate((len(word) + 1 for word in batch), initial=0)
            bounds = [
                TOKEN_ID.itemsize * bisect_left(offsets, (start,))
                for start in word_starts
            ]
            yield from (id_bytes[start:end] for start, end in pairwise(bounds))
