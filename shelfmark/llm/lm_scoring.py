"""Score documents with a language model trained on the corpus itself.

Given the context, a :class:`MaxEnt` model predicts a token's *slot* (word class) and then each branch of a
:class:`WordTree` down to the word. The most frequent words each have a dedicated slot; all other words,
including unknown ones, are hashed into the remaining slots by suffix. The vocabulary is an uncapped table
of exact counts. Only a bounded head of frequent words is broadcast, and the tail is joined to the texts.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). In each step, every task runs
gradient descent on its partition of the documents, and the weight updates are averaged.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from shelfmark.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    compress_shorts,
    decompress_shorts,
    bisect_last_at_most,
    mix64,
    take_unchecked,
)
from shelfmark.llm.batches import (
    flat_map,
    slice_batches,
    map_partitions,
    mean_over_tasks,
    cache_per_worker,
    with_kernel_columns,
)
from shelfmark.llm.frames import unnest_columns
from shelfmark.llm.maxent import SLOTS, MaxEnt, Scorer, aligned_weights, weight_shape
from shelfmark.llm.word_tree import WordTree
from shelfmark.llm.words import Words
from shelfmark.plans.checkpoints import checkpoint

_WeightsGetter = Callable[[], np.ndarray]

_SMOOTHING = 0.5
_END_TOKEN = 0
_DEDICATED_SLOTS = SLOTS // 2
# A token is a 64-bit hash whose low bits depend only on the word's suffix and select its shared slot.
_SUFFIX_MASK = SLOTS - _DEDICATED_SLOTS - 1
_SUFFIX_BYTES = 2
_CONTEXT_SLOTS = 3
_TOKENS_PER_COUNT_BATCH = 4_000_000
_WORDS_PER_BUCKET = 4
# Weights and weight updates are serialized as 16-bit multiples of this step.
_QUANTIZATION_STEP = 2**-10
_MAX_QUANTIZED_WEIGHT = 2**15 - 1
# Each task sends a full table of updates, so it trains on about this many tokens per weight row, even if cores idle.
_TOKENS_PER_ROW = 8
_MIN_TASKS = 2


def score_documents(
    documents: DataFrame,
    training: DataFrame,
    steps: int = 2,
    head_size: int = 2**22,
    weight_bytes: int = 2**26,
) -> DataFrame:
    """Train on every token in ``training`` and replace each document's ``text`` with its scores.

    Texts are tokenized into words with ASCII letters lowercased, followed by an end token, so a null or
    empty text has one token. Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under a unigram model with add-0.5 smoothing) and ``score`` (log10
    probability under the trained model).

    Duplicate rows are each counted and receive equal scores; IDs are not used. If ``training`` is empty,
    every token maps to the single unknown word and both scores are 0. Empty input produces empty output.
    Unlike the counts, the model depends slightly on how ``training`` is partitioned.

    Args:
        steps: Number of times the tasks' weights are averaged during the single pass over ``training``.
        head_size: Maximum number of words whose counts are broadcast.
        weight_bytes: Maximum size of the weight table, which grows from 8 MiB with the training token count.
    """
    if steps < 1 or head_size < 1:
        raise ValueError("steps and head_size must be positive")
    texts = training.select("text")
    partial_counts_df = map_partitions(texts, _count_tokens, "token long, count long")
    counts_df = checkpoint(
        partial_counts_df.groupBy("token").agg(F.expr("sum(count) AS count"))
    )
    vocabulary = _Vocabulary(counts_df, head_size)
    weights = _train(texts, vocabulary, steps, weight_bytes)

    passthrough_cols = [
        col(f"`{name.replace('`', '``')}`") for name in documents.drop("text").columns
    ]
    scored_df = with_kernel_columns(
        vocabulary.with_tails(
            documents.select(struct(*passthrough_cols).alias("row"), "text")
        ),
        ["text", "tail"],
        partial(_score_texts, vocabulary.lexicon, weights),
        "n_tokens long, n_known long, log_counts double, score double",
    )
    output_exprs = {
        "n_tokens": "n_tokens",
        "n_known": "n_known",
        "train_tokens": f"{vocabulary.total}L",
        "base_score": f"log_counts - n_tokens * {math.log10(vocabulary.smoothed_total)}D",
        "score": "score" if vocabulary.total else "0D",
    }
    return unnest_columns(
        scored_df.selectExpr(
            "row", *(f"{expr} AS {name}" for name, expr in output_exprs.items())
        ),
        *output_exprs,
    )


class _Vocabulary:
    """Token counts, split into a frequent head that is broadcast and a long tail that is joined."""

    def __init__(self, counts_df: DataFrame, head_size: int):
        suffix_expr = f"token & {_SUFFIX_MASK}"
        runs = counts_df.groupBy(F.expr(suffix_expr), "count").agg(count("*")).toArrow()
        suffixes, run_counts, sizes = (column.to_numpy() for column in runs.columns)
        self.total = int(run_counts @ sizes)
        self.smoothed_total = self.total + _SMOOTHING * (int(sizes.sum()) + 1)
        desc_order = np.argsort(-run_counts)
        self._tail_limit = int(
            run_counts[desc_order][np.cumsum(sizes[desc_order]) > head_size].max(
                initial=0
            )
        )
        rank_expr = f"row_number() OVER (PARTITION BY {suffix_expr}, count ORDER BY token) - 1 AS place"
        self._tail = counts_df.where(f"count <= {self._tail_limit}").selectExpr(
            "token", "count", rank_expr
        )
        head = counts_df.where(f"count > {self._tail_limit}").toArrow().sort_by("token")
        lexicon = _WorkerVocabulary(
            suffixes,
            run_counts,
            sizes,
            head["token"].to_numpy(),
            head["count"].to_numpy(),
        )
        self.lexicon = counts_df.sparkSession.sparkContext.broadcast(lexicon)

    def with_tails(self, rows: DataFrame) -> DataFrame:
        """Add a ``tail`` column listing the words of ``text`` in the vocabulary tail, or null if there are none."""
        if not self._tail_limit:
            return rows.withColumn(
                "tail",
                lit(None).cast("array<struct<token: long, count: long, place: int>>"),
            )
        # Hash collisions are harmless: the colliding texts just share a longer list.
        join_key = xxhash64("text")
        tails_df = (
            flat_map(
                rows.select("text", join_key),
                partial(_extract_tail_tokens, self.lexicon),
                "key long, token long",
            )
            .join(self._tail.hint("merge"), "token")
            .groupBy("key")
            .agg(F.expr("collect_set(struct(token, count, place)) AS tail"))
        )
        return (
            rows.withColumn("key", join_key)
            .join(tails_df.hint("merge"), "key", "left")
            .drop("key")
        )


class _TokenLookupResult(NamedTuple):
    """Result of looking up tokens in the vocabulary.

    Attributes:
        slots: Slot of each token.
        word_counts: Training count of each entry in ``words``.
        words: Distinct word IDs.
        which: Index into ``words`` for each token.
        order: Indices that sort the tokens by word ID.
    """

    slots: np.ndarray
    word_counts: np.ndarray
    words: np.ndarray
    which: np.ndarray
    order: np.ndarray


class _WorkerVocabulary:
    """Vocabulary data broadcast to workers: the head, each slot's smoothed count, and the tree over all words.

    Word IDs are assigned in order of slot, descending count and token. Words with the same slot and count
    form a *run*, so a tail word's ID can be derived from its count and its rank within its run.
    """

    def __init__(
        self,
        suffixes: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
        head: np.ndarray,
        head_counts: np.ndarray,
    ):
        """Build from the number of words per (suffix, count) pair and the sorted head tokens with their counts."""
        self._distinct_counts = np.union1d(counts, [0])
        head_slots = _get_shared_slots(head)
        top_indices = np.argsort(-head_counts, kind="stable")[:_DEDICATED_SLOTS].copy()
        head_slots[top_indices] = np.arange(len(top_indices))
        head_keys = self._key(head_slots, head_counts)
        # Each shared slot also contains one unknown word.
        singleton_keys = np.append(
            head_keys[top_indices], self._key(np.arange(_DEDICATED_SLOTS, SLOTS), 0)
        )
        self._keys, order = np.unique(
            np.append(self._key(_DEDICATED_SLOTS + suffixes, counts), singleton_keys),
            return_index=True,
        )
        sizes = np.append(sizes, np.ones_like(singleton_keys))[order]
        np.subtract.at(
            sizes, self._shared_run(head[top_indices], head_counts[top_indices]), 1
        )
        self._slots, count_ranks = np.divmod(self._keys, len(self._distinct_counts))
        self._counts = self._distinct_counts[::-1][count_ranks]
        self._starts = sizes_to_offsets(sizes)
        self.masses = np.bincount(self._slots, (self._counts + _SMOOTHING) * sizes)
        self.tree = WordTree(self._slots, self._counts + _SMOOTHING, sizes)

        # A run is either entirely in the head or entirely outside it.
        head_run_sizes = sizes * np.isin(self._keys, head_keys)
        word_ids = np.repeat(
            sizes_to_offsets(sizes - head_run_sizes)[:-1], head_run_sizes
        )
        word_ids += np.arange(len(head))
        self._head, self._numbers = head, np.empty(
            len(head), np.min_scalar_type(self._starts[-1])
        )
        self._numbers[np.argsort(head_keys, kind="stable")] = word_ids
        self._bucket_bits = max(1, (len(head) // _WORDS_PER_BUCKET).bit_length())

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's word ID, or -1 if it is not in the head."""
        if not len(self._head):
            return np.full(len(tokens), -1)
        bucket_offsets, max_bucket_size = self._directory
        positions = bisect_last_at_most(
            self._head,
            tokens,
            bucket_offsets.take(self._buckets(tokens)),
            max_bucket_size,
        )
        return np.where(
            self._head.take(positions) == tokens,
            self._numbers.take(positions).astype(np.int64),
            -1,
        )

    def look_up(self, tokens: np.ndarray, tails: pa.Array) -> _TokenLookupResult:
        """Look up each token in the head or in ``tails``, falling back to its slot's unknown word."""
        # Deduplicate and sort the tokens so that each is looked up once and the head is read sequentially.
        unique_tokens, inverse, _ = _factorize(tokens)
        word_ids = self.find(unique_tokens)
        misses = np.flatnonzero(word_ids < 0)
        word_ids[misses] = self._beyond_head(unique_tokens[misses], tails)
        unique_word_ids, inverse, order = _factorize(
            take_unchecked(word_ids << len(tokens).bit_length(), inverse)
        )
        unique_word_ids >>= len(tokens).bit_length()
        runs = np.searchsorted(self._starts, unique_word_ids, "right") - 1
        return _TokenLookupResult(
            take_unchecked(self._slots[runs], inverse),
            self._counts[runs],
            unique_word_ids,
            inverse,
            order,
        )

    def _beyond_head(self, tokens: np.ndarray, tails: pa.Array) -> np.ndarray:
        unique_tokens, inverse = np.unique(tokens, return_inverse=True)
        word_ids = self._starts[self._shared_run(unique_tokens, 0)]
        tail_tokens, counts, ranks = (
            field.to_numpy() for field in tails.flatten().flatten()
        )
        positions = _find_positions(unique_tokens, tail_tokens)
        word_ids[positions[positions >= 0]] = (
            self._starts[self._shared_run(tail_tokens, counts)] + ranks
        )[positions >= 0]
        return word_ids[inverse]

    @cached_property
    def _directory(self) -> tuple[np.ndarray, int]:
        """Bucket offsets into the head and the maximum bucket size. Built lazily on each worker."""
        sizes = np.bincount(self._buckets(self._head), minlength=2**self._bucket_bits)
        return sizes_to_offsets(sizes).astype(self._numbers.dtype), int(sizes.max())

    def _buckets(self, tokens: np.ndarray) -> np.ndarray:
        """Bucket tokens by their high bits. Tokens are hashes, so each bucket holds only a few head tokens."""
        buckets = tokens >> 64 - self._bucket_bits
        buckets += 2**self._bucket_bits // 2
        return buckets

    def _shared_run(self, tokens: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self._keys, self._key(_get_shared_slots(tokens), counts))

    def _key(self, slots: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        return (
            (slots + 1) * len(self._distinct_counts)
            - 1
            - np.searchsorted(self._distinct_counts, counts)
        )


def _get_shared_slots(tokens: np.ndarray) -> np.ndarray:
    return _DEDICATED_SLOTS + (tokens & _SUFFIX_MASK)


def _find_positions(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    positions = np.searchsorted(sorted_values, values)
    return np.where(sorted_values.take(positions, mode="clip") == values, positions, -1)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique values, the inverse indices, and the indices that sort the values.

    The sort ignores the low bits needed to store an index, so values that differ only in those bits may
    appear more than once among the unique values.
    """
    # Packing each index into the low bits and sorting in place is much faster than argsort.
    index_mask = 2 ** len(values).bit_length() - 1
    order = values & ~index_mask
    order |= np.arange(len(values))
    order.sort()
    order &= index_mask
    sorted_values = take_unchecked(values, order)
    inverse = np.empty_like(order)
    is_first = np.ones(len(values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_values.compress(is_first), inverse, order


def _train(
    texts: DataFrame, vocabulary: _Vocabulary, steps: int, weight_bytes: int
) -> _WeightsGetter:
    """Train the model and return a getter for the exponentiated weights."""
    spark = texts.sparkSession
    shape = weight_shape(vocabulary.total, weight_bytes)
    target_tasks = vocabulary.total / (steps * _TOKENS_PER_ROW * shape[0])
    n_tasks = max(
        _MIN_TASKS,
        min(math.ceil(target_tasks), spark.sparkContext.defaultParallelism),
        math.floor(target_tasks),
    )

    def broadcast_weights(decompress_fn: Callable[..., np.ndarray]) -> _WeightsGetter:
        return cache_per_worker(
            spark, partial(decompress_fn, compress_shorts(quantized_weights), shape)
        )

    quantized_weights = np.zeros(math.prod(shape), np.int32)
    for step in range(steps):
        shard_df = vocabulary.with_tails(
            texts.where(f"pmod(xxhash64(text), {steps}) = {step}")
        )
        train_fn = partial(
            _descend, vocabulary.lexicon, broadcast_weights(_decompress_weights)
        )
        quantized_weights += mean_over_tasks(
            shard_df.coalesce(n_tasks), train_fn, quantized_weights.size
        )
        quantized_weights.clip(
            -_MAX_QUANTIZED_WEIGHT, _MAX_QUANTIZED_WEIGHT, out=quantized_weights
        )
    return broadcast_weights(_decompress_exp_weights)


def _decompress_weights(compressed: bytes, shape: tuple[int, int]) -> np.ndarray:
    weights = aligned_weights(
        decompress_shorts(compressed, math.prod(shape)).reshape(shape)
    )
    weights *= _QUANTIZATION_STEP
    return weights


def _decompress_exp_weights(compressed: bytes, shape: tuple[int, int]) -> np.ndarray:
    weights = _decompress_weights(compressed, shape)
    return np.exp(weights, out=weights)


def _descend(
    lexicon: Broadcast, weights: _WeightsGetter, parts: Iterable[pa.RecordBatch]
) -> tuple[np.ndarray, int]:
    """Run gradient descent on one partition and return the quantized weight update and the token count."""
    model = MaxEnt(lexicon.value.masses, aligned_weights(weights()))
    n_tokens = 0
    for batch in parts:
        tokens, sizes = _tokenize(batch["text"])
        slots, _, word_ids, inverse, _ = lexicon.value.look_up(tokens, batch["tail"])
        model.learn(
            _context_hashes(tokens, slots, sizes),
            slots,
            lexicon.value.tree.steps(word_ids, inverse),
        )
        n_tokens += len(tokens)
    delta = model.weights
    delta -= weights()
    delta /= _QUANTIZATION_STEP
    return (
        np.rint(delta, out=delta).clip(
            -_MAX_QUANTIZED_WEIGHT, _MAX_QUANTIZED_WEIGHT, out=delta
        ),
        n_tokens,
    )


def _score_texts(
    lexicon: Broadcast, factors: _WeightsGetter, texts: pa.Array, tails: pa.Array
) -> tuple:
    """Return each text's token count, known token count, sum of log10 smoothed counts, and log10 probability."""
    tokens, sizes = _tokenize(texts)
    slots, counts, word_ids, inverse, order = lexicon.value.look_up(tokens, tails)
    # Score in word order for cache locality: adjacent words in the tree share many weight rows.
    features = _context_hashes(tokens, slots, sizes).take(order, axis=1)
    tree_steps = lexicon.value.tree.steps(word_ids, inverse[order])
    log_probs = np.empty(len(tokens))
    log_probs[order] = Scorer(lexicon.value.masses, factors()).log10_probabilities(
        features, slots[order], tree_steps
    )
    text_starts = sizes_to_offsets(sizes)[:-1]
    return (
        sizes,
        np.add.reduceat(
            take_unchecked(counts > 0, inverse), text_starts, dtype=np.int64
        ),
        np.add.reduceat(
            take_unchecked(np.log10(counts + _SMOOTHING), inverse), text_starts
        ),
        np.add.reduceat(log_probs, text_starts),
    )


def _extract_tail_tokens(lexicon: Broadcast, texts: pa.Array, keys: pa.Array) -> tuple:
    """Return the text key and token for every token that is not in the vocabulary head."""
    tokens, sizes = _tokenize(texts)
    not_in_head = lexicon.value.find(tokens) < 0
    return np.repeat(keys.to_numpy(), sizes)[not_in_head], tokens[not_in_head]


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    buffer = []
    for batch in slice_batches(batches):
        buffer.append(_tokenize(batch.column(0))[0])
        if sum(map(len, buffer)) >= _TOKENS_PER_COUNT_BATCH:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer = []
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the token count of each text."""
    words = Words(texts, bytes.lower)
    suffix_starts = np.maximum(words.ends - _SUFFIX_BYTES, words.starts)
    suffix_hashes = mix64(words.read(suffix_starts, words.ends - suffix_starts)).view(
        np.int64
    )
    tokens = (
        words.hashes().view(np.int64) & ~_SUFFIX_MASK | suffix_hashes & _SUFFIX_MASK
    )
    return np.insert(tokens, words.bounds[1:], _END_TOKEN), words.counts + 1


def _context_hashes(
    tokens: np.ndarray, slots: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return hashed context features per token: the previous word, the previous two words, and preceding slots."""
    text_starts = sizes_to_offsets(sizes)[:-1]

    def lag(values: np.ndarray) -> np.ndarray:
        values = np.roll(values, 1)
        values[text_starts] = SLOTS
        return values

    features = np.empty((2 + _CONTEXT_SLOTS, len(tokens)), np.uint64)
    prev_tokens = lag(tokens.view(np.uint64))
    bigram, trigram, *slot_features = features
    np.multiply(prev_tokens, GOLDEN_GAMMA, out=bigram)
    np.multiply(lag(prev_tokens) + bigram, GOLDEN_GAMMA, out=trigram)
    for distance, feature in enumerate(slot_features, 1):
        slots = lag(slots)
        take_unchecked(
            mix64(np.arange(SLOTS + 1, dtype=np.uint64) + np.uint64(distance << 32)),
            slots,
            feature,
        )
    return features
