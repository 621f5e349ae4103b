import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import lm_scoring, maxent, queries
from shelfmark.llm.arrays import mix64
from shelfmark.llm.lm_scoring import score_documents
from shelfmark.llm.maxent import (
    SLOTS,
    WEIGHT_SHAPE,
    MaxEnt,
    aligned_weights,
    weight_shape,
)
from shelfmark.llm.word_tree import WordTree
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    random_words,
    shared_data_dir,
    read_shared_rows,
    with_edge_case_rows,
)


def assert_exact_counts(scored, texts, train_texts):
    for row, expected in zip(
        scored, brute_force.unigram_scores(texts, train_texts), strict=True
    ):
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == pytest.approx(expected, rel=1e-10)
        assert -np.inf < row.score <= 0


def test_model_stays_normalized_and_learns_dominant_context():
    rng = np.random.default_rng(14)
    model = MaxEnt(np.ones(SLOTS), np.zeros(WEIGHT_SHAPE, np.float32))
    context = mix64(np.arange(1, 6, dtype=np.uint64))[:, None]
    model.learn(
        context.repeat(200_000, axis=1), rng.choice([3, 200], 200_000, p=[0.75, 0.25])
    )
    probabilities = 10 ** model.log10_probabilities(
        context.repeat(SLOTS, axis=1), np.arange(SLOTS)
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)
    assert probabilities[[3, 200]] == pytest.approx([0.75, 0.25], abs=0.03)


@pytest.mark.parametrize("head_size", [2**22, 30])
def test_counts_and_base_scores_are_exact_for_any_broadcast_size(spark, head_size):
    rng = random.Random(15)
    rows = with_edge_case_rows(
        [" ".join(random_words(rng, size)) for size in (*range(1, 80), 300_000)]
    )
    indexed_df = documents(spark, [(i, text) for i, (_, text) in enumerate(rows)])
    scored = sorted(
        score_documents(
            indexed_df, documents(spark, rows[::2]), head_size=head_size
        ).collect()
    )
    texts = [text for _, text in rows]
    assert_exact_counts(scored, texts, texts[::2])
    assert scored[0].score == pytest.approx(scored[texts.index(texts[0], 1)].score)


def test_single_word_text_probabilities_sum_to_at_most_one(spark):
    texts = ["", *(f"w{i}" for i in range(400))]
    scored = score_documents(
        documents(spark, list(enumerate(texts))),
        documents(spark, list(enumerate(texts * 100))),
    )
    assert 0.8 < sum(10**row.score for row in scored.collect()) <= 1


@pytest.mark.parametrize("gap", [0, 2])
def test_learns_word_order_from_adjacent_and_skip_gram_contexts(spark, gap):
    rng = random.Random(16)

    def make_text(is_grammatical):
        pairs = [
            (k, k if is_grammatical else rng.randrange(8))
            for k in rng.choices(range(8), k=40)
        ]
        return " ".join(
            word
            for a, b in pairs
            for word in [f"open{a}", *random_words(rng, gap, 30), f"close{b}"]
        )

    train_df = documents(spark, [(i, make_text(True)) for i in range(400)])
    scored = sorted(
        score_documents(
            documents(spark, [(i, make_text(i < 10)) for i in range(20)]), train_df
        ).collect()
    )
    gains = [row.score - row.base_score for row in scored]
    assert min(gains[:10]) > max(*gains[10:], 0) + 10


@pytest.mark.parametrize("head_size", [2**22, 150, 1])
def test_context_distinguishes_rare_words_with_same_suffix(spark, head_size):
    common_text = " ".join(f"w{i}" for i in range(140))
    texts = [common_text] * 120 + [f"open{k} close{k}ing" for k in range(8)] * 100
    eval_df = documents(
        spark, [(8 * a + b, f"open{a} close{b}ing") for a in range(8) for b in range(8)]
    )
    scored = score_documents(
        eval_df, documents(spark, list(enumerate(texts))), head_size=head_size
    )
    scores = np.reshape([row.score for row in sorted(scored.collect())], (8, 8))
    assert all(row[k] > np.median(row) + 0.1 for k, row in enumerate(scores))


def test_word_tree_paths_are_unique_and_probabilities_sum_to_one():
    slots = np.array([0, 7, 7, 7, 9])
    masses = np.array([90, 40, 2.5, 1.5, 0.5])
    sizes = np.array([1, 3, 50, 70_000, 2])
    tree = WordTree(slots, masses, sizes)
    prior = np.bincount(slots, masses * sizes, SLOTS)
    words = np.arange(sizes.sum())
    context = mix64(np.arange(1, 6, dtype=np.uint64))[:, None].repeat(
        len(words), axis=1
    )

    def predict_probs(weights):
        return 10 ** MaxEnt(prior, weights).log10_probabilities(
            context, slots.repeat(sizes), tree.steps(words, words)
        )

    untrained_probs = predict_probs(np.zeros(WEIGHT_SHAPE, np.float32))
    np.testing.assert_allclose(
        untrained_probs, masses.repeat(sizes) / prior.sum(), rtol=1e-4
    )
    assert predict_probs(
        np.random.default_rng(17).random(WEIGHT_SHAPE, np.float32)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_weight_table_scales_with_token_count_and_uses_full_row_range():
    assert [weight_shape(n, 2**26)[0] for n in (0, 200_000, 500_000, 10**9)] == [
        2**17,
        2**18,
        2**19,
        2**20,
    ]
    assert weight_shape(10**9, 2**30)[0] == 2**24
    model = MaxEnt(np.ones(SLOTS), np.zeros(weight_shape(500_000, 2**26), np.float32))
    model.learn(
        mix64(np.arange(5000, dtype=np.uint64)).reshape(5, -1), np.arange(1000) % SLOTS
    )
    assert all(block.any() for block in np.split(model.weights, 64))


def test_repeated_row_updates_accumulate_and_weights_are_cache_aligned():
    rng = np.random.default_rng(18)
    expected = rng.random(WEIGHT_SHAPE, np.float32)
    model = MaxEnt(np.ones(SLOTS), aligned_weights(expected))
    rows = rng.integers(0, 400, (5, 300))
    rates = rng.random((5, 300), np.float32)
    gradient = rng.random((300, WEIGHT_SHAPE[1]), np.float32)
    model._add(rows, rates, gradient)
    np.add.at(expected, rows, rates[:, :, None] * gradient)
    np.testing.assert_array_equal(model.weights, expected)
    assert model.weights.ctypes.data % 64 == 0


@pytest.mark.parametrize("n_events", [0, 1, 767, 768, 2051])
def test_blockwise_updates_match_sequential_updates_across_batches(n_events):
    rng = np.random.default_rng(19)
    expected = rng.random(WEIGHT_SHAPE, np.float32)
    model = MaxEnt(np.ones(SLOTS), aligned_weights(expected))
    for _ in range(3):
        rows = rng.integers(0, 400, (5, n_events))
        rates = rng.random((5, n_events), np.float32)
        gradient = rng.standard_normal((n_events, WEIGHT_SHAPE[1]), np.float32)
        model._add(rows, rates, gradient)
        np.add.at(expected, rows, rates[:, :, None] * gradient)
    np.testing.assert_array_equal(model.weights, expected)


def test_learn_computes_rates_only_for_active_rows_and_restores_buffer_size(
    monkeypatch,
):
    sizes = []
    original_learning_rates = maxent._learning_rates
    buffer_size = np.getbufsize()

    def spy_learning_rates(usage_counts, *args):
        sizes.append(usage_counts.size)
        return original_learning_rates(usage_counts, *args)

    monkeypatch.setattr(maxent, "_learning_rates", spy_learning_rates)
    context = mix64(np.arange(1, 6, dtype=np.uint64))[:, None].repeat(20_000, axis=1)
    MaxEnt(np.ones(SLOTS), np.zeros(WEIGHT_SHAPE, np.float32)).learn(
        context, np.full(20_000, 3)
    )
    assert sum(sizes) == 2 * len(context)
    assert np.getbufsize() == buffer_size


def look_up_in_lexicon(head_tokens, counts, tokens):
    runs, sizes = np.unique(
        [head_tokens & lm_scoring._SUFFIX_MASK, counts], axis=1, return_counts=True
    )
    null_tails = pa.nulls(
        1, pa.list_(pa.struct(dict.fromkeys(["token", "count", "place"], pa.int64())))
    )
    return lm_scoring._WorkerVocabulary(*runs, sizes, head_tokens, counts).look_up(
        tokens, null_tails
    )


def test_vocabulary_lookup_deduplicates_tokens(monkeypatch):
    queried_tokens = []
    original_find = lm_scoring._WorkerVocabulary.find

    def spy_find(vocabulary, tokens):
        queried_tokens.extend(tokens.tolist())
        return original_find(vocabulary, tokens)

    monkeypatch.setattr(lm_scoring._WorkerVocabulary, "find", spy_find)
    head_tokens = np.sort(mix64(np.arange(300, dtype=np.uint64)).view(np.int64))
    look_up_in_lexicon(head_tokens, np.arange(1, 301), np.tile(head_tokens[::-1], 20))
    assert queried_tokens == head_tokens.tolist()


def test_tokens_differing_only_in_low_bits_do_not_collide():
    tokens = np.random.default_rng(20).integers(-200, 200, 5000)
    result = look_up_in_lexicon(np.arange(-150, 150), np.arange(1, 301), tokens)
    is_known = (tokens >= -150) & (tokens < 150)
    np.testing.assert_array_equal(
        result.word_counts[result.which], np.where(is_known, tokens + 151, 0)
    )
    assert (np.diff(result.words) > 0).all()


def test_context_does_not_cross_document_boundaries():
    tokens = mix64(np.arange(12, dtype=np.uint64)).view(np.int64)
    sizes = np.array([1, 2, 5, 1, 3])
    texts = np.split(tokens, np.cumsum(sizes)[:-1])
    per_doc_hashes = [
        lm_scoring._context_hashes(text, text % SLOTS, np.array([len(text)]))
        for text in texts
    ]
    np.testing.assert_array_equal(
        lm_scoring._context_hashes(tokens, tokens % SLOTS, sizes),
        np.hstack(per_doc_hashes),
    )
    assert len({tuple(features[:, 0]) for features in per_doc_hashes}) == 1


def test_small_corpus_limits_training_partitions(spark, monkeypatch):
    partition_counts = []
    original_mean_over_tasks = lm_scoring.mean_over_tasks

    def spy_mean_over_tasks(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_mean_over_tasks(df, *args)

    monkeypatch.setattr(lm_scoring, "mean_over_tasks", spy_mean_over_tasks)
    docs_df = spark.range(0, 240, 1, 12).selectExpr(
        "id AS doc_id", "'word' || id AS text"
    )
    score_documents(docs_df, docs_df)
    assert partition_counts == [2, 2]


def test_empty_training_set_gives_zero_scores(spark):
    scored = score_documents(
        documents(spark, [(1, "a b"), (None, None)]), documents(spark, [])
    ).collect()
    assert sorted(row[1:] for row in scored) == [(1, 0, 0, 0, 0), (3, 0, 0, 0, 0)]


def test_query_outperforms_unigram_model_on_held_out_documents(spark):
    scored = sorted(queries.maxent_lm_scores(spark, shared_data_dir()).collect())
    rows = sorted(read_shared_rows("documents", "doc_id", "text"))
    assert [row.held_out for row in scored] == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows
    ]
    texts = [text for _, text in rows]
    assert_exact_counts(
        scored, texts, [text for text, row in zip(texts, scored) if not row.held_out]
    )
    held_out = [row for row in scored if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )
