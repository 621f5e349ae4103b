import random
import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import gru, queries
from shelfmark.llm.toxicity import score_toxicity, train_toxicity
from shelfmark.llm.toxicity_model import WINDOW, ToxicityModel, _WindowedTexts
from shelfmark.plans.literals import small_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    random_words,
    shared_data_dir,
    read_shared_rows,
    with_edge_case_rows,
)

# Synthetic insults that share a stem.
INSULTS = [f"zorgl{suffix}" for suffix in ("ub", "ing", "ish", "er", "y", "ot")]
LABELS_SCHEMA = "doc_id long, toxic int"


def text_with_insults(rng, n_insults, n_words=None):
    words = random_words(rng, n_words or rng.randrange(5, 200))
    for _ in range(n_insults):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(17)
    rows = [
        (i, text_with_insults(rng, rng.randint(1, 3) * (i % 5 == 0)))
        for i in range(400)
    ]
    return rows, [(i, int(i % 5 == 0)) for i, _ in rows]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return train_toxicity(
        documents(spark, labelled[0]),
        small_table(spark, labelled[1], LABELS_SCHEMA),
        steps=120,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(18)
    parameters = {
        name: 5 * values.astype(float)
        for name, values in gru.init_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    weights = rng.normal(size=4)
    gradients, d_inputs = gru.backward(
        parameters, gru.forward(parameters, inputs, keep_cells=True)[1], weights
    )
    for values, gradient in [
        *((parameters[name], gradients[name]) for name in parameters),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.forward(parameters, inputs)[0] @ weights
            values[index] += 1e-6
            numerical_gradient = (
                gru.forward(parameters, inputs)[0] @ weights - baseline
            ) / 1e-6
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_detects_insult_at_every_position(model):
    words = random_words(random.Random(19), 100)
    texts = [
        " ".join([*words[:position], "ZORGLUB!", *words[position:]])
        for position in range(101)
    ]
    assert (
        model.score(pa.array(texts)).min()
        > 0.5
        > model.score(pa.array([" ".join(words)]))[0]
    )


@pytest.mark.parametrize("size", [17, 33, 56, 81, 200])
def test_every_half_window_span_is_contained_in_one_window(size):
    windows = [
        set(window)
        for window in _WindowedTexts(
            pa.array([" ".join(f"w{i}" for i in range(size))])
        ).windows.T
    ]
    length = WINDOW // 2 + 1
    for start in range(size - length + 1):
        assert any(
            window.issuperset(range(start, start + length)) for window in windows
        )


def test_detects_unseen_insult_variants_from_character_features(model):
    filler = " ".join(random_words(random.Random(20), 8))
    related_score, unrelated_score = model.score(
        pa.array(
            [f"{filler} {stem}ings {stem}ubs {filler}" for stem in ("zorgl", "quint")]
        )
    )
    assert related_score > 0.5 > unrelated_score


def test_unicode_separators_do_not_affect_score(model):
    words = [*random_words(random.Random(23), 8), "zorgly", "w1"]
    separators = [
        " ",
        "\N{NO-BREAK SPACE}",
        "—",
        "” “",
        "» «",
        "…",
        "\N{ZERO WIDTH SPACE}",
        "。",
    ]
    scores = model.score(pa.array([separator.join(words) for separator in separators]))
    assert scores[0] > 0.5 and scores == pytest.approx(scores[0])
    assert not model.score(pa.array(separators)).any()


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, model):
    rng = random.Random(21)
    texts = [
        text_with_insults(rng, 2),
        text_with_insults(rng, 0),
        text_with_insults(rng, 3),
        "zorgly",
        "...",
        text_with_insults(rng, 0, 500_000),
    ]
    rows = with_edge_case_rows([*texts, f"{texts[-1]} zorglub zorgly"])
    scored = score_toxicity(documents(spark, rows), model).collect()
    expected = [(doc_id, int("zorgl" in (text or ""))) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.predicted) for row in scored], expected)
    assert all(0 <= row.score <= 1 and (row.text or row.score == 0) for row in scored)


def test_training_ignores_row_order_duplicates_and_nulls(spark, labelled, model):
    rows, labels = labelled
    rows = [*rows[::-1], *rows[:50], (None, "orphan"), (900, None), (901, "not judged")]
    labels = [*labels, *labels[:9], (0, 0), (None, 1), (900, 1), (901, None), (902, 1)]
    retrained = train_toxicity(
        documents(spark, rows, 7), small_table(spark, labels, LABELS_SCHEMA), steps=120
    )
    np.testing.assert_equal(vars(retrained), vars(model))


def test_training_sample_respects_document_and_byte_limits(
    spark, labelled, monkeypatch
):
    monkeypatch.setattr(
        ToxicityModel, "fit", lambda texts, labels, *_: (texts.to_pylist(), labels)
    )
    tables = documents(spark, labelled[0]), small_table(
        spark, labelled[1], LABELS_SCHEMA
    )
    texts, labels = train_toxicity(*tables, max_documents=20)
    assert len(texts) == 20 and labels.sum() == 10
    texts, _ = train_toxicity(*tables, max_bytes=3000)
    assert 0 < sum(map(len, texts)) <= 3000 and set(texts) <= {
        text for _, text in labelled[0]
    }


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, predicted):
    documents_df = documents(spark, [(1, "one text"), (2, "another")])
    scored = score_toxicity(
        documents_df,
        train_toxicity(documents_df, small_table(spark, labels, LABELS_SCHEMA)),
    ).collect()
    assert scored[0].score == scored[1].score and scored[0].predicted == predicted


def test_fit_handles_texts_without_words():
    model = ToxicityModel.fit(
        pa.array(["", "...", "word"]), np.array([0, 1, 1]), prior=0.5, steps=6
    )
    assert np.isfinite(model.score(pa.array(["word", None]))).all()


def test_query_meets_quality_thresholds_on_held_out_documents(spark):
    labels = dict(read_shared_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    scored = queries.toxicity_scores(spark, shared_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    clean_rows, toxic_rows = (
        [row for row in scored if row.held_out and labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert fmean(a.score > b.score for a in toxic_rows for b in clean_rows) > 0.95
    assert (
        fmean(row.predicted for row in toxic_rows) > 0.85
        and fmean(row.predicted for row in clean_rows) < 0.01
    )
