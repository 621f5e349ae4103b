"""Feature extraction, training and scoring for the toxicity classifier.

Each word is represented by a word feature and its character n-grams. Both have a learned, hashed embedding
and a log-count ratio (Wang and Manning, 2012), stored as ``evidence``, which lets the network learn from few
labels. A text's score is the maximum over its windows, and gradients flow only through that window.
Windows of 32 words overlap by half, so any passage of up to 17 words fits in a single window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.llm import gru
from shelfmark.llm.arrays import sizes_to_offsets, mix64, expand_row_indices
from shelfmark.llm.words import Words, without_marks

WINDOW = 32
STRIDE = WINDOW // 2

_GRAM_BYTES = 5
_HIDDEN_SIZE = 8
_WIDTH = 4
# Inputs per word: word and n-gram embeddings, word log-count ratio, max and mean n-gram ratio, and a bias term.
_EVIDENCE_INPUTS = slice(2 * _WIDTH, 2 * _WIDTH + 3)
_N_INPUTS = 2 * _WIDTH + 4
_FEATURE_BITS, _EMBEDDING_ROWS = 22, 2**16
# Smoothing pseudo-count per feature, split between the classes in proportion to their total counts.
_PRIOR_TEXTS = 8
_FOLDS = 10
_TEXTS_PER_BATCH = 24
_WINDOWS_PER_PASS = 1024
_NETWORK_RATE, _EMBEDDING_RATE = 0.03, 0.05


class _WindowedTexts:
    """A batch of texts encoded as sliding windows of batch vocabulary ids; short texts are padded with -1."""

    def __init__(self, texts: pa.Array):
        words = Words(pc.utf8_lower(texts), without_marks)
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        sample_idx = np.empty(len(encoded.dictionary), np.int64)
        sample_idx[word_ids] = np.arange(len(word_ids))
        self.words = _feature_index(encoded.dictionary.to_numpy())
        # The n-grams include the spaces around the word.
        starts = words.starts[sample_idx] - 1
        sizes = words.ends[sample_idx] - words.starts[sample_idx] + 2
        self.n_grams = np.maximum(sizes - _GRAM_BYTES + 1, 1)
        self.first_gram = sizes_to_offsets(self.n_grams)[:-1]
        word_idx, offset = expand_row_indices(self.n_grams)
        self.grams = _feature_index(
            mix64(
                words.read(
                    starts[word_idx] + offset, np.minimum(sizes, _GRAM_BYTES)[word_idx]
                )
            )
        )

        self.n_words = words.counts
        overflow = np.maximum(words.counts - WINDOW, 0)
        self.n_windows = 1 - (-overflow // STRIDE)
        text_idx, window_idx = expand_row_indices(self.n_windows)
        positions = (
            words.bounds[text_idx]
            + np.minimum(window_idx * STRIDE, overflow[text_idx])
            + np.arange(WINDOW)[:, None]
        )
        self.windows = np.append(word_ids, -1)[
            np.where(positions < words.bounds[text_idx + 1], positions, -1)
        ]

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays with the index into ``word_ids`` and the feature id of each n-gram."""
        row, offset = expand_row_indices(self.n_grams[word_ids])
        return row, self.grams[self.first_gram[word_ids][row] + offset]

    def sightings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature id) pairs as parallel arrays."""
        text_idx = np.broadcast_to(
            expand_row_indices(self.n_windows)[0], self.windows.shape
        )
        text_idx, word_ids = np.divmod(
            _distinct((text_idx << 32 | self.windows)[self.windows >= 0]), 2**32
        )
        row, ngrams = self.grams_of(word_ids)
        return np.divmod(
            _distinct(
                np.concatenate(
                    [
                        text_idx << 32 | self.words[word_ids],
                        text_idx[row] << 32 | ngrams,
                    ]
                )
            ),
            2**32,
        )

    def evidence(self, log_ratios: np.ndarray) -> np.ndarray:
        """Return the word, max n-gram and mean n-gram log-count ratios for each distinct word."""
        ngram_ratios = log_ratios[self.grams].astype(np.float32)
        mean = np.add.reduceat(ngram_ratios, self.first_gram) / self.n_grams
        return np.stack(
            [
                log_ratios[self.words],
                np.maximum.reduceat(ngram_ratios, self.first_gram),
                mean,
            ],
            dtype=np.float32,
        )


@dataclass
class ToxicityModel:
    """A trained toxicity classifier, stored as about 9 MB of NumPy arrays."""

    network: gru.Parameters
    embeddings: np.ndarray
    evidence: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        prior: float,
        steps: int,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on texts labelled 0 or 1, where ``prior`` is the fraction of toxic texts in the target corpus.

        Unless both classes are present, the model predicts ``prior`` for every text with at least one word.
        """
        rng = np.random.default_rng(seed)
        network = gru.init_parameters(_N_INPUTS, _HIDDEN_SIZE, rng)
        model = cls(
            network,
            np.zeros((_WIDTH, _EMBEDDING_ROWS), np.float32),
            np.zeros(2**_FEATURE_BITS, np.float16),
        )
        if 0 < labels.sum() < len(labels):
            model._descend(
                model._prepare(texts, labels, rng), labels.mean(), steps, rng
            )
        else:
            network["output"][:] = network["bias"][:] = 0
        # Training uses balanced class weights, so shift the bias by the prior log-odds.
        network["bias"] += np.log(prior / (1 - prior))
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for texts with no words."""
        windowed = _WindowedTexts(texts)
        logits = self._logits(
            self._inputs(windowed, windowed.evidence(self.evidence)), windowed.windows
        )
        max_logits = np.maximum.reduceat(
            logits, sizes_to_offsets(windowed.n_windows)[:-1]
        )
        return gru.sigmoid(max_logits.astype(np.float64)) * (windowed.n_words > 0)

    def _inputs(
        self, windowed: _WindowedTexts, ratio_features: np.ndarray
    ) -> np.ndarray:
        """Build the input matrix with one column per distinct word and a trailing zero column for padding."""
        ngram_embeddings = self.embeddings.take(
            windowed.grams % _EMBEDDING_ROWS, axis=1
        )
        features = [
            self.embeddings.take(windowed.words % _EMBEDDING_ROWS, axis=1),
            np.add.reduceat(ngram_embeddings, windowed.first_gram, axis=1)
            / windowed.n_grams,
            ratio_features,
            np.ones(len(windowed.words)),
        ]
        return np.pad(np.vstack(features, dtype=np.float32), ((0, 0), (0, 1)))

    def _logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        chunks = np.array_split(
            windows, 1 + windows.shape[1] // _WINDOWS_PER_PASS, axis=1
        )
        return np.concatenate(
            [
                gru.forward(self.network, _gather_sequences(inputs, chunk))[0]
                for chunk in chunks
            ]
        )

    def _prepare(
        self, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
    ) -> list[tuple]:
        """Compute the log-count ratios and split the texts into batches stratified by label.

        Each batch uses out-of-fold ratios to avoid target leakage, since unseen texts are never in the counts.
        """
        order = np.lexsort([rng.random(len(labels)), labels])
        n_batches = min(len(labels), max(_FOLDS, len(labels) // _TEXTS_PER_BATCH))
        batches = [
            (
                _WindowedTexts(texts.take(order[i::n_batches])),
                labels[order[i::n_batches]],
            )
            for i in range(n_batches)
        ]
        folds = [batches[i::_FOLDS] for i in range(min(_FOLDS, n_batches))]
        features_by_fold = [
            np.concatenate([_labelled_features(*batch) for batch in fold])
            for fold in folds
        ]
        counts = np.zeros((2, 2**_FEATURE_BITS), np.int32)
        for fold_features in features_by_fold:
            np.add.at(counts.ravel(), fold_features, np.int32(1))
        self.evidence = _smoothed_log_ratios(counts)
        prepared = []
        for fold, fold_features in zip(folds, features_by_fold):
            out_of_fold_counts = counts.copy()
            np.subtract.at(out_of_fold_counts.ravel(), fold_features, np.int32(1))
            log_ratios = _smoothed_log_ratios(out_of_fold_counts)
            prepared += [
                (windowed, windowed.evidence(log_ratios), batch_labels)
                for windowed, batch_labels in fold
            ]
        return prepared

    def _descend(
        self,
        batches: list[tuple],
        toxic_fraction: float,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        # Bias the initial weights toward the log-count ratios so that the first windows selected are informative.
        self.network["input"][:, 2 * _HIDDEN_SIZE :, _EVIDENCE_INPUTS] += 0.1
        self.network["attention"] += 0.3
        self.network["output"] += 0.3
        optimizer = gru.Adam(self.network)
        for step, batch_idx in enumerate(
            np.resize(rng.permutation(len(batches)), steps)
        ):
            windowed, ratio_features, labels = batches[batch_idx]
            inputs = self._inputs(windowed, ratio_features)
            window_order = np.lexsort(
                [
                    self._logits(inputs, windowed.windows),
                    expand_row_indices(windowed.n_windows)[0],
                ]
            )
            top_windows = windowed.windows[
                :, window_order[np.cumsum(windowed.n_windows) - 1]
            ]
            logits, trace = gru.forward(
                self.network, _gather_sequences(inputs, top_windows), keep_cells=True
            )
            weights = (
                0.5 / np.where(labels, toxic_fraction, 1 - toxic_fraction) / len(labels)
            )
            d_logits = (weights * (gru.sigmoid(logits) - labels)).astype(np.float32)
            gradients, d_inputs = gru.backward(self.network, trace, d_logits)
            decay = 1 - step / steps
            optimizer.step(gradients, _NETWORK_RATE * decay)
            updates = (
                _EMBEDDING_RATE
                * decay
                * d_inputs.transpose(1, 0, 2)[:, top_windows >= 0]
            )
            self._move_embeddings(windowed, top_windows[top_windows >= 0], updates)

    def _move_embeddings(
        self, windowed: _WindowedTexts, word_ids: np.ndarray, updates: np.ndarray
    ) -> None:
        row, ngrams = windowed.grams_of(word_ids)
        ngram_updates = (
            updates[_WIDTH : 2 * _WIDTH] / windowed.n_grams[word_ids].astype(np.float32)
        )[:, row]
        embedding_idx = (
            np.concatenate([windowed.words[word_ids], ngrams]) % _EMBEDDING_ROWS
        )
        for weights, update in zip(
            self.embeddings, np.hstack([updates[:_WIDTH], ngram_updates])
        ):
            np.subtract.at(weights, embedding_idx, update)


def _gather_sequences(inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(inputs.take(windows, axis=1).transpose(1, 0, 2))


def _labelled_features(windowed: _WindowedTexts, labels: np.ndarray) -> np.ndarray:
    text_idx, feature_ids = windowed.sightings()
    return (labels[text_idx] << _FEATURE_BITS | feature_ids).astype(np.int32)


def _smoothed_log_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log-count ratio of each feature in toxic versus clean texts."""
    totals = counts.sum(axis=1, keepdims=True) + 1
    observed = np.flatnonzero(counts[0] + counts[1])
    log_clean, log_toxic = np.log1p(
        counts.take(observed, axis=1) / (_PRIOR_TEXTS * totals / totals.sum())
    )
    log_ratios = np.zeros(counts.shape[1], np.float16)
    log_ratios[observed] = log_toxic - log_clean
    return log_ratios


def _feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FEATURE_BITS)).astype(np.int32)


def _distinct(values: np.ndarray) -> np.ndarray:
    return pa.array(values).unique().to_numpy()
