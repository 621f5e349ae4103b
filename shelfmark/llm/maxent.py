"""A hashed maximum-entropy model with a class-factored softmax, over sparse batches of events.

An event consists of a few hashed context features and a target *slot*. The model predicts the slot's class
and then its index within the class (Goodman, "Classes for Fast Maximum Entropy Training", 2001). Optional
further steps descend the hierarchy to one of the slot's members. Each feature selects one row of weights
per step, so an event costs a few small softmaxes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfmark.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, take_unchecked

_BRANCH_BITS = 4
BRANCHING = 2**_BRANCH_BITS
SLOTS = BRANCHING**2
# Minimum shape of the weight table. The row count is always a power of two.
WEIGHT_SHAPE = (2**17, BRANCHING)

_EVENTS_PER_BATCH = 2048
_SCORING_BATCH_SIZE = 4096
# Roughly the number of randomly accessed rows that fit in the CPU cache and TLB.
_ROWS_PER_BLOCK = 384
_LEARNING_RATE = 0.08
# A row's learning rate decays with the square root of its update count, measured in units of this many updates.
_LR_DECAY_UPDATES = 50
_LOGIT_LIMIT = 40
_ODDS_LIMIT = math.exp(_LOGIT_LIMIT)
_ROW_BYTES = BRANCHING * np.float32().itemsize
# Scanning this many rows sequentially costs about as much as one random lookup.
_ROWS_PER_LOOKUP = 3
_ROWS_PER_CHUNK = 2**16
_PAIRS_PER_ROW = BRANCHING // 2
_PAIR_OFFSETS = np.arange(_PAIRS_PER_ROW)[:, None]


class RowProportions:
    """Row-normalized probability masses, stored as log probabilities."""

    def __init__(self, masses: np.ndarray):
        masses = masses + np.finfo(np.float32).tiny
        self.logits = np.log(masses / masses.sum(axis=1, keepdims=True)).astype(
            np.float32
        )

    @cached_property
    def odds(self) -> np.ndarray:
        """The exponentials of ``logits``. Empty branches are flushed to zero because subnormal arithmetic is slow."""
        return np.exp(np.where(self.logits < -2 * _LOGIT_LIMIT, -np.inf, self.logits))


class Step(NamedTuple):
    """One ``BRANCHING``-way softmax decision for a subset of events. Many events share the same decision."""

    events: np.ndarray
    # The decision index of each event. The arrays below have one entry per decision.
    which: np.ndarray
    # The hash of the tree node where the decision is made.
    nodes: np.ndarray
    # The table of prior branch probabilities (at zero weights), and each decision's row index in it.
    shares: RowProportions
    offsets: np.ndarray
    targets: np.ndarray

    def dealt(self, n_batches: int) -> tuple["Step", list[slice]]:
        """Assign events to contiguous batches round-robin; return the reordered step and each batch's slice."""
        batch_indices = [
            np.arange(start, len(self.events), n_batches) for start in range(n_batches)
        ]
        order = np.concatenate(batch_indices)
        bounds = sizes_to_offsets([len(indices) for indices in batch_indices])
        step = self._replace(
            events=take_unchecked(self.events, order),
            which=take_unchecked(self.which, order),
        )
        return step, [slice(*span) for span in pairwise(bounds.tolist())]


class _BatchBuffers:
    """Scratch buffers for ``n_events`` events, reused across batches so that they stay in the CPU cache."""

    def __init__(self, n_events: int):
        n_blocks = max(1, n_events // _ROWS_PER_BLOCK)
        # Pad the blocks to whole cache lines with events whose learning rate is zero.
        n_padded = n_events + -n_events % (n_blocks * _PAIRS_PER_ROW)
        buffers = aligned_weights(
            np.zeros((3 * n_padded, BRANCHING), np.float32)
        ).reshape(3, n_padded, BRANCHING)
        # Per event: one value per branch, a buffer for one weight row, and the flat offset of its values.
        self.branches, self._fetched, _ = buffers[:, :n_events]
        self.starts = np.arange(n_events) * BRANCHING
        # Updates view the same memory in blocks, with one row per pair of branches.
        self._gradient = (
            buffers[0].view(np.complex64).reshape(n_blocks, -1, _PAIRS_PER_ROW).mT
        )
        self._changes, self._pairs, cells = buffers.reshape(
            3, n_blocks, _PAIRS_PER_ROW, -1
        )
        self._cells = cells.view(np.int64)
        self._firsts, self._rates = np.zeros_like(self._cells[:, :1]), np.zeros_like(
            self._pairs[:, :1]
        )

    def fetch(self, table: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Gather one row per event into a buffer that is valid until the next call."""
        # Prefetch: reading one element per row lets the CPU overlap the loads, whereas copying stalls on each row.
        table.take(rows << _BRANCH_BITS, mode="wrap")
        return take_unchecked(table, rows, self._fetched)

    def scatter(
        self, table: np.ndarray, rows: np.ndarray, learning_rates: np.ndarray
    ) -> None:
        """Scatter-add ``branches``, scaled by the learning rates, to each event's feature rows. Overwrites ``branches``."""
        # Adding two weights at a time, as one complex number, halves the cost of the scatter-add.
        weights = table.view(np.complex64).reshape(-1, copy=False)
        deltas = self._changes.view(np.complex64).ravel()
        row_starts = self._firsts.ravel()[: len(self.starts)]
        pair_rates = self._rates.reshape(-1, 2)[: len(self.starts)]
        # Update all pairs of a block's rows before moving to the next block, so no row is reloaded for its next pair.
        self._pairs.view(np.complex64)[:] = self._gradient
        for feature_rows, feature_rates in zip(rows, learning_rates):
            np.left_shift(feature_rows, _BRANCH_BITS - 1, out=row_starts)
            pair_rates[:, 0] = pair_rates[:, 1] = feature_rates
            np.add(self._firsts, _PAIR_OFFSETS, out=self._cells)
            np.multiply(self._rates, self._pairs, out=self._changes)
            np.add.at(weights, self._cells.ravel(), deltas)


class MaxEnt:
    """A trainable maximum-entropy model. With zero weights it predicts each slot's ``prior`` probability."""

    def __init__(self, prior: np.ndarray, weights: np.ndarray):
        self._prior, self.weights = prior, weights
        self._uses = np.zeros(len(weights), np.uint32)
        self._workspace = lru_cache(1)(_BatchBuffers)

    def log10_probabilities(
        self, features: np.ndarray, slots: np.ndarray, substeps: Iterable[Step] = ()
    ) -> np.ndarray:
        """Score the events with a :class:`Scorer` built from the current weights."""
        return Scorer(self._prior, np.exp(self.weights)).log10_probabilities(
            features, slots, substeps
        )

    def learn(
        self, features: np.ndarray, slots: np.ndarray, substeps: Iterable[Step] = ()
    ) -> None:
        """Run one epoch of stochastic gradient descent, with mini-batches strided evenly across the input."""
        for level in _steps(self._prior, slots, substeps):
            step, batches = level.dealt(max(1, len(level.events) // _EVENTS_PER_BATCH))
            rows = _weight_row_indices(
                features,
                step.events,
                take_unchecked(step.nodes, step.which),
                len(self.weights),
            )
            learning_rates = self._rates(rows, len(batches))
            offsets = take_unchecked(step.offsets, step.which)
            targets = take_unchecked(step.targets, step.which)
            with np.errstate():
                # NumPy copies broadcast operands whose rows are shorter than its buffer. The context restores the size.
                np.setbufsize(_ROWS_PER_BLOCK)
                for batch in batches:
                    gradient = self._gradient(
                        rows[:, batch], step.shares, offsets[batch], targets[batch]
                    )
                    self._add(rows[:, batch], learning_rates[:, batch], gradient)

    def _gradient(
        self,
        rows: np.ndarray,
        priors: RowProportions,
        offsets: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        buffers = self._workspace(len(targets))
        logits = take_unchecked(priors.logits, offsets, buffers.branches)
        for feature_rows in rows:
            logits += buffers.fetch(self.weights, feature_rows)
        gradient = np.exp(
            logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits
        )
        gradient /= (
            (-np.einsum("ij->i", gradient)).repeat(BRANCHING).reshape(gradient.shape)
        )
        np.add.at(gradient.ravel(), buffers.starts + targets, np.float32(1))
        return gradient

    def _rates(self, rows: np.ndarray, n_batches: int) -> np.ndarray:
        """Increment the update counts of ``rows`` and return the learning rate for each entry."""
        rate_budget = 4 * n_batches / len(rows)
        if rows.size * _ROWS_PER_LOOKUP < len(self._uses):
            counts_before = take_unchecked(self._uses, rows)
            np.add.at(self._uses, rows.ravel(), np.uint32(1))
            counts_after = take_unchecked(self._uses, rows)
            return _learning_rates(
                counts_after, counts_after - counts_before, rate_budget
            )
        # For dense updates, scan the table once and overwrite each updated row's new count with its rate in place.
        counts = np.zeros_like(self._uses)
        np.add.at(counts, rows.ravel(), np.uint32(1))
        rates = counts.view(np.float32)
        for chunk in _batches(len(counts), _ROWS_PER_CHUNK):
            self._uses[chunk] += counts[chunk]
            updated = np.flatnonzero(counts[chunk] > 0)
            rates[chunk][updated] = _learning_rates(
                take_unchecked(self._uses[chunk], updated),
                take_unchecked(counts[chunk], updated),
                rate_budget,
            )
        return take_unchecked(rates, rows)

    def _add(
        self, rows: np.ndarray, learning_rates: np.ndarray, gradient: np.ndarray
    ) -> None:
        """Add each event's gradient, scaled by the learning rates, to the weight rows of its features."""
        buffers = self._workspace(len(gradient))
        buffers.branches[:] = gradient
        buffers.scatter(self.weights, rows, learning_rates)


class Scorer:
    """An inference-only model. Its odds are products of ``factors``, the exponentials of the trained weights."""

    def __init__(self, prior: np.ndarray, factors: np.ndarray):
        self._prior = prior
        self._factors = factors
        self._workspace = lru_cache(2)(_BatchBuffers)

    def log10_probabilities(
        self, features: np.ndarray, slots: np.ndarray, substeps: Iterable[Step] = ()
    ) -> np.ndarray:
        """Return the joint log10 probability of each slot and its ``substeps``, given its column of ``features``."""
        log_probs = np.zeros(len(slots))
        for step in _steps(self._prior, slots, substeps):
            probs = np.empty(len(step.events), np.float32)
            for batch in _batches(len(probs), _SCORING_BATCH_SIZE):
                probs[batch] = self._chances(features, step, batch)
            np.add.at(log_probs, step.events, np.log(probs).astype(np.float64))
        return log_probs / math.log(10)

    def _chances(self, features: np.ndarray, step: Step, batch: slice) -> np.ndarray:
        decisions = step.which[batch]
        buffers = self._workspace(len(decisions))
        odds = take_unchecked(
            step.shares.odds, take_unchecked(step.offsets, decisions), buffers.branches
        )
        for feature_rows in _weight_row_indices(
            features,
            step.events[batch],
            take_unchecked(step.nodes, decisions),
            len(self._factors),
        ):
            odds *= buffers.fetch(self._factors, feature_rows)
        odds.clip(1 / _ODDS_LIMIT, _ODDS_LIMIT, out=odds)
        return take_unchecked(
            odds.ravel(), buffers.starts + take_unchecked(step.targets, decisions)
        ) / np.einsum("ij->i", odds)


def weight_shape(n_events: int, max_bytes: int) -> tuple[int, int]:
    """Return the shape of a weight table with a row per training event, with growth capped by ``max_bytes``."""
    n_rows = WEIGHT_SHAPE[0]
    while n_rows < n_events and 2 * n_rows * _ROW_BYTES <= max_bytes:
        n_rows *= 2
    return n_rows, BRANCHING


def aligned_weights(values: np.ndarray) -> np.ndarray:
    """Return a copy of a weight table with each row aligned to one CPU cache line."""
    buffer = np.empty((len(values) + 1) * _ROW_BYTES, np.uint8)
    weights = np.ndarray(
        values.shape, np.float32, buffer, -buffer.ctypes.data % _ROW_BYTES
    )
    weights[:] = values
    return weights


def _steps(
    prior: np.ndarray, slots: np.ndarray, substeps: Iterable[Step]
) -> Iterator[Step]:
    """Yield the step that predicts the class, the step that predicts the slot within it, and then ``substeps``."""
    prior_by_class = prior.reshape(BRANCHING, BRANCHING)
    # Row c holds the distribution within class c, and the last row holds the distribution over classes.
    priors = RowProportions(np.vstack([prior_by_class, prior_by_class.sum(axis=1)]))
    events, (classes, members) = np.arange(len(slots)), np.divmod(
        np.arange(SLOTS), BRANCHING
    )
    for offsets, targets in ((np.full(SLOTS, BRANCHING), classes), (classes, members)):
        yield Step(
            events,
            slots,
            offsets.view(np.uint64) * GOLDEN_GAMMA,
            priors,
            offsets,
            targets,
        )
    yield from substeps


def _weight_row_indices(
    features: np.ndarray, events: np.ndarray, node_hashes: np.ndarray, n_rows: int
) -> np.ndarray:
    """Hash each feature of the given events, combined with the event's node, to a weight row index."""
    rows = features.take(events, axis=1, mode="wrap")
    rows += node_hashes
    rows >>= 64 - (n_rows - 1).bit_length()
    return rows.view(np.int64)


def _learning_rates(uses: np.ndarray, new_uses: np.ndarray, most: float) -> np.ndarray:
    """Return per-row learning rates from the total (``uses``) and current-step (``new_uses``) update counts."""
    # Cap the rate of a row that many events in a batch update at once, to avoid overshooting.
    max_stable_rates = most / new_uses.astype(np.float32)
    return np.minimum(
        _LEARNING_RATE / np.sqrt(1 + uses.astype(np.float32) / _LR_DECAY_UPDATES),
        max_stable_rates,
    )


def _batches(size: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, size, batch_size))
