"""Tests that the candidate filter returns every matching pair exactly once, with few false positives."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.functions.similarity import max_edit_rate
from shelfmark.kernels import bundles, candidates
from shelfmark.kernels.bit_vectors import diverges, head_distances
from shelfmark.kernels.bundles import Side
from shelfmark.kernels.candidates import candidate_pairs
from tests.model import rules

THRESHOLDS = [-0.5, 0.0, 0.3, 0.5, 0.6, 0.68, 0.7, 0.75, 0.8, 0.9, 1.0, 1.5]
ALPHABET = "abcdefghijklmnopqrstuvwxyz    +жй𠀋"


def get_candidate_pairs(left, right, threshold, whole, groups=None):
    left_groups, right_groups = groups or (np.zeros(len(left)), np.zeros(len(right)))
    batches = candidate_pairs(
        Side(left, left_groups),
        Side(right, right_groups),
        max_edit_rate(threshold),
        whole,
    )
    return [pair for i, j in batches for pair in zip(i, j)]


def assert_no_missed_matches(left, right, threshold, whole):
    score_fn = rules.spelling_similarity if whole else rules.title_score
    pairs = get_candidate_pairs(left, right, threshold, whole)
    assert len(pairs) == len(set(pairs))
    matches = {
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if rules.passes(score_fn(a, b), threshold)
    }
    assert [(left[i], right[j]) for i, j in matches - set(pairs)] == []


def add_typos(text, num_edits, rng):
    """Apply insertions, deletions, substitutions or a mix at evenly spaced, clustered or random positions."""
    step = max(len(text) / max(num_edits, 1), 1)
    start = rng.randrange(len(text) + 1)
    positions = rng.choice(
        [
            [int(n * step + rng.random() * step) for n in range(num_edits)],
            [(start + 2 * n) % (len(text) + 1) for n in range(num_edits)],
            [rng.randrange(len(text) + 1) for _ in range(num_edits)],
        ]
    )
    edit_types = rng.choice(["i", "d", "s", "ids"])
    for position in sorted(positions, reverse=True):
        edit_type = rng.choice(edit_types)
        text = (
            text[:position]
            + rng.choice(ALPHABET) * (edit_type != "d")
            + text[position + (edit_type != "i") :]
        )
    return text


@pytest.mark.parametrize("whole", [False, True])
@pytest.mark.parametrize("threshold", THRESHOLDS)
def test_keeps_matches_at_threshold_boundary(threshold, whole):
    rng = random.Random(f"{threshold}{whole}")
    for length in [*range(45), 90, 300]:
        text = rules.tidy("".join(rng.choices(ALPHABET, k=length)))
        num_edits = int(len(text) * max_edit_rate(threshold))
        suffixes = [""] if whole else ["", " and more", "s"]
        variants = [
            rules.tidy(add_typos(text, num_edits, rng) + rng.choice(suffixes))
            for _ in range(60)
        ]
        assert_no_missed_matches(
            [text], [*variants, "", rules.tidy(f"on {text} again")], threshold, whole
        )


keys = st.lists(st.text("ab +", max_size=24).map(rules.tidy), min_size=1, max_size=8)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(keys, keys, st.sampled_from(THRESHOLDS), st.booleans())
def test_keeps_matches_for_repetitive_strings(left, right, threshold, whole):
    assert_no_missed_matches(left, right, threshold, whole)


def test_no_duplicate_pairs_when_hits_span_chunks(monkeypatch):
    monkeypatch.setattr(candidates, "_HITS_PER_CHUNK", 2)
    monkeypatch.setattr(bundles, "_BATCH_ROWS", 3)
    titles = [
        "annual report of the board",
        "annual report of the bureau",
        "annual report",
    ]
    assert_no_missed_matches(titles, titles, 0.7, whole=False)


def test_does_not_pair_across_groups():
    groups = (np.array([0, 1]), np.array([1, 2]))
    assert get_candidate_pairs(
        ["poems", "poems"], ["poems", "poems"], 0.7, False, groups
    ) == [(1, 0)]


def test_unrelated_strings_have_low_false_positive_rate():
    rng = random.Random(1)
    left, right = (
        ["".join(rng.choices(ALPHABET, k=rng.randint(15, 60))) for _ in range(500)]
        for _ in "ab"
    )
    assert (
        len(get_candidate_pairs(left, right, 0.7, False))
        < len(left) * len(right) / 1000
    )


def test_long_unrelated_strings_produce_no_candidates():
    rng = random.Random(3)
    left, right = (
        ["".join(rng.choices(ALPHABET, k=2000)) for _ in range(10)] for _ in "ab"
    )
    assert get_candidate_pairs(left, right, 0.7, False) == []


def test_prefix_edit_distances_across_64_bit_words():
    rng = random.Random(2)
    pattern = "".join(rng.choices("abc", k=192))
    variants = [
        (add_typos(pattern, rng.randrange(60), rng) * 2)[:192] for _ in range(193)
    ]
    char_masks = {
        letter: sum(1 << i for i, char in enumerate(pattern) if char == letter)
        for letter in ALPHABET
    }
    match_masks = (
        [
            np.array(
                [char_masks[letter] >> bit & 2**64 - 1 for letter in letters], np.uint64
            )
            for bit in (0, 64, 128)
        ]
        for letters in zip(*variants)
    )
    expected = [
        rules.levenshtein_distance(pattern[:n], variant[:n])
        for n, variant in enumerate(variants)
    ]
    assert head_distances(match_masks, np.arange(193)).tolist() == expected
    assert [
        diverges(pattern, variants[-1], expected[-1] + offset) for offset in (-1, 0)
    ] == [True, False]


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_reference_levenshtein_matches_wagner_fischer(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    assert rules.levenshtein_distance(a, b) == row[-1]
