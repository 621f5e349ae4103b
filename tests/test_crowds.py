"""Candidate search in large groups: no matches are missed, and pairs are processed in bulk."""

import random
import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest

from shelfmark.kernels import bitmaps, candidates
from shelfmark.kernels.bit_vectors import compute_lcs_upper_bounds
from tests.model import rules
from tests.test_candidates import (
    ALPHABET,
    THRESHOLDS,
    assert_no_missed_matches,
    add_typos,
    get_candidate_pairs,
)


def generate_random_words(rng, count, syllables=3):
    syllable_pool = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllable_pool, k=syllables)) for _ in range(count)
    )


@pytest.mark.parametrize("whole", [False, True])
@pytest.mark.parametrize("threshold", THRESHOLDS)
def test_bitmaps_keep_the_pairs_at_the_edge_of_the_threshold(
    monkeypatch, threshold, whole
):
    monkeypatch.setattr(candidates, "_CROWDED_PAIRS", 1)
    monkeypatch.setattr(candidates, "TILE_TEXTS", 70)
    rng = random.Random(f"{threshold}{whole}")
    for length in [*range(30), 41, 57, 90, 170, 260, 340]:
        text = rules.tidy("".join(rng.choices(ALPHABET, k=length)))
        edits, suffixes = int(len(text) * min(max(1.000001 - threshold, 0), 1)), (
            [""] if whole else ["", " and more", "s"]
        )
        variants = [
            rules.tidy(add_typos(text, edits, rng) + rng.choice(suffixes))
            for _ in range(20)
        ]
        padding = "q" * (edits // 2)
        shifted = [
            rules.tidy(padding + text[: len(text) - len(padding)]),
            rules.tidy(text[len(padding) :] + padding),
        ]
        assert_no_missed_matches(
            [text],
            [*variants, *shifted, "", rules.tidy(f"on {text} again")],
            threshold,
            whole,
        )
    left, right = (
        [
            rules.tidy("".join(rng.choices("ab +", k=rng.randrange(40))))
            for _ in range(n)
        ]
        for n in (30, 150)
    )
    assert_no_missed_matches(left, right, threshold, whole)


def test_pairs_stay_within_groups_of_mixed_sizes(monkeypatch):
    monkeypatch.setattr(candidates, "_CROWDED_PAIRS", 4)
    groups = (np.array([5, 1, 5, 2, 7, 7]), np.array([7, 5, 1, 5, 3, 7]))
    expected = [
        (i, j)
        for i, a in enumerate(groups[0])
        for j, b in enumerate(groups[1])
        if a == b
    ]
    assert (
        sorted(get_candidate_pairs(["poems"] * 6, ["poems"] * 6, 0.7, False, groups))
        == expected
    )


def test_titles_with_common_phrase_avoid_pairwise_distance_checks():
    rng = random.Random(21)
    left, right = (
        [
            f"{generate_random_words(rng, 3)} hearing before the committee on {generate_random_words(rng, 4)}"
            for _ in range(1000)
        ]
        for _ in "ab"
    )
    with patch.object(
        candidates, "head_distances", wraps=candidates.head_distances
    ) as distance_spy:
        pairs = get_candidate_pairs(left, [*right, left[0]], 0.7, False)
    assert (0, 1000) in pairs
    assert sum(len(call.args[1]) for call in distance_spy.call_args_list) < 50_000


def test_large_name_group_does_not_materialize_segment_hits():
    rng = random.Random(22)
    right = [generate_random_words(rng, 1, rng.randint(4, 12)) for _ in range(1500)]
    left = [add_typos(name, int(len(name) * 0.3), rng) for name in right]
    with patch.object(candidates._Search, "_hits", side_effect=AssertionError):
        pairs = set(get_candidate_pairs(left, right, 0.7, True))
    expected = {
        (n, n)
        for n, pair in enumerate(zip(left, right))
        if rules.passes(rules.spelling_similarity(*pair), 0.7)
    }
    assert len(expected) > 1000
    assert expected <= pairs
    assert len(pairs) < len(left) * len(right) / 200


def test_large_name_group_needs_few_pairwise_checks():
    rng = random.Random(24)
    left, right = (
        [generate_random_words(rng, 1, rng.randint(6, 12)) for _ in range(1500)]
        for _ in "ab"
    )
    search_cls = candidates._Search
    with patch.object(
        search_cls,
        "_with_close_letters",
        autospec=True,
        side_effect=search_cls._with_close_letters,
    ) as filter_spy:
        assert (0, 1500) in get_candidate_pairs(left, [*right, left[0]], 0.7, True)
    assert sum(len(call.args[1]) for call in filter_spy.call_args_list) < 1500


def test_long_titles_avoid_pairwise_alignment():
    rng = random.Random(25)
    right = [generate_random_words(rng, rng.randint(60, 120)) for _ in range(30)]
    left = [rules.tidy(add_typos(text, len(text) // 8, rng)) for text in right]
    with patch.object(
        candidates, "diverges", wraps=candidates.diverges
    ) as diverges_spy:
        assert sorted(get_candidate_pairs(left, right, 0.7, False)) == [
            (n, n) for n in range(30)
        ]
    assert diverges_spy.call_count < 200


@pytest.mark.parametrize("size", [1, 62, 63, 64, 127, 200])
@pytest.mark.parametrize("band", [0, 5, 70, 200])
def test_lcs_upper_bounds_lie_between_banded_and_full_lcs(size, band):
    first, second = np.random.default_rng(size + band).integers(0, 4, (2, size, 20))
    second[:, :2] = np.stack(
        [np.roll(first[:, 0], band), np.roll(first[:, 1], -band)], axis=1
    )

    def compute_banded_lcs(max_offset):
        row = np.zeros((size + 1, 20), int)
        for i in range(size):
            is_match = (second == first[i]) & (abs(np.arange(size) - i) <= max_offset)[
                :, None
            ]
            row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + is_match))
        return row[-1]

    bounds = compute_lcs_upper_bounds(first, second, band)
    assert (
        (compute_banded_lcs(band) <= bounds) & (bounds <= compute_banded_lcs(size))
    ).all()


def test_peak_memory_is_bounded_with_many_names():
    rng = random.Random(23)
    names = ["".join(rng.choices("abcdefghiklmnoprstu", k=20)) for _ in range(100_000)]
    tracemalloc.start()
    try:
        pairs = get_candidate_pairs(names[:5], names, 0.7, True)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert {(n, n) for n in range(5)} <= set(pairs)
    assert peak_bytes < 100 * 2**20


def test_name_search_does_not_allocate_letter_counts_per_character():
    rng = random.Random(26)
    left, right = (
        ["".join(rng.choices("abcdefghiklmnoprstu", k=20)) for _ in range(n)]
        for n in (100, 35_000)
    )
    tracemalloc.start()
    try:
        pairs = get_candidate_pairs([right[0], *left], right, 0.7, True)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (0, 0) in pairs
    assert peak_bytes < 40 * 2**20


def test_large_name_group_does_not_allocate_all_pairs_bitmap():
    rng = random.Random(27)
    left, right = (
        ["".join(rng.choices("abcdefghiklmnoprstu", k=12)) for _ in range(n)]
        for n in (48_000, 4096)
    )
    tracemalloc.start()
    try:
        pairs = get_candidate_pairs([right[0], *left], right, 0.7, True)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (0, 0) in pairs
    assert peak_bytes < 40 * 2**20


@pytest.mark.parametrize("count", [1, 2, 3, 4, 7, 8, 12, 21, 40])
def test_set_in_at_least_matches_naive_bit_count(count):
    probabilities = np.linspace(0, 1, 1024)
    bits = (
        np.random.default_rng(count).random((count, len(probabilities))) < probabilities
    )
    for min_count in range(-1, count + 1):
        packed = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
        assert (
            bitmaps.unpack_bitmap(bitmaps.set_in_at_least(packed, min_count))
            == (bits.sum(axis=0) >= min_count)
        ).all()


def test_titles_with_many_common_phrases_avoid_pairwise_distance_checks():
    rng = random.Random(28)
    phrases = [generate_random_words(rng, 6) for _ in range(40)]
    left, right = (
        [
            f"{generate_random_words(rng, 3)} {rng.choice(phrases)} {generate_random_words(rng, 4)}"
            for _ in range(1200)
        ]
        for _ in "ab"
    )
    with patch.object(
        candidates, "head_distances", wraps=candidates.head_distances
    ) as distance_spy:
        assert (0, 1200) in get_candidate_pairs(
            left, [*right, "x" + left[0][1:]], 0.7, False
        )
    assert sum(len(call.args[1]) for call in distance_spy.call_args_list) < 3000


@pytest.mark.parametrize("whole", [False, True])
@pytest.mark.parametrize("threshold", [0.0, 0.5, 0.7, 0.9, 1.0])
def test_batched_distance_checks_keep_pairs_at_threshold_boundary(
    monkeypatch, threshold, whole
):
    monkeypatch.setattr(candidates, "_FEWEST_PAIRED", 1)
    test_bitmaps_keep_the_pairs_at_the_edge_of_the_threshold(
        monkeypatch, threshold, whole
    )


@pytest.mark.parametrize("whole", [False, True])
@pytest.mark.parametrize("threshold", THRESHOLDS)
def test_many_small_groups_are_searched_without_an_index(threshold, whole):
    rng, left, right = random.Random(f"{threshold}{whole}"), [], []
    for length in [*range(40)] * 8 + [90, 255, 256, 300]:
        text = rules.tidy("".join(rng.choices(ALPHABET, k=length)))
        edits = int(len(text) * min(max(1.000001 - threshold, 0), 1))
        variants = [
            rules.tidy(add_typos(text, edits, rng) + rng.choice(["", "", " and more"]))
            for _ in range(8)
        ]
        left += [text, variants.pop()]
        right += [*variants, text, "", rules.tidy(f"on {text} again")]
    with patch.object(candidates._Search, "_look_up", side_effect=AssertionError):
        pairs = get_candidate_pairs(
            left,
            right,
            threshold,
            whole,
            (np.arange(len(left)) // 2, np.arange(len(right)) // 10),
        )
    score_fn = rules.spelling_similarity if whole else rules.title_score
    same_group_pairs = {
        (i, i // 2 * 10 + offset) for i in range(len(left)) for offset in range(10)
    }
    assert len(pairs) == len(set(pairs))
    assert (
        {
            (i, j)
            for i, j in same_group_pairs
            if rules.passes(score_fn(left[i], right[j]), threshold)
        }
        <= set(pairs)
        <= same_group_pairs
    )
