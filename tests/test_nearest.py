"""Test that the nearest-title candidate filter retains the best match and prunes most other candidates."""

import random

import numpy as np
import pytest

from shelfmark.kernels import nearest
from shelfmark.kernels.bundles import Side
from tests.model import rules
from tests.test_joins import generate_random_keys


def contenders(left, right):
    batches = nearest.nearest_candidates(
        *(Side(side, np.zeros(len(side), int)) for side in (left, right))
    )
    return [pair for i, j in batches for pair in zip(i, j)]


@pytest.mark.parametrize(("shortest", "longest"), [(1, 12), (20, 90), (240, 300)])
def test_retains_nearest_title_and_its_duplicates_across_tiles(
    monkeypatch, shortest, longest
):
    monkeypatch.setattr(nearest, "TILE_TEXTS", 64)
    rng = random.Random(longest)
    right = [
        rules.tidy(
            "a" + "".join(rng.choices("abcdé𠀋 ", k=rng.randint(shortest, longest)))
        )
        for _ in range(150)
    ]
    right += right[:40]
    left = [
        *filter(None, generate_random_keys(24, 25, longest, "abcdé𠀋 ")),
        "xyz",
        right[3][:-1] + "x",
    ]
    candidates = contenders(left, right)
    assert len(candidates) == len(set(candidates))
    for i, a in enumerate(left):
        best = min(
            right,
            key=lambda b: (
                -rules.similarity(rules.title_edit_distance(a, b), min(len(a), len(b))),
                b,
            ),
        )
        assert {(i, j) for j, b in enumerate(right) if b == best} <= set(candidates)


def test_retains_only_first_of_tied_low_scoring_titles():
    right = sorted(
        {"".join(random.Random(n).choices("abcdefgh", k=20)) for n in range(2000)}
    )
    assert contenders(["жизнь"], right) == [(0, 0)]
