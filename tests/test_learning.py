"""Test the machine learning jobs using held-out accuracy and synthetic cases with known results."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from shelfmark.kernels.alignment import edit_script
from shelfmark.learning.spelling import learn_edit_costs
from shelfmark.operators.linkage import link_tables
from shelfmark.plans.literals import small_table
from tests.model import rules


def test_edit_repeated_within_one_pair_does_not_lower_its_cost(spark):
    rows = [(1, "title", "i", "y")] * 20 + [(n, "title", "a", "e") for n in range(2, 9)]
    costs = learn_edit_costs(
        small_table(
            spark, rows, "pair_id int, field string, printed string, typed string"
        )
    )
    assert [row.printed for row in costs.collect()] == ["a"]


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("ab𠀋", max_size=10), st.text("ab𠀋", max_size=10))
def test_edit_script_is_minimal_and_accounts_for_every_character(source, target):
    script = edit_script(source, target)
    assert len(script) == rules.levenshtein_distance(source, target)
    assert Counter(source + "".join(new for _, new in script)) == Counter(
        target + "".join(old for old, _ in script)
    )


def test_edit_script_is_minimal_for_long_strings():
    rng = random.Random(1)
    source, target = ("".join(rng.choices("abc", k=length)) for length in (5000, 4000))
    assert len(edit_script(source, target)) == rules.levenshtein_distance(
        source, target
    )
