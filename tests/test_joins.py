"""Compare joins and graph algorithms with brute force, using budgets small enough to split every hot key."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest

from shelfmark.analysis.search import search_by_word_set
from shelfmark.operators import text_join
from shelfmark.operators.name_join import fuzzy_name_join, index_names, subset_name_join
from shelfmark.plans import joins, rarity
from shelfmark.plans.cells import BundleBudget, split_into_cells
from shelfmark.plans.checkpoints import stage
from shelfmark.plans.components import label_clusters
from shelfmark.plans.counting import count_items, item_classes
from shelfmark.plans.literals import small_table
from tests.compare import assert_same_rows
from tests.model import rules
from tests.model.jobs import clusters


def generate_random_keys(seed, count, longest=30, letters="abé𠀋 +"):
    rng = random.Random(seed)
    return sorted(
        {
            rules.tidy("".join(rng.choices(letters, k=rng.randrange(longest))))
            for _ in range(count)
        }
    )


@pytest.fixture
def small_budgets(monkeypatch):
    monkeypatch.setattr(joins, "_BUDGET", BundleBudget(rows=100, pairs=200))
    monkeypatch.setattr(text_join, "_INDEXED_BUDGET", BundleBudget(rows=20, pairs=50))
    monkeypatch.setattr(
        text_join, "_NEAREST_BUDGET", BundleBudget(rows=1000, pairs=100_000)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(
    spark_without_broadcasts, small_budgets, how
):
    spark = spark_without_broadcasts
    df = small_table(
        spark,
        [(0, 0)] * 200 + [(n % 50 or None, n) for n in range(400)],
        "key int, a int",
    )
    lookup_df = small_table(
        spark,
        [(0, n) for n in range(40)] + [(1, 1), (None, 2), (99, 3)],
        "key int, b int",
    )
    salted_df = joins.skew_join(
        df.selectExpr("*", "map(a, a) AS unhashable"), lookup_df, "key", how
    )
    assert_same_rows(salted_df.drop("unhashable"), df.join(lookup_df, "key", how))


def test_hot_key_on_both_sides_is_distributed_evenly(spark):
    left, right = (
        spark.range(n).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
        for n in (3000, 9000)
    )
    cells = split_into_cells(
        left, right, ["key"], BundleBudget(rows=10_000, pairs=100_000)
    )
    sizes = [
        Counter((row.key, row._cell, row._bundle) for row in side.collect())
        for side in (cells.left, cells.right)
    ]
    pairs_per_bundle = Counter()
    for cell, size in sizes[0].items():
        pairs_per_bundle[cell[-1]] += size * sizes[1][cell]
    assert pairs_per_bundle.total() == 1000 * 3000 + 2000
    assert max(pairs_per_bundle.values()) < 250_000


@pytest.mark.parametrize("as_short_list", [False, True])
@pytest.mark.parametrize("threshold", [0.0, 0.5, 0.68, 0.8, 1.1])
def test_title_join(spark, small_budgets, threshold, as_short_list):
    left = [(n % 2, key) for n, key in enumerate([None, *generate_random_keys(1, 80)])]
    right = [
        (n % 3, key) for n, key in enumerate([None, *generate_random_keys(2, 200)])
    ]
    left_df = small_table(spark, left, "block int, a string")
    joined_df = text_join.title_join(
        stage(left_df) if as_short_list else left_df,
        small_table(spark, right, "block int, b string"),
        ("a", "b"),
        threshold,
        ["block"],
    )
    scored = [
        (x, a, b, rules.title_score(a, b))
        for (x, a), (y, b) in product(left, right)
        if x == y
    ]
    assert_same_rows(
        joined_df, [pair for pair in scored if rules.passes(pair[-1], threshold)]
    )


def test_title_self_join(spark, small_budgets):
    titles = sorted(generate_random_keys(3, 150), key=len)
    df = small_table(spark, [(0, title) for title in titles], "block int, title string")
    scored = [(0, a, b, rules.title_score(a, b)) for a, b in combinations(titles, 2)]
    expected = [pair for pair in scored if rules.passes(pair[-1], 0.7)]
    assert_same_rows(text_join.title_self_join(df, "title", 0.7, ["block"]), expected)


@pytest.mark.parametrize("threshold", [0.0, 0.7])
def test_spelling_join(spark, small_budgets, threshold):
    left = generate_random_keys(4, 80, longest=14)
    right = generate_random_keys(5, 150, longest=14)
    tables = small_table(spark, list(zip(left)), "a string"), small_table(
        spark, list(zip(right)), "b string"
    )
    scored = [(a, b, rules.spelling_similarity(a, b)) for a, b in product(left, right)]
    expected = [pair for pair in scored if rules.passes(pair[-1], threshold)]
    blocked = (table.selectExpr("0 AS block", "*") for table in tables)
    assert_same_rows(
        text_join.spelling_join(*blocked, ("a", "b"), threshold, ["block"]).drop(
            "block"
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.0, 0.5, 0.7, 1.0])
def test_length_blocking_preserves_all_fuzzy_name_matches(spark, threshold):
    left, right = (
        [*generate_random_keys(seed, 60, longest=14), *("n" * n for n in range(2, 45))]
        for seed in (12, 13)
    )
    tables = stage(small_table(spark, list(zip(left)), "a string")), small_table(
        spark, list(zip(right)), "b string"
    )
    scored = [(a, b, rules.name_similarity(a, b)) for a, b in product(left, right)]
    matches_df = fuzzy_name_join(*tables, ("a", "b"), threshold).select(
        "a", "b", "similarity"
    )
    assert_same_rows(
        matches_df, [pair for pair in scored if rules.passes(pair[-1], threshold)]
    )


@pytest.mark.parametrize("shortest", [1, 130])
def test_nearest_title_join(spark, small_budgets, shortest):
    def score(a, b):
        return rules.similarity(rules.title_edit_distance(a, b), min(len(a), len(b)))

    left = generate_random_keys(6, 30, longest=260, letters="abcdé𠀋 ")[1:]
    right = [
        key
        for key in generate_random_keys(7, 900, longest=260, letters="abcdé𠀋 ")
        if len(key) >= shortest
    ]
    nearest_df = text_join.nearest_title_join(
        small_table(spark, [(0, key) for key in left], "block int, a string"),
        small_table(spark, [(0, key) for key in right], "block int, b string"),
        ("a", "b"),
        on=["block"],
        per="a",
    )
    best_matches = [(a, min((-score(a, b), b) for b in right)) for a in left]
    assert_same_rows(
        nearest_df,
        [(0, a, b, -negated_score) for a, (negated_score, b) in best_matches],
    )


@pytest.mark.parametrize("common", [[], ["nooooo", "noooooooooooo"]])
def test_subset_name_join_handles_initials_repeated_tokens_and_long_names(
    spark, common
):
    rng = random.Random(8)
    vocabulary = ["j", "k", "𠀋", *(f"n{'o' * n}" for n in range(1, 14))]
    left, right = (
        sorted(
            {
                " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 4, 20, 40])))
                for _ in range(120)
            }
        )
        for _ in "ab"
    )
    tables = small_table(spark, list(zip(left)), "a string"), small_table(
        spark, list(zip(right)), "b string"
    )
    expected = [(a, b) for a, b in product(left, right) if rules.authors_match([a], b)]
    joined_df = subset_name_join(
        index_names(stage(tables[0]), "a"), tables[1], "b", common
    )
    assert_same_rows(joined_df.select("a", "b"), expected)


def test_word_set_join_across_short_and_long_titles(spark):
    rng = random.Random(11)
    # Tokens unique to one side are the longest, so they sort before all shared tokens.
    queries = [[f"s{n}w{i}" for i in range(n)] for n in range(2, 45)]
    supersets = [
        tokens + [f"additional{i}" for i in range(3 * len(tokens) // 7 + extra)]
        for tokens in queries
        for extra in (0, 1)
    ]
    titles = [
        " ".join(rng.sample(tokens, len(tokens))) for tokens in queries + supersets
    ]
    df = small_table(spark, list(enumerate(titles)), "request_id int, title string")
    word_sets = {
        title: rules.words(title) for title in titles if len(rules.words(title)) >= 3
    }
    scored = [
        (n, b, len(word_sets[a] & word_sets[b]) / len(word_sets[a] | word_sets[b]))
        for n, a in enumerate(titles)
        if a in word_sets
        for b in word_sets
    ]
    assert_same_rows(
        search_by_word_set(df, df), [pair for pair in scored if pair[-1] >= 0.7]
    )


def test_common_words_are_sorted_last(spark, monkeypatch):
    monkeypatch.setattr(rarity, "_SMALL_TABLE_BYTES", 0)
    staged = stage(
        spark.range(1000, 1300).selectExpr(
            "array('committee', 'x' || id, 'on', 'long' || id) AS words"
        )
    )
    sorted_df = staged.frame.select(
        rarity.sort_by_rarity("words", rarity.common_words(staged, "words"))
    )
    assert sorted_df.first()[0] == ["long1000", "x1000", "committee", "on"]


def test_distinct_counts_over_overlapping_sets(spark):
    rng = random.Random(9)
    members = [(rng.choice([None, *"abcde"]), rng.randrange(120)) for _ in range(300)]
    classes = item_classes(
        small_table(spark, members, "name string, item int"), ["name"], ["item"]
    )
    counts = count_items(
        classes.selectExpr("*", "name <=> 'a' OR name <=> 'b' AS early"), ["early"], "n"
    )
    assert_same_rows(
        counts,
        Counter(
            early for early, _ in {(name in ("a", "b"), x) for name, x in members}
        ).items(),
    )


def test_connected_components_of_long_chains_and_hubs_across_partitions(spark):
    nodes = random.Random(10).sample(range(10_000), 1500)
    edges = [
        *pairwise(nodes[:700]),
        *((nodes[700], node) for node in nodes[701:1200]),
        (nodes[1300], nodes[1300]),
    ]
    members_df = small_table(spark, list(zip(nodes, nodes)), "item int, node int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        labelled_df = label_clusters(
            members_df, small_table(spark, edges, "a int, b int"), "first", "size"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(labelled_df, clusters(nodes, edges))
