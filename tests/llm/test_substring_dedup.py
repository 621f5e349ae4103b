import hashlib
import pickle
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import queries, substring_dedup
from shelfmark.llm.arrays import sizes_to_offsets
from shelfmark.llm.fm_index import FMIndex, WaveletTree
from shelfmark.llm.substring_dedup import remove_duplicate_spans
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_words,
    shared_data_dir,
    read_shared_rows,
    reference_sql_rows,
    with_edge_case_rows,
    split_words,
)

TEXTS = st.lists(
    st.lists(st.integers(0, 3), min_size=1, max_size=40), min_size=1, max_size=6
)


def flatten_texts(texts):
    return np.concatenate(texts), sizes_to_offsets([len(text) for text in texts])


def assert_matching_statistics(indexed_texts, query_texts, depth):
    index = FMIndex(
        *flatten_texts(indexed_texts), np.arange(len(indexed_texts)), 256, depth
    )
    matches = zip(*index.matching_statistics(*flatten_texts(query_texts)))
    haystacks = [bytes(text) for text in indexed_texts]
    for text in map(bytes, query_texts):
        for start in range(len(text)):
            length, label = next(matches)
            matching_ids = [
                i
                for i, haystack in enumerate(haystacks)
                if text[start : start + length] in haystack
            ]
            assert matching_ids and start + length <= len(text)
            if length == depth:
                assert label == matching_ids[0]
            elif start + length < len(text):
                assert not any(
                    text[start : start + length + 1] in haystack
                    for haystack in haystacks
                )


@settings(deadline=None, max_examples=60)
@given(TEXTS, TEXTS, st.integers(1, 9))
def test_matching_statistics_return_longest_matches(indexed_texts, query_texts, depth):
    assert_matching_statistics(indexed_texts, query_texts, depth)


def test_matching_statistics_on_long_near_duplicates():
    rng = random.Random(1)
    base = [rng.choice([1, 1, 2, rng.randrange(200)]) for _ in range(900)]
    copies = [
        [rng.randrange(256) if rng.random() < 0.01 else code for code in base]
        for _ in range(6)
    ]
    assert_matching_statistics([*copies[:4], [7] * 300], [*copies[4:], [7] * 500], 50)


def test_wavelet_tree_size_is_close_to_entropy():
    sequence = np.unique(
        np.random.default_rng(0).geometric(0.5, 200_000), return_inverse=True
    )[1]
    bits_per_symbol = 8 * len(pickle.dumps(WaveletTree(sequence))) / len(sequence)
    assert bits_per_symbol < 2 * 1.5 + 0.5


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    original = random_words(rng, 300)
    passage = random_words(rng, 70)
    texts = [
        apply_random_edits(rng, original, n_edits)
        for n_edits in (0, 0, 1, 2, 3, 5, 9, 0, 2, 2)
    ]
    texts += [
        random_words(rng, rng.randrange(40))
        + passage[rng.randrange(25) :]
        + random_words(rng, 30)
        for _ in range(30)
    ]
    texts += [
        passage[:49],
        passage[:50],
        passage[1:52],
        random_words(rng, 60) * 3,
        ["la"] * 120,
        ["la"] * 50,
        ["La"] * 60,
    ]
    texts += [
        random_words(rng, 20_000) + original,
        [rng.choice("ab") for _ in range(400)],
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(
        [
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in text)
            for text in texts
        ]
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, 4_000_000), (50, 2000), (7, 2000), (1, 50_000)]
)
def test_deduplicated_words_match_brute_force(
    spark, spark_without_broadcasts, rows, window, shard_bytes
):
    session = spark_without_broadcasts if window == 7 else spark
    result = remove_duplicate_spans(
        documents(session, rows), window, shard_bytes
    ).collect()
    assert_same_rows(
        [(r.doc_id, r.n_words, split_words(r.kept_text)) for r in result],
        brute_force.deduplicated_words(rows, window),
    )
    for row in result:
        assert (
            row.n_removed
            == row.n_words - len(split_words(row.kept_text))
            == sum(end - start for start, end in row.spans)
        )
        assert row.n_removed or row.kept_text == row.text


@pytest.mark.parametrize("n_copies", [2, 40])
def test_long_duplicate_texts_are_shuffled_once_in_bounded_groups(
    spark, monkeypatch, n_copies
):
    text = " ".join(random_words(random.Random(24), 20_000))
    shard_bytes = 40_000
    group_sizes = []
    map_groups = substring_dedup.map_groups

    def spy_map_groups(groups_df, *args):
        totals_df = (
            groups_df.selectExpr("group", "length(text) AS size")
            .groupBy("group")
            .sum("size")
        )
        group_sizes.extend(size for _, size in totals_df.collect())
        return map_groups(groups_df, *args)

    monkeypatch.setattr(substring_dedup, "map_groups", spy_map_groups)
    result = remove_duplicate_spans(
        documents(spark, [(i, text) for i in range(n_copies)]), shard_bytes=shard_bytes
    )
    assert_same_rows(
        result.select("doc_id", "n_removed"),
        [(i, 20_000 * (i > 0)) for i in range(n_copies)],
    )
    assert max(group_sizes) <= 2 * shard_bytes and sum(
        group_sizes
    ) < 1.3 * n_copies * len(text)


def test_preserves_whitespace_around_removed_span(spark):
    result = remove_duplicate_spans(
        documents(spark, [(1, "b c d"), (2, "Title\n\nb  c d\nend.\n"), (3, None)]),
        window=3,
    )
    expected = [(1, "b c d", []), (2, "Title\n\nend.\n", [(1, 4)]), (3, None, [])]
    assert_same_rows(result.select("doc_id", "kept_text", "spans"), expected)


def test_query_matches_brute_force_and_reference_sql(spark):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, n_words, kept_words in brute_force.deduplicated_words(
            read_shared_rows("documents", "doc_id", "text"), 50
        )
    ]
    assert_same_rows(queries.substring_dedup(spark, shared_data_dir()), expected)
    assert_same_rows(reference_sql_rows("substring_dedup"), expected)
