"""Brute-force reference implementations of the exact operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import lower_words, split_words


def component_min_ids(ids, edges):
    """Return the minimum ID in each row's connected component, given ``edges`` as pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    return [
        min((ids[row] for row in members if ids[row] is not None), default=None)
        for members in components
    ]


def embedding_links(rows, min_cosine):
    def is_valid(row):
        return (
            row[2] is not None
            and row[1]
            and all(x is not None and math.isfinite(x) for x in row[1])
            and any(row[1])
        )

    unit_vecs = {
        i: [x / math.hypot(*row[1]) for x in row[1]]
        for i, row in enumerate(rows)
        if is_valid(row)
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vecs, 2)
        if (rows[a][2], len(unit_vecs[a])) == (rows[b][2], len(unit_vecs[b]))
        and math.sumprod(unit_vecs[a], unit_vecs[b]) >= min_cosine
    ]
    ids = [row[0] for row in rows]
    degree = Counter(node for edge in edges for node in edge)
    min_ids = component_min_ids(ids, edges)
    return [
        (vec_id, degree[i], min_ids[i], vec_id is not None and vec_id == min_ids[i])
        for i, vec_id in enumerate(ids)
    ]


def shingles(text, size):
    words = lower_words(text)
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def similar_sets(sets, threshold_pct):
    return [
        (a, b)
        for a, b in combinations(
            [row for row, members in enumerate(sets) if members], 2
        )
        if 100 * min(len(sets[a]), len(sets[b]))
        >= threshold_pct * max(len(sets[a]), len(sets[b]))
        and (100 + threshold_pct) * len(sets[a] & sets[b])
        >= threshold_pct * (len(sets[a]) + len(sets[b]))
    ]


def jaccard_components(rows, shingle_size, threshold_pct):
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text, shingle_size) for _, text in rows]
    return list(
        zip(
            ids,
            map(len, sets),
            component_min_ids(ids, similar_sets(sets, threshold_pct)),
        )
    )


def deduplicated_words(rows, window_size):
    """Yield each row's ID, word count and the words left after removing n-grams found in a lower-ID document."""

    def ngrams(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_doc_id = defaultdict(lambda: math.inf)
    for doc_id, text in rows:
        for ngram in ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_id[ngram] = min(min_doc_id[ngram], doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(ngrams(words))
            if doc_id is not None and min_doc_id[ngram] < doc_id
        ]
        duplicate_positions = {i + k for i in starts for k in range(window_size)}
        yield doc_id, len(words), [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]


def text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def unigram_scores(texts, train_texts):
    """Yield the token count, in-vocabulary count, training token count and smoothed log10 probability per text."""
    counts = Counter(
        token for text in train_texts for token in [*lower_words(text), None]
    )
    total = counts.total()
    for text in texts:
        tokens = [*lower_words(text), None]
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), total, score
