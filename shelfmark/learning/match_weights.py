"""Unsupervised match probabilities from the Fellegi-Sunter model, fitted by expectation maximization (EM)."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shelfmark.operators.pairs import judge_pairs, key_pairs
from shelfmark.plans.checkpoints import checkpoint

_LONG_WORDS_SQL = "regexp_extract_all({}, '[^ ]{{4,}}', 0)"
_SHARED_WORDS_SQL = f"array_intersect({_LONG_WORDS_SQL.format('wanted_title')}, {_LONG_WORDS_SQL.format('title_key')})"
_AGREEMENT_EXPRS = {
    "title_agrees": "title_matched",
    "author_agrees": "n_names > 0 AND fuzzy_matched",
    "words_agree": f"coalesce(size({_SHARED_WORDS_SQL}) >= 2, false)",
}
_AGREEMENT_PATTERNS = np.array(
    list(product([False, True], repeat=len(_AGREEMENT_EXPRS)))
)
_PATTERN_INDEX_SQL = " + ".join(
    f"{2**bit} * int({flag})" for bit, flag in enumerate(reversed(_AGREEMENT_EXPRS))
)


def estimate_match_probabilities(pairs: DataFrame, iterations: int = 25) -> DataFrame:
    """Return each pair's three agreement flags and the ``match_probability`` of that agreement pattern.

    Only the counts of the eight patterns are collected to the driver, as they are sufficient to fit the model.
    """
    flags_df = checkpoint(
        judge_pairs(key_pairs(pairs)).selectExpr(
            "pair_id",
            *(f"{condition} AS {flag}" for flag, condition in _AGREEMENT_EXPRS.items()),
        )
    )
    pattern_index = expr(_PATTERN_INDEX_SQL)
    counts = np.zeros(len(_AGREEMENT_PATTERNS))
    for index, count in flags_df.groupBy(pattern_index).count().collect():
        counts[index] = count
    posteriors = _fit_em(counts, iterations if counts.any() else 0)
    return flags_df.withColumn(
        "match_probability", lit(posteriors.tolist())[pattern_index]
    )


def _fit_em(counts: np.ndarray, iterations: int) -> np.ndarray:
    """Run EM from a low match prior and high m-probabilities, and return each pattern's posterior."""
    prior = 0.1
    m_probs = np.full(len(_AGREEMENT_EXPRS), 0.9)
    u_probs = np.full(len(_AGREEMENT_EXPRS), 0.1)
    for _ in range(iterations):
        matches = counts * _compute_posteriors(prior, m_probs, u_probs)
        non_matches = counts - matches
        prior = _clip_probability(matches.sum() / counts.sum())
        m_probs = _clip_probability(matches @ _AGREEMENT_PATTERNS / matches.sum())
        u_probs = _clip_probability(
            non_matches @ _AGREEMENT_PATTERNS / non_matches.sum()
        )
    return _compute_posteriors(prior, m_probs, u_probs)


def _compute_posteriors(
    prior: float, m_probs: np.ndarray, u_probs: np.ndarray
) -> np.ndarray:
    p_match = prior * np.where(_AGREEMENT_PATTERNS, m_probs, 1 - m_probs).prod(axis=1)
    p_non_match = (1 - prior) * np.where(
        _AGREEMENT_PATTERNS, u_probs, 1 - u_probs
    ).prod(axis=1)
    return p_match / (p_match + p_non_match)


def _clip_probability(probability: np.ndarray) -> np.ndarray:
    return np.clip(probability, 0.001, 0.999)
