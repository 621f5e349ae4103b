"""Similarity metrics for title and author matching. All text arguments must be normalized keys, not raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    call_function,
    coalesce,
    concat,
    contains,
    expr,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    nullif,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    try_divide,
    when,
)

from shelfmark.functions.text import ColumnOrName

WORD_PATTERN = r"[\p{L}\p{Nd}]+"

# Larger than the rounding error of a 32-bit score, so the maximum edit distance is never one too low.
_ROUNDING_MARGIN = 1e-6


def meets_threshold(score: Column, threshold: float | Column) -> Column:
    """Return true if ``score >= threshold``, compared as 32-bit floats; false for a null score."""
    return coalesce(score >= lit(threshold).cast("float"), lit(False))


def max_edit_rate(threshold: float) -> float:
    """Return an upper bound on the edits per character allowed by ``threshold``."""
    return min(1.0, max(0.0, 1.0 - threshold + _ROUNDING_MARGIN))


def similarity(edit_distance: ColumnOrName, length: ColumnOrName) -> Column:
    """Compute ``1 - edit_distance / length`` as a 32-bit float; null if ``length`` is 0."""
    return expr("1F") - try_divide(edit_distance, length).cast("float")


def is_title_contained(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return true if either title occurs in the other with a word boundary at both ends."""
    return _contains_phrase(a, b) | _contains_phrase(b, a)


def shorter_length(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the length of the shorter title, which is the prefix length used for comparison."""
    return least(F.length(a), F.length(b))


def truncate_to_shorter(a: ColumnOrName, b: ColumnOrName) -> tuple[Column, Column]:
    """Truncate both titles to the shorter length, so that a subtitle does not add to the edit distance."""
    length = shorter_length(a, b)
    return rtrim(left(a, length)), rtrim(left(b, length))


def title_similarity(
    a: ColumnOrName, b: ColumnOrName, floor: float | None = None
) -> Column:
    """Compute the Levenshtein similarity of the shorter title and the longer one's prefix; null if either is empty.

    If ``floor`` is set, a comparison that cannot reach it exits early and scores 0.
    """
    return _edit_similarity(*truncate_to_shorter(a, b), shorter_length(a, b), floor)


def title_score(a: ColumnOrName, b: ColumnOrName, floor: float | None = None) -> Column:
    """Return 1 if either title contains the other, otherwise their :func:`title_similarity`."""
    return when(is_title_contained(a, b), expr("1F")).otherwise(
        title_similarity(a, b, floor)
    )


def name_tokens(key: ColumnOrName) -> Column:
    """Return the distinct tokens of a name, excluding initials."""
    return array_distinct(_extract_non_initial_tokens(key))


def compact_name(key: ColumnOrName) -> Column:
    """Remove initials and spaces from a name, so that "de la orve" and "delaorve" are equal."""
    return array_join(_extract_non_initial_tokens(key), "")


def bare_name(key: ColumnOrName) -> Column:
    """Remove initials from a name, unless it consists only of initials.

    Both author matching rules treat the result the same as the full name.
    """
    without_initials = coalesce(
        nullif(array_join(_extract_non_initial_tokens(key), " "), lit("")), key
    )
    # Most names have no initials, and checking for one is cheaper than tokenizing.
    has_short_token = concat(lit(" "), key, lit(" ")).rlike(" [^ ]? ")
    return coalesce(when(has_short_token, without_initials), key)


def is_token_subset(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return true if both names have tokens and one token set is a subset of the other."""
    tokens_a = name_tokens(a)
    tokens_b = name_tokens(b)
    required_overlap = greatest(
        least(array_size(tokens_a), array_size(tokens_b)), lit(1)
    )
    return array_size(array_intersect(tokens_a, tokens_b)) == required_overlap


def spelling_similarity(
    a: ColumnOrName, b: ColumnOrName, floor: float | None = None
) -> Column:
    """Compute the Levenshtein similarity of two full strings; null if both are empty.

    ``floor`` behaves as in :func:`title_similarity`.
    """
    return _edit_similarity(a, b, greatest(F.length(a), F.length(b)), floor)


def name_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the Levenshtein similarity of two names, ignoring initials and spaces."""
    return spelling_similarity(compact_name(a), compact_name(b))


def _extract_non_initial_tokens(key: ColumnOrName) -> Column:
    return regexp_extract_all(key, lit("[^ ]{2,}"), 0)


def _edit_similarity(
    a: ColumnOrName, b: ColumnOrName, length: Column, floor: float | None
) -> Column:
    if floor is None:
        return similarity(levenshtein(a, b), length)
    max_edits = (length * max_edit_rate(floor)).cast("int")
    # levenshtein returns -1 when the distance exceeds max_edits; pmod maps that to the full length.
    return similarity(
        pmod(call_function("levenshtein", a, b, max_edits), length + 1), length
    )


def _contains_phrase(phrase: ColumnOrName, text: ColumnOrName) -> Column:
    """Return true if ``phrase`` occurs in ``text`` on word boundaries.

    Keys never contain underscores, so an underscore can mark each boundary for a plain substring search.
    """
    marker = lit("_")
    marked_text = regexp_replace(text, WORD_PATTERN, "_$0_")
    marked_phrase = concat(marker, regexp_replace(phrase, WORD_PATTERN, "_$0_"), marker)
    bounded_phrase = replace(marked_phrase, lit("__"), marker)
    return contains(text, phrase) & contains(marked_text, bounded_phrase)
