"""Pure-Python reference implementation of the normalization and matching rules."""

import re
import unicodedata
from functools import cache

import numpy as np
import regex

BLANKS = "".join(map(chr, range(0x21)))
DATES = regex.compile(
    r",?[ \t-\r]*(?:\b[bd]\.?[ \t-\r]+)?(?:\b(?:ca\.?|circa)[ \t-\r]+)?"
    r"-?(?:[0-9]{2,4}|active|approximately)[^,]*,?$"
)


def trim(text):
    return text.strip(BLANKS)


def tidy(text):
    return None if text is None else re.sub(r"[ \t-\r]+", " ", trim(text))


def collapse_whitespace(text):
    return trim(re.sub(r"[ \t-\r]{2,}", " ", text))


def without(category, text):
    return "".join(c for c in text if unicodedata.category(c)[0] != category)


def fold(text):
    return None if text is None else without("M", unicodedata.normalize("NFKD", text))


@cache
def title_key(title):
    if title is None or not trim(title):
        return None
    return collapse_whitespace(
        without("P", fold(trim(title).lower()).replace("-", " "))
    )


def remove_parentheticals(name):
    return collapse_whitespace(re.sub(r'\(.+\)|".+"|“.+”', "", name))


def clean_heading(author):
    without_dates = DATES.sub("", author, count=1).replace("[from old catalog]", "")
    return remove_parentheticals(
        without_dates.rstrip(",. ").replace("[", "").replace("]", "")
    )


def reorder_name(name):
    parts = [trim(part) for part in [part for part in name.split(",") if part][:2]]
    parts = [part for part in parts if part]
    return ("" if parts and parts[-1].endswith("'") else " ").join(reversed(parts))


def normalize(name):
    return collapse_whitespace(fold(without("P", name.replace("-", " ")))).lower()


@cache
def author_key(author):
    return (
        None
        if author is None
        else normalize(reorder_name(clean_heading(author))) or None
    )


def names(cell):
    parts = regex.split(r"\band\b|;", tidy(cell or ""))
    return [trim(part) for part in parts if trim(part)]


@cache
def name_keys(cell):
    return tuple(
        normalize(reorder_name(remove_parentheticals(name))) for name in names(cell)
    )


def levenshtein_distance(a, b):
    """Return the Levenshtein distance using Myers' bit-parallel algorithm (one DP column as bit vectors)."""
    char_masks = {}
    for i, character in enumerate(a):
        char_masks[character] = char_masks.get(character, 0) | 1 << i
    full_mask = (1 << len(a)) - 1
    vertical_pos, vertical_neg = full_mask, 0
    for character in b:
        match_mask = char_masks.get(character, 0) | vertical_neg
        diagonal = (
            (match_mask & vertical_pos) + vertical_pos
        ) ^ vertical_pos | match_mask
        horizontal_pos = (vertical_neg | ~(diagonal | vertical_pos)) << 1 | 1
        horizontal_neg = (diagonal & vertical_pos) << 1
        vertical_pos = (horizontal_neg | ~(diagonal | horizontal_pos)) & full_mask
        vertical_neg = diagonal & horizontal_pos & full_mask
    return len(b) + vertical_pos.bit_count() - vertical_neg.bit_count()


@cache
def similarity(edits, length):
    return (
        float(np.float32(1) - np.float32(edits) / np.float32(length))
        if length
        else None
    )


@cache
def passes(score, threshold):
    return score is not None and score >= float(np.float32(threshold))


def is_word_boundary(text, position):
    is_word_char = [
        0 <= i < len(text) and (text[i].isalpha() or text[i].isdecimal())
        for i in (position - 1, position)
    ]
    return is_word_char[0] != is_word_char[1]


def contains_at_word_boundaries(a, b):
    short, long = sorted((a, b), key=len)
    return short in long and any(
        long.startswith(short, i)
        and is_word_boundary(long, i)
        and is_word_boundary(long, i + len(short))
        for i in range(len(long) + 1)
    )


def title_edit_distance(a, b):
    short, long = sorted((a, b), key=len)
    return levenshtein_distance(short, long[: len(short)].removesuffix(" "))


@cache
def title_score(a, b):
    if a is None or b is None:
        return None
    return (
        1.0
        if contains_at_word_boundaries(a, b)
        else similarity(title_edit_distance(a, b), min(len(a), len(b)))
    )


@cache
def tokens(key):
    return frozenset(token for token in key.split(" ") if len(token) > 1)


def words(key):
    return set((key or "").split(" ")) - {""}


def is_token_subset(a, b):
    return bool(tokens(a) and tokens(b)) and (
        tokens(a) <= tokens(b) or tokens(b) <= tokens(a)
    )


@cache
def joined(key):
    return "".join(token for token in key.split(" ") if len(token) > 1)


def spelling_similarity(a, b):
    return similarity(levenshtein_distance(a, b), max(len(a), len(b)))


@cache
def name_similarity(a, b):
    return spelling_similarity(joined(a), joined(b))


def best_name_similarity(request_keys, catalog_key):
    scores = [
        name_similarity(key, catalog_key)
        for key in request_keys
        if catalog_key is not None
    ]
    return max((score for score in scores if score is not None), default=None)


def authors_match(request_keys, catalog_key, fuzzy_threshold=None):
    if not request_keys:
        return True
    if catalog_key is None:
        return False
    if any(
        key == catalog_key or is_token_subset(key, catalog_key) for key in request_keys
    ):
        return True
    return fuzzy_threshold is not None and passes(
        best_name_similarity(request_keys, catalog_key), fuzzy_threshold
    )
