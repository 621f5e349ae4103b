"""Normalized match keys for titles and names. Reordering the normalization steps changes the keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    when,
)

from shelfmark.functions.text import (
    ColumnOrName,
    drop_punctuation,
    fold_unicode,
    has_text,
    is_ascii,
    lower,
    normalize_ascii,
    collapse_repeated_whitespace,
    normalize_whitespace,
    trim,
)

# Patterns for cleaning names and splitting lists of names.
TRAILING_DATES_PATTERN = r",?\s*(?:\b[bd]\.?\s+)?(?:\b(?:ca\.?|circa)\s+)?-?(?:\d{2,4}|active|approximately)[^,]*,?$"
CATALOG_NOTE = "[from old catalog]"
TRAILING_PUNCTUATION_PATTERN = r"[,. ]+$"
BRACKETS_PATTERN = r"[\[\]]"
ANNOTATION_PATTERN = r'“.+”|".+"|\(.+\)'
NAME_SEPARATOR_PATTERN = r"\band\b|;"

_BLANKS_PATTERN = r"[\x00-\x20]*"


def title_key(title: ColumnOrName) -> Column:
    """Build a title's match key by lowercasing it and removing accents and punctuation.

    A null or blank title has a null key and never matches. A punctuation-only title has an
    empty key, which counts as contained in every title that has a letter or digit.
    """
    return _normalize_title(title, title)


def request_title_key(title: ColumnOrName) -> Column:
    """Build the match key for a user-entered title, normalizing its whitespace first."""
    return _normalize_title(title, normalize_whitespace(title))


def clean_heading(author: ColumnOrName) -> Column:
    """Remove trailing dates, catalog notes, brackets and annotations from a catalog heading."""
    without_dates = regexp_replace(
        author, _with_unicode_word_boundaries(TRAILING_DATES_PATTERN), ""
    )
    without_note = replace(without_dates, lit(CATALOG_NOTE))
    return remove_annotations(
        regexp_replace(
            without_note, f"{TRAILING_PUNCTUATION_PATTERN}|{BRACKETS_PATTERN}", ""
        )
    )


def remove_annotations(name: ColumnOrName) -> Column:
    """Remove parenthesized or quoted text, matching greedily from the first opening to the last closing delimiter."""
    return collapse_repeated_whitespace(regexp_replace(name, ANNOTATION_PATTERN, ""))


def to_forename_first(name: ColumnOrName) -> Column:
    """Convert "Surname, Forenames, anything else" to "Forenames Surname".

    Forenames that end in an apostrophe are joined without a space: "Orvé, Tal d'" becomes "Tal d'Orvé".
    """
    swapped = regexp_replace(
        name, rf"(?s)^,*{_BLANKS_PATTERN}([^,]*),*([^,]*[^,\x00-\x20])?.*", "$2,$1"
    )
    return trim(replace(replace(swapped, lit("',"), lit("'")), lit(","), lit(" ")))


def name_key(full_name: ColumnOrName) -> Column:
    """Build a name's match key by removing punctuation and accents and lowercasing; "" if nothing remains."""
    return lower(
        collapse_repeated_whitespace(fold_unicode(drop_punctuation(full_name)))
    )


def catalog_author_key(author: ColumnOrName) -> Column:
    """Build the match key for a catalog heading, always treated as a single author; null if the key is empty."""
    name = to_forename_first(clean_heading(author))
    return nullif(
        when(
            is_ascii(author), collapse_repeated_whitespace(normalize_ascii(name))
        ).otherwise(name_key(name)),
        lit(""),
    )


def split_request_names(author: ColumnOrName) -> Column:
    """Split a request's author field into an array of names, preserving order; empty if there are none."""
    normalized = normalize_whitespace(coalesce(author, lit("")))
    return array_remove(
        split(
            normalized,
            f"{_BLANKS_PATTERN}(?:{_with_unicode_word_boundaries(NAME_SEPARATOR_PATTERN)}){_BLANKS_PATTERN}",
        ),
        "",
    )


def request_name_key(name: ColumnOrName) -> Column:
    """Build the match key for one requested name. The key may be empty, in which case it never matches."""
    return name_key(to_forename_first(remove_annotations(name)))


def request_name_keys(author: ColumnOrName) -> Column:
    """Build a match key for each name in a request's author field, preserving order and duplicates."""
    return transform(split_request_names(author), request_name_key)


def author_label(name_keys: ColumnOrName) -> Column:
    """Join non-empty name keys into a canonical label that is independent of order and duplicates."""
    return array_join(sort_array(array_distinct(array_remove(name_keys, ""))), "; ")


def _normalize_title(raw: ColumnOrName, title: ColumnOrName) -> Column:
    normalized = when(is_ascii(raw), normalize_ascii(title)).otherwise(
        drop_punctuation(fold_unicode(lower(title)))
    )
    return when(has_text(raw), collapse_repeated_whitespace(normalized))


def _with_unicode_word_boundaries(pattern: str) -> str:
    """Make the pattern's word boundaries Unicode-aware; the default behavior depends on the Java version."""
    return pattern.replace(r"\b", r"(?U:\b)")
