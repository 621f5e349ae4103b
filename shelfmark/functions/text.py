"""Whitespace, case and accent normalization. All expressions run inside the JVM."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    java_method,
    length,
    lit,
    octet_length,
    regexp_like,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    substring,
    to_json,
    translate,
)

ColumnOrName = Column | str

_BLANK_CHARS = "".join(map(chr, range(0x21)))
_ASCII_PUNCTUATION = "!\"#%&'()*,./:;?@[\\]_{}"

# Spark has no function for Unicode normalization, but it ships the ICU library.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"
_ICU_CHARACTER = "com.ibm.icu.lang.UCharacter"
# The only uppercase letters that lowercase differently in Turkish, Azerbaijani or Lithuanian locales.
_LOCALE_SENSITIVE_CAPITALS = "IJÌÍĨĮİ"


def has_text(text: ColumnOrName) -> Column:
    """Return true if ``text`` contains any character above U+0020; false for blank or null."""
    return coalesce(regexp_like(text, lit(r"[^\x00-\x20]")), lit(False))


def trim(text: ColumnOrName) -> Column:
    """Remove spaces and control characters (up to U+0020) from both ends."""
    return btrim(text, lit(_BLANK_CHARS))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim, and replace every run of ASCII whitespace with a single space."""
    return regexp_replace(trim(text), r"\s+", " ")


def collapse_repeated_whitespace(text: ColumnOrName) -> Column:
    """Trim, and collapse the repeated whitespace left by removing characters.

    Unlike :func:`normalize_whitespace`, this preserves a single tab or newline.
    """
    return trim(regexp_replace(text, r"\s{2,}", " "))


def drop_punctuation(text: ColumnOrName) -> Column:
    """Replace ASCII hyphens with spaces and remove all other punctuation. Symbols such as + are preserved."""
    return regexp_replace(replace(text, lit("-"), lit(" ")), r"\p{P}+", "")


def fold_unicode(text: ColumnOrName) -> Column:
    """Apply Unicode NFKD and remove combining marks: é becomes e, ﬁ becomes fi. Null becomes "".

    Spark treats a Java call as non-deterministic, so project the result (or a key built on it)
    into a column before using it in a join condition or inside an aggregate function.
    """
    decomposed = _call_java(_ICU_NORMALIZER, "decompose", text, lit(True))
    return regexp_replace(decomposed, r"\p{M}+", "")


def lower(text: ColumnOrName) -> Column:
    """Lowercase using Unicode rules, regardless of the JVM locale. Null becomes "".

    This calls the ICU routine behind Spark's built-in ``lower`` directly, avoiding the seconds that
    each JVM spends building collation tables on first use of the built-in. The routine uses the
    default locale, so locale-sensitive uppercase letters are replaced beforehand.
    """
    for capital in _LOCALE_SENSITIVE_CAPITALS:
        text = replace(text, lit(capital), lit(capital.lower()))
    return _call_java(_ICU_CHARACTER, "toLowerCase", text)


def is_ascii(text: ColumnOrName) -> Column:
    """Return true if ``text`` is ASCII-only, in which case :func:`fold_unicode` leaves it unchanged."""
    return length(text) == octet_length(text)


def normalize_ascii(text: ColumnOrName) -> Column:
    """Apply the equivalent of :func:`lower`, :func:`fold_unicode` and :func:`drop_punctuation` to ASCII in one pass."""
    return translate(
        text, f"{ascii_uppercase}-{_ASCII_PUNCTUATION}", f"{ascii_lowercase} "
    )


def words(key: ColumnOrName) -> Column:
    """Split ``key`` on spaces into distinct, non-empty tokens."""
    return array_distinct(array_remove(split(key, " "), ""))


def digest(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hex hash of the columns' names and values, including nulls."""
    encoded = to_json(struct(*columns), {"ignoreNullFields": "false"})
    return substring(sha2(encoded, 256), 1, 32)


def _call_java(
    class_name: str, method: str, text: ColumnOrName, *args: Column
) -> Column:
    return java_method(lit(class_name), lit(method), coalesce(text, lit("")), *args)
