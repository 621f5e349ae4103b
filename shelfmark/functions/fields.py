"""Parse the catalog's coded fields into typed values, and format lists of volume ids."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    collect_set,
    concat,
    equal_null,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    try_to_timestamp,
    when,
)

from shelfmark.functions.text import ColumnOrName

OPEN_ACCESS = "allow"
UNKNOWN_YEAR = "9999"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
IDENTIFIER_COLUMNS = ("oclc_num", "isbn", "issn", "lccn")


def is_open(access: ColumnOrName) -> Column:
    """Return true if the access code is exactly ``OPEN_ACCESS``; false for null."""
    return equal_null(access, lit(OPEN_ACCESS))


def parse_publication_year(rights_date: ColumnOrName) -> Column:
    """Parse a four-digit year as an integer; null for ``UNKNOWN_YEAR`` or invalid input."""
    return regexp_extract(rights_date, rf"^(?!{UNKNOWN_YEAR})\d{{4}}\z", 0).try_cast(
        "int"
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in the dump's format as UTC, regardless of session time zone; null if invalid."""
    well_formed = regexp_substr(text, lit(r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"))
    return try_to_timestamp(concat(well_formed, lit("Z")), lit(f"{TIMESTAMP_FORMAT}X"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed 32-bit decimal integer; null if invalid or out of range."""
    return regexp_substr(text, lit(r"^[+-]?\d+\z")).try_cast("int")


def split_identifiers(field: ColumnOrName) -> Column:
    """Split a comma-separated field into distinct values, without trimming or filtering them."""
    return array_distinct(split(field, ","))


def parse_identifier_values(field: ColumnOrName) -> Column:
    """Split a comma-separated field into distinct, non-empty values with surrounding spaces trimmed."""
    values = split(trim(coalesce(field, lit(""))), " *, *")
    return array_distinct(array_remove(values, ""))


def extract_identifiers(columns: Sequence[str]) -> Column:
    """Return a row's parsed identifiers as structs of ``kind`` (the source column name) and ``id_value``."""

    def to_structs(column: str) -> Column:
        kind = lit(column).alias("kind")
        return transform(
            parse_identifier_values(column),
            lambda value: struct(kind, value.alias("id_value")),
        )

    return concat(*map(to_structs, columns))


def isbn_key(text: ColumnOrName) -> Column:
    """Normalize an ISBN to its digits and Xs; null unless exactly 10 or 13 characters remain."""
    normalized = translate(regexp_replace(text, "[^0-9xX]", ""), "x", "X")
    return regexp_substr(normalized, lit("^(?:.{10}|.{13})$"))


def format_id_list(ids: ColumnOrName) -> Column:
    """Format an array of ids as ``["a", "b"]``. The ids are quoted but not escaped."""
    quoted = concat(lit('["'), array_join(ids, '", "'), lit('"]'))
    return when(array_size(ids) > 0, quoted).otherwise("[]")


def collect_sorted_set(values: ColumnOrName) -> Column:
    """Aggregate a group's distinct non-null values into an array in ascending order."""
    return sort_array(collect_set(values))
