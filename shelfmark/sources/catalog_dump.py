"""Readers for catalog dumps: tab-separated UTF-8 files whose 26 fields map to columns by position."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    contains,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from shelfmark.functions import fields
from shelfmark.sources.filesystem import repartition_small_input
from shelfmark.sources.tables import CATALOG_COLUMNS

# Spark's CSV reader skips headers and blank lines. With two Unicode noncharacters as the separator and
# quoting disabled, it returns every remaining line as a single field.
_WHOLE_LINE_OPTIONS = {
    "sep": "\uffff\ufffe",
    "quote": "",
    "escape": "",
    "encoding": "UTF-8",
    "recursiveFileLookup": True,
}
# A field that starts with a quote extends at least to the next quote, or to the end of the line if there is none.
_TAB_AND_FIELD = r'\t("[^"]*(?:"[^\t]*)?|[^\t]*)'
_QUOTED_OR_UNCLOSED = r'\A"(?:([^"]*)" *|([^"]+))\z'


def read_catalog_dump(
    spark: SparkSession, path: str, header: bool = True, quoted: bool = True
) -> DataFrame:
    """Read a dump file, or a folder of them, into typed columns. Malformed values become null.

    Args:
        header: Whether the first line of each file is a header to skip.
        quoted: Whether a leading double quote opens a quoted field. If anything but spaces follows
            the closing quote, the field is kept verbatim, as is a lone quote at the end of the line.
            An unclosed field extends to the end of the line. Pass False for dumps that use no quoting.
    """
    lines = (
        spark.read.schema("line string")
        .options(**_WHOLE_LINE_OPTIONS, header=header)
        .csv(path)
    )
    return _cast_fields(_split_fields(repartition_small_input(lines), quoted))


def stream_catalog_dumps(
    spark: SparkSession, folder: str, file_name: Column | None = None
) -> DataFrame:
    """Stream the dump files that arrive in ``folder`` as typed rows with a ``file_name`` column.

    ``file_name`` may be an expression over ``_metadata``; it defaults to the source file's name.
    """
    if file_name is None:
        file_name = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    lines = (
        spark.readStream.schema("line string")
        .options(**_WHOLE_LINE_OPTIONS, header=True)
        .csv(folder)
    )
    return _cast_fields(
        _split_fields(lines.withColumn("file_name", file_name), quoted=True)
    )


def parse_coded_fields(catalog: DataFrame) -> DataFrame:
    """Parse ``access`` into a boolean and the comma-separated identifier fields into arrays of distinct values."""
    identifier_cols = {
        name: fields.split_identifiers(name) for name in fields.IDENTIFIER_COLUMNS
    }
    return catalog.withColumns({"access": fields.is_open("access"), **identifier_cols})


def _split_fields(lines: DataFrame, quoted: bool) -> DataFrame:
    """Split ``line`` into 26 string columns. Empty and missing fields become null."""
    values = split("line", "\t")
    if quoted:
        raw_fields = regexp_extract_all(concat(lit("\t"), "line"), lit(_TAB_AND_FIELD))
        unquoted = transform(
            raw_fields, lambda field: regexp_replace(field, _QUOTED_OR_UNCLOSED, "$1$2")
        )
        values = when(contains("line", lit('"')), unquoted).otherwise(values)
    field_exprs = [
        f"nullif(get(line, {index}), '') AS {name}"
        for index, name in enumerate(CATALOG_COLUMNS)
    ]
    return lines.withColumn("line", values).selectExpr(*field_exprs, *lines.columns[1:])


def _cast_fields(raw_df: DataFrame) -> DataFrame:
    """Cast string fields to their types. This happens after reading, so a malformed value never drops a row."""
    return parse_coded_fields(raw_df).withColumns(
        {
            "rights_timestamp": fields.parse_timestamp("rights_timestamp"),
            "us_gov_doc_flag": fields.parse_integer("us_gov_doc_flag"),
        }
    )
