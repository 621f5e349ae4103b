"""Detect malformed catalog dump lines that a permissive load would silently corrupt."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnotnull,
    isnull,
    split,
    when,
)

from shelfmark.functions.fields import parse_integer, parse_timestamp
from shelfmark.plans.checkpoints import checkpoint
from shelfmark.plans.joins import skew_join
from shelfmark.sources.exports import write_table
from shelfmark.sources.line_archive import data_lines
from shelfmark.sources.tables import CATALOG_COLUMNS

_CHECKED_FIELDS = ("volume_id", "rights_timestamp", "us_gov_doc_flag")
_UNCLOSED_QUOTE = r'(?:^|\t)"[^"\t]*(?:\t|\z)'


def validate_lines(archive: DataFrame) -> DataFrame:
    """Return each data line of an archived dump with ``n_fields`` and a ``faults`` array of failed checks, if any."""
    field_exprs = (
        f"nullif(get(fields, {CATALOG_COLUMNS.index(name)}), '') AS {name}"
        for name in _CHECKED_FIELDS
    )
    lines = (
        data_lines(archive)
        .withColumn("fields", split("raw_line", "\t"))
        .selectExpr(*archive.columns, "size(fields) AS n_fields", *field_exprs)
    )
    duplicate_ids = (
        lines.where("volume_id IS NOT NULL")
        .groupBy("volume_id")
        .agg(expr("min(line_id) AS first_line_id"), expr("count(*) AS n_lines"))
        .where("n_lines > 1")
    )
    checks = {
        "too_few_fields": col("n_fields") < len(CATALOG_COLUMNS),
        "too_many_fields": col("n_fields") > len(CATALOG_COLUMNS),
        "missing_id": isnull("volume_id"),
        "bad_timestamp": isnotnull("rights_timestamp")
        & isnull(parse_timestamp("rights_timestamp")),
        "bad_flag": isnotnull("us_gov_doc_flag")
        & isnull(parse_integer("us_gov_doc_flag")),
        "unclosed_quote": col("raw_line").rlike(_UNCLOSED_QUOTE),
        "repeated_id": expr("line_id > first_line_id"),
    }
    failed_checks = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return skew_join(lines, duplicate_ids, "volume_id", "left").select(
        *archive.columns, "n_fields", failed_checks.alias("faults")
    )


def quarantine(archive: DataFrame, output: str) -> DataFrame:
    """Write each data line to ``<output>/accepted`` or ``<output>/quarantined`` and return one row per failed check."""
    validated_lines = checkpoint(validate_lines(archive))
    write_table(
        validated_lines.where("size(faults) = 0").selectExpr(*archive.columns),
        f"{output}/accepted",
    )
    invalid_lines = write_table(
        validated_lines.where("size(faults) > 0"), f"{output}/quarantined"
    )
    return invalid_lines.selectExpr(
        "line_id", "explode(faults) AS fault", "file_name", "n_fields"
    )
