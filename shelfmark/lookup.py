"""End-to-end lookup pipeline, from input files to output files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.report import (
    check_request_columns,
    flat_matches,
    match_report,
    preview,
)
from shelfmark.plans.checkpoints import checkpoint
from shelfmark.rules import DEFAULT_RULES, MatchRules
from shelfmark.sources.catalog_dump import read_catalog_dump
from shelfmark.sources.exports import write_headerless_csv, write_report
from shelfmark.sources.filesystem import require_input, require_new_output
from shelfmark.sources.request_files import read_request_files


@dataclass(frozen=True)
class InputFormats:
    """Format options for the input files.

    Attributes:
        request_header: Whether each request file starts with a header.
        catalog_header: Whether each catalog dump file starts with a header.
        catalog_quoting: Whether double quotes in the dump enclose fields rather than being literal characters.
        request_columns: Column names for headerless request files; extra columns are dropped.
    """

    request_header: bool = True
    catalog_header: bool = True
    catalog_quoting: bool = True
    request_columns: tuple[str, ...] = ("author", "title")


def lookup_files(
    spark: SparkSession,
    request_path: str,
    catalog_path: str,
    output: str,
    rules: MatchRules = DEFAULT_RULES,
    single_file: bool = True,
    formats: InputFormats = InputFormats(),
) -> DataFrame:
    """Match request files against a catalog dump and write the report to ``<output>/matches``.

    Prints a preview of ten requests first so that an incorrect column order is caught early.

    Raises:
        FileNotFoundError: If an input is missing.
        FileExistsError: If ``output`` exists.
        ValueError: If the request header has too few columns or conflicts with a report column name.
    """
    requests, catalog = _open_inputs(spark, request_path, catalog_path, output, formats)
    requests = checkpoint(requests)
    preview(requests).show()
    return write_report(match_report(requests, catalog, rules), output, single_file)


def export_files(
    spark: SparkSession,
    request_path: str,
    catalog_path: str,
    output: str,
    rules: MatchRules = DEFAULT_RULES,
    formats: InputFormats = InputFormats(),
) -> DataFrame:
    """Like :func:`lookup_files`, but write one line per matching volume, in files that can be concatenated.

    The headerless CSV files in ``output`` contain the returned columns: ``volume_id``,
    ``title``, ``match_title``, ``author`` and ``match_author``. Rows with a null volume id are excluded.
    """
    requests, catalog = _open_inputs(spark, request_path, catalog_path, output, formats)
    matches = checkpoint(
        flat_matches(requests, catalog.where("volume_id IS NOT NULL"), rules)
    )
    write_headerless_csv(matches, output)
    return matches


def _open_inputs(
    spark: SparkSession,
    request_path: str,
    catalog_path: str,
    output: str,
    formats: InputFormats,
) -> tuple[DataFrame, DataFrame]:
    require_input(spark, request_path)
    require_input(spark, catalog_path)
    require_new_output(spark, output)
    requests = read_request_files(
        spark, request_path, formats.request_header, formats.request_columns
    )
    check_request_columns(requests.columns)
    return requests, read_catalog_dump(
        spark, catalog_path, formats.catalog_header, formats.catalog_quoting
    )
