"""Bibliographic record linkage on Spark: match requested works to catalog volumes."""

from shelfmark.lookup import InputFormats, export_files, lookup_files
from shelfmark.operators.linkage import (
    CatalogIndex,
    Linkage,
    index_catalog,
    link,
    link_tables,
    prepare_requests,
)
from shelfmark.operators.report import match_report
from shelfmark.rules import MatchRules
from shelfmark.sources.catalog_dump import read_catalog_dump
from shelfmark.sources.exports import write_report
from shelfmark.sources.request_files import read_request_files

__version__ = "0.2.0"

__all__ = [
    "CatalogIndex",
    "InputFormats",
    "Linkage",
    "MatchRules",
    "export_files",
    "index_catalog",
    "link",
    "link_tables",
    "lookup_files",
    "match_report",
    "prepare_requests",
    "read_catalog_dump",
    "read_request_files",
    "write_report",
]
