"""Reference implementation of line-by-line parsing for delimited files."""

import re
from datetime import UTC, datetime
from types import SimpleNamespace

from shelfmark.sources.tables import CATALOG_COLUMNS
from tests.model.rules import trim

IDENTIFIER_COLUMNS = ("oclc_num", "isbn", "issn", "lccn")


def data_lines(raw_lines):
    seen_files, lines = set(), []
    for line in sorted(raw_lines, key=lambda line: line.line_id):
        if trim(line.raw_line):
            if line.file_name in seen_files:
                lines.append(line)
            seen_files.add(line.file_name)
    return lines


def split_record(line, separator, n_fields, doubled_quotes):
    content_pattern = '(?:[^"]|"")*' if doubled_quotes else '[^"]*'
    padding = "" if doubled_quotes else " *"
    fields = []
    while line and len(fields) < n_fields:
        if quoted := re.match(f'"({content_pattern})"{padding}(?:{separator}|$)', line):
            field = quoted[1].replace('""', '"')
            line = line[quoted.end() :]
        elif line != '"' and re.fullmatch(f'"{content_pattern}', line):
            field, line = line[1:].replace('""', '"'), ""
        else:
            field, _, line = line.partition(separator)
        fields.append(field or None)
    return tuple(fields + [None] * (n_fields - len(fields)))


def timestamp(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or "", re.ASCII):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text)), tzinfo=UTC)
    except ValueError:
        return None


def parse_int(text):
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text or "") and -(2**31) <= int(text) < 2**31
        else None
    )


def identifier_set(field):
    return None if field is None else list(dict.fromkeys(field.split(",")))


def dump_row(line):
    row = dict(
        zip(
            CATALOG_COLUMNS, split_record(line.raw_line, "\t", 26, doubled_quotes=False)
        )
    )
    row.update({name: identifier_set(row[name]) for name in IDENTIFIER_COLUMNS})
    row.update(
        access=row["access"] == "allow",
        rights_timestamp=timestamp(row["rights_timestamp"]),
        us_gov_doc_flag=parse_int(row["us_gov_doc_flag"]),
    )
    return SimpleNamespace(**row)


def request_record(line):
    return split_record(line.raw_line, ",", 4, doubled_quotes=True)
