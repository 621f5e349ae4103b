"""Tests for the end-to-end file lookup and its input and output formats."""

import csv
import gzip
import random

import pytest

from shelfmark import (
    export_files,
    lookup_files,
    read_catalog_dump,
    read_request_files,
    write_report,
)
from shelfmark.cli import main
from shelfmark.jobs import preparation
from shelfmark.plans.literals import small_table
from shelfmark.sources.exports import read_report, write_headerless_csv, write_workset
from shelfmark.sources.line_archive import restore_files
from shelfmark.sources.tables import CATALOG_COLUMNS, read_table
from tests.compare import assert_same_rows
from tests.model import files, rules

VOLUMES = [
    ("v2", "The adventures of Tom Sawyer", "Twain, Mark, 1835-1910."),
    ("v1", "The adventures of Tom Sawyer", "Twain, Mark, 1835-1910."),
    ("v1", "The adventures of Tom Sawyer", "Twain, Mark, 1835-1910."),
    ("v3", "Tom Sawyer abroad", "Twain, Mark, 1835-1910."),
    ("v4", "Tom Sawyer", ""),
    ("v5", "Crime and punishment", "Dostoyevsky, Fyodor, 1821-1881."),
    ("v6", "Beowulf", ""),
    ("v7", "The gilded age : a tale of to-day", "Warner, Charles Dudley, 1829-1900."),
]
REQUESTS_CSV = """Writer(s),author,Ref. `note`
Mark Twain,Tom Sawyer,a
 Mark  Twain ,Tom Sawyer,a
,Beowulf,b
Fedor Dostoevsky,Crime and Punishment,c
Mark Twain and Charles Warner,The Gilded Age,d
Seamus Heaney,Beowulf,e
Mark Twain,,f
"""
# Synthetic values that exercise quoting, escaping and null handling in delimited text.
EDGE_CASE_VALUES = [
    None,
    "",
    "  ",
    " padded\t",
    "a\tb",
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\rb",
    '"',
    'say "so"',
    "\\",
    '\\"',
    "#𠀋",
]


def format_catalog_dump(volumes):
    rows = [dict(zip(("volume_id", "title", "author"), volume)) for volume in volumes]
    return "".join(
        "\t".join(row.get(name, "") for name in CATALOG_COLUMNS) + "\n" for row in rows
    )


def read_output_records(folder, delimiter):
    for path in sorted(folder.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            yield from map(tuple, csv.reader(file, delimiter=delimiter))


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "wanted list.csv").write_text(
        REQUESTS_CSV.replace("\n", "\r\n"), encoding="utf-8-sig"
    )
    dump = "\t".join(CATALOG_COLUMNS) + "\n" + format_catalog_dump(VOLUMES)
    (tmp_path / "dump.tsv.gz").write_bytes(gzip.compress(dump.encode()))
    return [str(tmp_path / name) for name in ("wanted list.csv", "dump.tsv.gz", "out")]


def test_cli_writes_single_report_file(spark, paths, tmp_path, capsys):
    main(["lookup", *paths, "--fuzzy-authors"])
    header, *rows = read_output_records(tmp_path / "out" / "matches", "\t")
    assert header == (
        "Writer(s)",
        "author",
        "Ref. `note`",
        "match_title",
        "match_author",
        "match_ids",
    )
    assert sorted(row[2:] for row in rows) == [
        (
            "a",
            "The adventures of Tom Sawyer",
            "Twain, Mark, 1835-1910.",
            '["v1", "v2"]',
        ),
        ("a", "Tom Sawyer abroad", "Twain, Mark, 1835-1910.", '["v3"]'),
        ("b", "Beowulf", "", '["v6"]'),
        ("c", "Crime and punishment", "Dostoyevsky, Fyodor, 1821-1881.", '["v5"]'),
        (
            "d",
            "The gilded age : a tale of to-day",
            "Warner, Charles Dudley, 1829-1900.",
            '["v7"]',
        ),
        ("e", "", "", "[]"),
        ("f", "", "", "[]"),
    ]
    assert "Seamus Heaney" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "folder", "delimiter", "expected"),
    [
        (
            "export",
            "out",
            ",",
            [("v1", "Salt roads", '"Salt roads', "Ola Ness", "Ness, Ola")],
        ),
        (
            "lookup",
            "out/matches",
            "\t",
            [
                ("by", "work", "note", "match_title", "match_author", "match_ids"),
                (
                    "Ola Ness",
                    "Salt roads",
                    "urgent",
                    '"Salt roads',
                    "Ness, Ola",
                    '["v1"]',
                ),
            ],
        ),
    ],
)
def test_headerless_files_keep_first_record(
    spark, tmp_path, command, folder, delimiter, expected
):
    (tmp_path / "r.csv").write_text("Ola Ness,Salt roads,urgent\n")
    (tmp_path / "d.tsv").write_text(
        format_catalog_dump(
            [(volume_id, '"Salt roads', "Ness, Ola") for volume_id in ("v1", "")]
        )
    )
    flags = [
        "--no-request-header",
        "--request-columns=by,work,note",
        "--no-catalog-header",
        "--no-catalog-quoting",
    ]
    main(
        [command, *(str(tmp_path / name) for name in ("r.csv", "d.tsv", "out")), *flags]
    )
    assert list(read_output_records(tmp_path / folder, delimiter)) == expected


def test_cli_runs_job(spark, sample, tmp_path):
    main(["run", "title_keys", sample.folder, "--save", str(tmp_path / "keys")])
    assert_same_rows(spark.read.parquet(str(tmp_path / "keys")), sample.title_keys())


@pytest.mark.parametrize("missing", [0, 1])
@pytest.mark.parametrize("entry_point", [lookup_files, export_files])
def test_rejects_missing_input(spark, paths, entry_point, missing):
    paths[missing] += ".gone"
    with pytest.raises(FileNotFoundError):
        entry_point(spark, *paths)


def test_rejects_existing_output_even_if_empty(spark, paths, tmp_path):
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        lookup_files(spark, *paths)
    with pytest.raises(SystemExit, match="already exists"):
        main(["lookup", *paths])


@pytest.mark.parametrize(
    "header", ["", "author", '"author,title"', "author,title,Match_IDs"]
)
def test_rejects_invalid_request_header(spark, paths, tmp_path, header):
    (tmp_path / "wanted list.csv").write_text(header + "\n")
    with pytest.raises(ValueError):
        lookup_files(spark, *paths)
    assert not (tmp_path / "out").exists()


def test_empty_and_duplicate_column_names_get_index_suffix(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Name,name,,x\n")
    assert read_request_files(spark, str(tmp_path)).columns == [
        "Name0",
        "name1",
        "_c2",
        "x",
    ]


def test_reads_dump_without_header_or_quoting(spark, tmp_path):
    volumes = [("v1", '"Unclosed rest', "Ness, Ola"), ("v2", '"Whole"', "Ness, Ola")]
    (tmp_path / "dump.tsv").write_text(format_catalog_dump(volumes))
    catalog_df = read_catalog_dump(spark, str(tmp_path), header=False, quoted=False)
    assert_same_rows(catalog_df.select("volume_id", "title", "author"), volumes)


def test_parsing_random_well_formed_records_matches_reference_model(spark, tmp_path):
    rng = random.Random(4)

    def generate_record(delimiter, quoted_fragments):
        def generate_text(extra_fragments):
            return "".join(
                rng.choices(
                    [*" a\\#'é\x01\u2028", *extra_fragments], k=rng.randrange(4)
                )
            )

        field_factories = [
            lambda: generate_text([]),
            lambda: "x" + generate_text('"'),
            lambda: f'"{generate_text([delimiter, *quoted_fragments])}"',
        ]
        if delimiter == "\t":
            field_factories.append(
                lambda: f'"{generate_text([])}"'
                + rng.choice([" ", "  ", "x", "  x ", '"x'])
            )
        fields = [rng.choice(field_factories)() for _ in range(rng.randint(1, 5))]
        return delimiter.join(
            [
                *fields,
                rng.choice(
                    ["", "z", '"z"', '"', '""', '"z' + generate_text([delimiter])]
                ),
            ]
        )

    request_lines = [
        line
        for line in (generate_record(",", ['""']) for _ in range(3000))
        if rules.trim(line)
    ]
    (tmp_path / "r.csv").write_text(
        "\n".join(["a,b,c,d", *request_lines]), encoding="utf-8"
    )
    expected = [
        files.split_record(line, ",", 4, doubled_quotes=True) for line in request_lines
    ]
    assert_same_rows(read_request_files(spark, str(tmp_path / "r.csv")), expected)

    dump_lines = ["v\tallow\t" + generate_record("\t", []) for _ in range(3000)]
    (tmp_path / "d.tsv").write_text(
        "\n".join(["header", *dump_lines]), encoding="utf-8"
    )
    expected = [
        files.split_record(line, "\t", 7, doubled_quotes=False)[2:]
        for line in dump_lines
    ]
    assert_same_rows(
        read_catalog_dump(spark, str(tmp_path / "d.tsv")).select(*CATALOG_COLUMNS[2:7]),
        expected,
    )


def test_opening_quote_at_end_of_line_is_read_as_literal(spark, tmp_path):
    (tmp_path / "r.csv").write_text('author,title\nNess,"\n')
    assert_same_rows(read_request_files(spark, str(tmp_path)), [("Ness", '"')])


def test_parses_quotes_in_last_dump_field(spark, tmp_path):
    expected_authors = {
        '"': '"',
        '""': None,
        '""  ': None,
        '"Ness"  ': "Ness",
        '"Ness"  Ola': '"Ness"  Ola',
        '"Ness': "Ness",
    }
    (tmp_path / "d.tsv").write_text(
        format_catalog_dump(
            [("v", "Poems", raw_author) for raw_author in expected_authors]
        )
    )
    assert_same_rows(
        read_catalog_dump(spark, str(tmp_path), header=False).select("author"),
        zip(expected_authors.values()),
    )


def test_restore_splits_large_archived_files_into_part_files(spark, sample, tmp_path):
    restore_files(
        read_table(spark, sample.folder, "catalog_lines"),
        str(tmp_path / "dump"),
        lines_per_piece=20,
    )
    assert len(list(tmp_path.rglob("part-*"))) > 8
    assert_same_rows(
        read_catalog_dump(spark, str(tmp_path / "dump")), sample.catalog_dump_load()
    )


def test_report_round_trips(spark, tmp_path):
    rows = [(value, value) for value in [*EDGE_CASE_VALUES, "long " * 20_000]]
    write_report(
        small_table(spark, rows, "a string, b string").selectExpr("*", "'[]' AS c"),
        str(tmp_path),
    )
    trimmed = [rules.trim(value or "") for value, _ in rows]
    assert_same_rows(
        read_report(spark, str(tmp_path), "abc"),
        [(v or None, v or None, "[]") for v in trimmed],
    )
    assert_same_rows(
        list(read_output_records(tmp_path / "matches", "\t"))[1:],
        [(v, v, "[]") for v in trimmed],
    )
    lines = (
        next(tmp_path.glob("matches/part-*")).read_text(encoding="utf-8").splitlines()
    )
    assert (lines.count("\t\t[]"), lines.count('""\t""\t[]')) == (1, 2)


def test_headerless_csv_preserves_values(spark, tmp_path):
    rows = [(str(n), value) for n, value in enumerate(EDGE_CASE_VALUES)]
    write_headerless_csv(
        small_table(spark, rows, "n string, text string"), str(tmp_path / "flat")
    )
    assert_same_rows(
        read_output_records(tmp_path / "flat", ","),
        [(n, value or "") for n, value in rows],
    )


def test_workset_is_split_by_access(spark, tmp_path):
    workset_df = small_table(
        spark, [("a.$1", True), ("b:/2", False)], "volume_id string, is_open boolean"
    )
    write_workset(workset_df, str(tmp_path))
    assert [
        list(read_output_records(tmp_path / subdir, "\t"))
        for subdir in ("open", "restricted")
    ] == [[("a.$1",)], [("b:/2",)]]


def test_each_dump_line_is_either_accepted_or_quarantined(spark, sample, tmp_path):
    preparation.catalog_dump_validation(spark, sample.folder, str(tmp_path / "out"))
    invalid_line_ids = {row[0] for row in sample.catalog_dump_validation()}
    lines = [
        (line.line_id, line.raw_line) for line in files.data_lines(sample.catalog_lines)
    ]
    for subdir, is_invalid in (("accepted", False), ("quarantined", True)):
        output_df = spark.read.parquet(str(tmp_path / "out" / subdir)).select(
            "line_id", "raw_line"
        )
        assert_same_rows(
            output_df,
            [line for line in lines if (line[0] in invalid_line_ids) == is_invalid],
        )
