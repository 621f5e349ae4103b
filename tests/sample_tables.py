"""A small synthetic test dataset. All names, titles and numbers are fictional, and malformed values are intentional.

The data is skewed: one author accounts for a third of the catalog, and one work has many exact duplicates.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from shelfmark.sources.tables import CATALOG_COLUMNS, SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

SYLLABLES = [
    "bra",
    "ké",
    "lon",
    "twi",
    "mur",
    "sko",
    "dæ",
    "pel",
    "vor",
    "qui",
    "nath",
    "жи",
]
CORPORATE_AUTHOR = ("Assembly of Estates", "Vorland")
HEADING_FORMS = [
    "{last}, {first}, 1841-1907.",
    "{last}, {first}.",
    "{last}, {first[0]}. ({first}), 1841-",
    "[{last}, {first}] [from old catalog]",
    "{last}, {first} Ulm, b. ca. 1790",
    "{last}e, {first}",
    "{last}, 1841-1907, author.",
]
NAME_FORMS = [
    "{first} {last}",
    " {last},\t{first} ",
    "{first[0]}. {last}",
    "{first}{last}",
    "{first} {last}x",
    "Ola Ness and {first} “Bo” {last}; {first} {last}",
    "{first} {last}, Jr.",
]
TITLE_TEMPLATES = [
    "{}",
    "{}",
    "{}.",
    " {} ",
    "The {}",
    "{} : a tale / by a lady",
    "{}; or, C++ for $5",
]
EDGE_CASE_AUTHORS = [
    None,
    None,
    "",
    " ",
    ";",
    "(anon)",
    "J. K.",
    "20th Century Club",
    "Orvé, Tal-Ek d'",
    "Smith, , John",
]
EDGE_CASE_TITLES = [
    *(
        None,
        "",
        " \t",
        "...",
        "\u00a0",
        "+",
        "a+b",
        "C++",
        "Poems",
        "Poems.",
        "Collected poems",
        "ΟΔΟΣ İ",
    ),
    *(
        "ﬁrst Acme™",
        "tab\tinside",
        'a "quoted" back\\slash\\',
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
    ),
    *("𠀋𠀌 😀 ナトーハ", "#1, hash", "\x01 control", "word " * 80 + "end"),
]
# Dump lines for a work that is not in the catalog, with different quoting variants in the last field.
EDGE_CASE_LINES = [
    f"new.{n}" + "\t" * 11 + "Salt roads" + "\t" * 14 + author
    for n, author in enumerate(
        ['"', '""', '"Ness, Ola"  ', '"Ness"  Ola', '"Ness, Ola'] * 2
    )
]


def write(folder, tables):
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(","))
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )


def build_sample_tables(seed=7):
    generator = _SampleDataGenerator(seed)
    catalog = [
        generator.volume(f"lib.{generator.rng.randrange(400)}") for _ in range(260)
    ]
    catalog += [
        dict(generator.volume(f"odd.{n}"), title=title)
        for n, title in enumerate(EDGE_CASE_TITLES * 2)
    ]
    catalog += [catalog[0]] * 30 + [
        dict(catalog[0], volume_id=f"copy.{n}") for n in range(30)
    ]
    catalog += [{"volume_id": "bare.1"}, {"volume_id": catalog[1]["volume_id"]}]

    changed_volumes = [
        generator.volume(f"lib.{generator.rng.randrange(370, 430)}") for _ in range(90)
    ]
    updates = [
        dict(row, update_id=n, changed_at=generator.time())
        for n, row in enumerate(changed_volumes)
    ]

    raw_requests = [generator.request() for _ in range(90)] + [
        {"title": title} for title in EDGE_CASE_TITLES
    ]
    raw_requests += raw_requests[:3] * 4
    requests = [
        dict(row, request_id=3 * n - 20, submitted_at=generator.time())
        for n, row in enumerate(raw_requests)
    ]

    pairs = [
        generator.pair(n, generator.rng.choice(requests), catalog) for n in range(500)
    ]
    return {
        "catalog_volumes": catalog,
        "catalog_updates": updates + updates[::7],
        "catalog_lines": generator.archive(
            "\t".join(CATALOG_COLUMNS),
            [*map(generator.dump_line, catalog[:150]), *EDGE_CASE_LINES],
        ),
        "requests": requests,
        "request_lines": generator.archive(
            "Writer(s),Work,List,Ref. note", map(generator.request_line, requests)
        ),
        "reading_list": [
            dict(row, entry_id=n) for n, row in enumerate(raw_requests[50:])
        ],
        "candidate_pairs": pairs,
        "pair_reviews": [
            generator.review(n, generator.rng.choice(pairs)) for n in range(400)
        ],
    }


class _SampleDataGenerator:
    def __init__(self, seed):
        self.rng = random.Random(seed)
        authors = [(self.word().title(), self.word().title()) for _ in range(12)]
        self.works = [
            (
                self.sometimes(1 / 3, [CORPORATE_AUTHOR], self.rng.choice(authors)),
                self.title(),
            )
            for _ in range(60)
        ]

    def sometimes(self, probability, alternatives, default):
        return (
            self.rng.choice(alternatives)
            if self.rng.random() < probability
            else default
        )

    def word(self):
        return "".join(self.rng.choices(SYLLABLES, k=self.rng.randint(2, 3)))

    def title(self):
        return " ".join(self.word() for _ in range(self.rng.randint(1, 5))).capitalize()

    def time(self):
        jitter = timedelta(microseconds=self.rng.choice([0, 0, 1, -1]))
        return START + timedelta(days=10 * self.rng.randrange(9)) + jitter

    def numbers(self):
        valid_ids = ",".join(
            str(self.rng.randrange(900)) for _ in range(self.rng.randint(1, 2))
        )
        return self.sometimes(
            0.4, [None, None, "", "7, 7,7,", " unknown", "Unknown"], valid_ids
        )

    def volume(self, volume_id):
        choice = self.rng.choice
        work = self.rng.randrange(50)
        (first, last), title = self.works[work]
        return {
            "work": work,
            "volume_id": volume_id,
            "title": choice(TITLE_TEMPLATES).format(title),
            "author": self.sometimes(
                0.12,
                EDGE_CASE_AUTHORS,
                choice(HEADING_FORMS).format(first=first, last=last),
            ),
            "access": choice(["allow", "allow", "deny", "Allow", "allow ", None]),
            "bib_key": self.sometimes(0.1, [None, ""], f"{self.rng.randrange(300):04}"),
            "source": self.sometimes(
                0.1, [None, "", "é"], f"S{self.rng.randrange(25)}"
            ),
            "oclc_num": self.numbers(),
            "isbn": choice(
                [None, f"{work:09}X", f"979{work:010} (pbk.),{work + 1:09}x"]
            ),
            "issn": self.sometimes(0.9, [None], self.numbers()),
            "lccn": self.numbers(),
            "imprint": choice([None, "Łódź : Œuvre², 1901"]),
            "rights_timestamp": self.sometimes(0.2, [None], self.time()),
            "us_gov_doc_flag": choice([0, 1, None]),
            "rights_date_used": choice(
                ["1901", "1909", "1850", "0001", "9999", "19uu", "1901\n", "١٩٠١", None]
            ),
            "lang": choice(["eng", "ENG", "rus", "und", "", None]),
        }

    def request(self):
        choice = self.rng.choice
        work = self.rng.randrange(10, 60)
        (first, last), title = self.works[work]
        misspelled_title = "".join(
            self.sometimes(0.2, ["", "x", f"{letter}y"], letter) for letter in title
        )
        return {
            "work": work,
            "author": self.sometimes(
                0.2,
                EDGE_CASE_AUTHORS,
                choice(NAME_FORMS).format(first=first, last=last),
            ),
            "title": choice(
                [
                    title,
                    title.upper(),
                    misspelled_title,
                    " ".join(title.split()[::-1]),
                    choice(EDGE_CASE_TITLES),
                ]
            ),
            "list_name": choice(["thesis", " thesis\t", "Thesis", "course", "", None]),
            "isbn": choice([None, "", "12", f"ISBN 979-{work:010}", f"{work:09}-x"]),
            "note": choice([None, "", 'see "also", v.2', "two\nlines"]),
        }

    def pair(self, pair_id, request, catalog):
        matching_volumes = [
            row for row in catalog if row.get("work") == request.get("work", -1)
        ]
        volume = self.sometimes(
            0.4, matching_volumes or catalog, self.rng.choice(catalog)
        )
        return {
            "is_match": volume in matching_volumes,
            "pair_id": pair_id,
            "request_id": request["request_id"],
            "volume_id": volume["volume_id"],
            **{
                f"request_{column}": request.get(column)
                for column in ("author", "title")
            },
            **{
                f"volume_{column}": volume.get(column) for column in ("author", "title")
            },
        }

    def review(self, review_id, pair):
        true_label = "match" if pair["is_match"] else "nonmatch"
        return {
            "review_id": review_id,
            "pair_id": self.sometimes(0.02, [-1], pair["pair_id"]),
            "verdict": self.sometimes(
                0.2, ["match", "nonmatch", "unsure", "Match", None], true_label
            ),
            "reviewed_at": self.time(),
        }

    def dump_line(self, row):
        malformed_timestamps = [
            "",
            "2020-02-30 00:00:00",
            "2020-1-2 3:04:05",
            "2020-01-02 24:00:00",
            "2020-01-02",
            "soon",
        ]
        fields = {
            **row,
            "volume_id": self.sometimes(0.05, [""], row["volume_id"]),
            "title": self.sometimes(
                0.2, ['"{}"', '"A" {}', '"{}', '"{}\\"', '"\\\\{}"'], "{}"
            ).format(row["title"]),
            "rights_timestamp": self.sometimes(
                0.2, malformed_timestamps, f"{self.time():%Y-%m-%d %H:%M:%S}"
            ),
            "us_gov_doc_flag": self.sometimes(
                0.2, ["", "+1", "-0", "1.0", " 1", "2147483648", "١", "no"], "0"
            ),
            "rights_date_used": "1901",
        }
        line = "\t".join(fields.get(name) or "" for name in CATALOG_COLUMNS)
        return self.sometimes(
            0.1, [line + "\textra", line.rsplit("\t", 13)[0], "lone"], line
        )

    def request_line(self, row):
        def format_field(name):
            text = " ".join((row.get(name) or "").splitlines())
            is_unquoted = "," not in text and self.rng.random() < 0.7
            return text if is_unquoted else '"' + text.replace('"', '""') + '"'

        line = ",".join(map(format_field, ("author", "title", "list_name")))
        return line + self.rng.choice(
            ["", "," + format_field("note"), ',"open, ended', ',6" tall,extra']
        )

    def archive(self, header, lines):
        file_names = ["a.tsv", "_hidden 100%.gz", "é=1.txt", "目録" * 41 + ".tsv"]
        rows = [
            (file_names[0], " \t"),
            *((name, header) for name in [*file_names, "header only"]),
            ("blank", ""),
        ]
        rows += [
            (self.rng.choice(file_names), self.sometimes(0.05, ["", " \t"], line))
            for line in lines
        ]
        return [
            {"line_id": 5 * n, "file_name": name, "raw_line": line}
            for n, (name, line) in enumerate(rows)
        ][::-1]
