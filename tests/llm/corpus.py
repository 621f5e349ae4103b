"""Small test corpora. All texts are synthetic."""

import os
import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from shelfmark.llm.queries import reference_sql
from shelfmark.plans.literals import small_table

SCHEMA = "doc_id long, text string"

# Names that collide with output or intermediate columns, plus names that require quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "words",
        "lines",
        "node",
        "root",
        "group",
        "id",
        "text_hash",
        "start",
        "spans",
        "prefix",
        "tag",
        "place",
    ),
    *(
        "lot",
        "number",
        "tail",
        "count",
        "ids",
        "score",
        "KEPT",
        "n_words",
        "shard",
        "license",
        "notices",
        "clean_text",
    ),
    *("kept_text", "component_id", "a.b", "a `b`"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "Two WORDS",
    "  padded \t with\r\nall\x0bkinds\x0cof  space ",
    "no break and\x1cother\x85spaces stay in a word",
    "Ünïcödé ÀÉ 日本語のテキスト 🙂🙂 é \x00 \U000e0041",
    "<s> </s> <unk> <|endoftext|> <|ENDOFTEXT|> ▁ ▁▁marks",
    "x" * 3000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return [word.encode().lower().decode() for word in split_words(text)]


def random_words(rng: random.Random, n_words: int, vocabulary: int = 3000) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a near-duplicate with random word substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return words


def with_edge_case_rows(texts):
    """Assign IDs to the texts and append edge-case texts, a duplicate row, and duplicate, negative and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, texts[2]),
        (-5, texts[3]),
        (None, texts[4]),
        (None, "an orphan"),
        (None, None),
    ]


def documents(spark, rows, partitions=3):
    return small_table(spark, rows, SCHEMA).repartition(partitions)


def shared_data_dir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_shared_rows(table_name, *columns, scale="sf0.01"):
    table = pq.read_table(f"{shared_data_dir(scale)}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def reference_sql_rows(query):
    """Run a query's reference SQL on the shared tables in DuckDB and return the rows."""
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{shared_data_dir()}/{table_name}.parquet'"
            )
        return conn.execute(reference_sql(query)).fetchall()


def with_clashing_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))
