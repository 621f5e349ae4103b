import random

from shelfmark.llm import queries
from shelfmark.llm.quality import LINE_RULES, clean_lines
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    random_words,
    shared_data_dir,
    read_shared_rows,
    with_edge_case_rows,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
PARAGRAPH = " ".join(f"word{i}" for i in range(60)) + "."

# Synthetic web page lines, each mapped to the rule it violates (None if it passes).
LINES = {
    "Home | Products | About | Contact": "navigation",
    "Start » Books » Poetry.": "navigation",
    " [Read more...] ": "navigation",
    "12 comments": "navigation",
    "© 2020 Nobody. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "A heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "Odd*** marks### every$$$ where.": "punctuation",
    'She asked: "Is x > y?" \r': None,
    "これは文です。": None,
    "  ": None,
    f"{PARAGRAPH.replace('word', 'other')} Then it breaks off in the": None,
    f"Tags. {' '.join(f'tag{i}' for i in range(35))}": "punctuation",
    f"They argued about the privacy policy {PARAGRAPH.replace('word', 'other')}": None,
}


def test_metrics_match_brute_force(spark):
    rng = random.Random(6)
    texts = [
        "".join(
            word + rng.choice([" ", " ", "\n", "#\n\n", "\r\n"])
            for word in random_words(rng, size, vocab_size)
        )
        for size in (2, 3, 4, 6, 49, 50, 51, 300)
        for vocab_size in (2, 4, 12, 3000)
    ]
    half_repeated = [f"a{i}" for i in range(15)] * 2 + [f"b{i}" for i in range(30)]
    rows = with_edge_case_rows(
        [
            *texts,
            " ".join(random_words(rng, 100_000)),
            " ".join(half_repeated),
            " ".join(half_repeated[:-1]),
        ]
    )
    expected = [(doc_id, *brute_force.text_metrics(text)) for doc_id, text in rows]
    result = clean_lines(documents(spark, rows))
    assert_same_rows(result.select(METRIC_COLUMNS), expected)
    assert result.where("kept AND base_failed").isEmpty()


def test_each_rule_removes_violating_lines(spark):
    rows = [(i, f"{PARAGRAPH}\n{line}") for i, line in enumerate(LINES)]
    for row, rule in zip(
        sorted(clean_lines(documents(spark, rows)).collect()),
        LINES.values(),
        strict=True,
    ):
        assert [name for name in LINE_RULES if row[f"n_{name}_lines"]] == (
            [rule] if rule else []
        ), row.text
        assert row.clean_text == (PARAGRAPH if rule else row.text) and row.kept


def test_rejects_document_when_removed_fraction_exceeds_threshold(spark):
    valid_line = PARAGRAPH.rjust(600, "x")
    result = clean_lines(
        documents(
            spark,
            [
                (1, f"{valid_line}\n{'y' * 400}"),
                (2, f"{valid_line}\n{'y' * 401}"),
                (3, None),
            ],
        )
    )
    expected = [
        (1, 0.4, True, valid_line),
        (2, 401 / 1001, False, valid_line),
        (3, 0.0, False, ""),
    ]
    assert_same_rows(
        result.select("doc_id", "lost_share", "kept", "clean_text"), expected
    )


def test_filter_plan_has_no_python_udf_shuffle_or_recomputation(spark, capsys):
    clean_lines(queries.read_table(spark, shared_data_dir(), "documents")).where(
        "kept"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("xxhash64") == plan.count("concat_ws") == 1


def test_query_matches_brute_force_metrics_and_quality_labels(spark):
    result = (
        queries.line_quality_rules(spark, shared_data_dir())
        .select(*METRIC_COLUMNS, "kept")
        .collect()
    )
    expected = [
        (i, *brute_force.text_metrics(text))
        for i, text in read_shared_rows("documents", "doc_id", "text")
    ]
    assert_same_rows([row[:-1] for row in result], expected)
    labels = dict(read_shared_rows("labels", "doc_id", "quality"))
    agreement = [
        row.kept == labels[row.doc_id]
        for row in result
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(agreement) >= 0.99 * len(agreement)


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about ten pairs collide on the hash bits of their tags.
    distinct_words = " ".join(f"w{i}" for i in range(420_000))
    result = clean_lines(
        documents(spark, [(1, distinct_words), (2, f"{distinct_words} w7 w8 w9 w10")])
    )
    assert_same_rows(result.select("doc_id", "n_repeat_words"), [(1, 0), (2, 8)])
