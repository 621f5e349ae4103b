"""Tests for the normalization and matching rules, including counterintuitive edge cases."""

import random

import pytest
from pyspark.sql.functions import col

from shelfmark.functions import keys, similarity
from shelfmark.functions.text import digest, lower, normalize_ascii
from shelfmark.plans.literals import small_table
from tests.compare import assert_same_rows
from tests.model import rules

TITLE_KEY_CASES = [
    (
        "The Adventures of Tom Sawyer / by Mark Twain.",
        "the adventures of tom sawyer by mark twain",
    ),
    ("  Les Misérables  ", "les miserables"),
    ("Moby-Dick; or, The Whale", "moby dick or the whale"),
    ("War—and Peace", "warand peace"),
    ("Pride & Prejudice", "pride prejudice"),
    ("C++ for $5", "c++ for $5"),
    ("Straße Øst Łódź", "straße øst łodz"),
    ("ﬁrst Acme™", "first acmeTM"),
    ("\ta\tb\n", "a\tb"),
    ("a\\Eb", "aeb"),
    ("...", ""),
    ("\u00a0", ""),
    ("   ", None),
    (None, None),
]

CATALOG_AUTHOR_KEY_CASES = [
    ("Twain, Mark, 1835-1910.", "mark twain"),
    ("Eliot, T. S. (Thomas Stearns), 1888-1965.", "t s eliot"),
    ("Brontë, Charlotte, 1816-1855,", "charlotte bronte"),
    ("Smith, b. ca. 1750", "smith"),
    ("Homer, active 8th century B.C.", "homer"),
    ("Doe, Jane. [from old catalog]", "jane doe"),
    ("[Defoe, Daniel]", "daniel defoe"),
    ("Alembert, Jean d', 1717-1783.", "jean dalembert"),
    ("Sartre, Jean-Paul", "jean paul sartre"),
    ("King, Martin Luther, Jr., 1929-1968.", "martin luther king"),
    ("Smith,,John", "john smith"),
    ("Smith, , John", "smith"),
    ("Voltaire, 1694-1778, author.", "1694 1778 voltaire"),
    ("Smith, fl. 1600", "fl smith"),
    ("Interactive Media Group", "inter"),
    ("20th Century Club", None),
    ("", None),
    (None, None),
]

REQUEST_NAME_KEY_CASES = [
    ("Mark Twain", ["mark twain"]),
    ("Twain, Mark and Warner, Charles Dudley", ["mark twain", "charles dudley warner"]),
    ("George Sand; Ayn Rand", ["george sand", "ayn rand"]),
    ("Strunk AND White", ["strunk and white"]),
    ("Strunk & White", ["strunk white"]),
    ('Samuel "Mark" Clemens', ["samuel clemens"]),
    ("Samuel “Mark” Clemens", ["samuel clemens"]),
    ("Ann (x) Beth (y) Cole", ["ann cole"]),
    ("Martin Luther King, Jr.", ["jr martin luther king"]),
    ("Ann Lee, Bob Ray, and Cy Fox", ["bob ray ann lee", "cy fox"]),
    ("Jo Lee (editor and translator)", ["jo lee editor", "translator"]),
    ("Voltaire, 1694-1778", ["1694 1778 voltaire"]),
    ("Acme™", ["acmetm"]),
    ("(anon)", [""]),
    (";", []),
    ("", []),
    (None, []),
]

# Each case: (left key, right key, matches without fuzzy matching, matches with fuzzy matching).
AUTHOR_MATCH_CASES = [
    ("mark twain", "mark twain", True, True),
    ("twain mark", "mark twain", True, True),
    ("charles dudley warner", "charles warner", True, True),
    ("t s eliot", "george eliot", True, True),
    ("ts eliot", "thomas stearns eliot", False, False),
    ("fyodor dostoyevsky", "fedor dostoevsky", False, True),
    ("john smith", "joan smith", False, True),
    ("john smith", "jane smith", False, False),
    ("de la mare", "delamare", False, True),
    ("j k", "j k", True, True),
    ("j k", "a b", False, False),
    ("mark twain", "", False, False),
]

# Each case: (left key, right key, threshold, expected match).
TITLE_MATCH_CASES = [
    ("the adventures of tom sawyer", "tom sawyer", 1.0, True),
    ("poems", "collected poems of a sailor", 0.7, True),
    ("emmanuel kant", "emma", 1.0, True),
    ("the emmanuel story", "emma", 0.7, False),
    ("huckleberry finn a novel", "huckelberry finn", 0.7, True),
    ("the huckleberry finn", "huckelberry finn", 0.7, False),
    ("abcdefghij", "abcdefgxyz", 0.7, True),
    ("abcdefghij", "abcdefwxyz", 0.7, False),
    ("abcde", "abcdx", 0.8, True),
    ("abc def", "xabc", 0.75, True),
    ("anything", "", 0.7, True),
    ("", "anything", 0.7, True),
    ("", "", 0.7, False),
    ("learning c++ today", "c++", 0.7, False),
    ("война и мир", "мир", 0.7, True),
    ("anything", None, 0.7, False),
    ("a+b", "+", 0.7, True),
    ("a + b", "+", 0.7, False),
    ("x𠀋 y", "𠀋", 0.7, False),
    ("aaaaaaaaaaaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaaaaabbbbbbbb", 0.68, True),
]


def assert_normalizes(spark, cases, spark_fn, reference_fn):
    input_df = small_table(spark, [case[:1] for case in cases], "text string")
    assert_same_rows(input_df.select("text", spark_fn("text")), cases)
    assert_same_rows([(text, reference_fn(text)) for text, _ in cases], cases)


def test_title_keys(spark):
    assert_normalizes(spark, TITLE_KEY_CASES, keys.title_key, rules.title_key)


def test_catalog_author_keys(spark):
    assert_normalizes(
        spark, CATALOG_AUTHOR_KEY_CASES, keys.catalog_author_key, rules.author_key
    )


def test_request_name_keys(spark):
    assert_normalizes(
        spark, REQUEST_NAME_KEY_CASES, keys.request_name_keys, rules.name_keys
    )


def test_keys_match_reference_model_on_random_input(spark):
    # Synthetic fragments that each trigger a normalization step.
    fragments = [
        *"abdİΣжé\u0301ßﬁ™⑴𠀋_+-–'.,,;()[]\"“”  \t\x01\u00a0",
        "and",
        "19",
        "ca.",
        "active",
        keys.CATALOG_NOTE,
    ]
    rng = random.Random(3)
    texts = {
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    }
    normalized_df = small_table(spark, list(zip(texts)), "text string").select(
        "text",
        keys.title_key("text"),
        keys.request_title_key("text"),
        keys.to_forename_first(keys.clean_heading("text")),
        keys.catalog_author_key("text"),
        keys.request_name_keys("text"),
    )
    expected = [
        (
            text,
            rules.title_key(text),
            rules.title_key(rules.tidy(text)),
            rules.reorder_name(rules.clean_heading(text)),
            rules.author_key(text),
            rules.name_keys(text),
        )
        for text in texts
    ]
    assert_same_rows(normalized_df, expected)


def test_normalize_ascii_matches_general_rules_for_all_ascii_characters(spark):
    texts = [f"a{chr(code)}b" for code in range(128)]
    normalized_df = small_table(spark, list(zip(texts)), "text string").select(
        "text", normalize_ascii("text")
    )
    assert_same_rows(normalized_df, [(text, rules.title_key(text)) for text in texts])


@pytest.mark.parametrize("language", ["tr-TR", "az", "lt"])
def test_keys_are_independent_of_jvm_locale(spark, language):
    texts = [
        "THE ILIAD",
        "ILIADÉ",
        "İZMİR",
        "I\u0307 I\u0301 J\u0301 Į\u0301 ÌÍĨ",
        "İΣ ΟΔΟΣ",
    ]
    columns = (
        keys.title_key("text"),
        keys.catalog_author_key("text"),
        keys.request_name_keys("text"),
        lower("text"),
    )
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag(language))
    try:
        actual = (
            small_table(spark, list(zip(texts)), "text string")
            .select(*columns)
            .collect()
        )
    finally:
        locale.setDefault(original_locale)
    assert_same_rows(
        actual,
        [
            (rules.title_key(t), rules.author_key(t), rules.name_keys(t), t.lower())
            for t in texts
        ],
    )


def test_title_matching_is_symmetric(spark):
    pairs_df = small_table(
        spark,
        [case[:3] for case in TITLE_MATCH_CASES],
        "a string, b string, threshold double",
    )
    for column_order in ("ab", "ba"):
        is_match = similarity.meets_threshold(
            similarity.title_score(*column_order), col("threshold")
        )
        assert_same_rows(pairs_df.select("*", is_match), TITLE_MATCH_CASES)


def test_digest_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "null"), (None, None)]
    assert small_table(spark, rows, "x string, y string").select(
        digest("x", "y")
    ).distinct().count() == len(rows)


def test_bare_name_drops_initials_or_falls_back_to_input(spark):
    rng = random.Random(4)
    names = {
        "".join(rng.choices("abж𠀋\t\n   ", k=rng.randrange(9))) for _ in range(3000)
    }
    expected = [
        (name, " ".join(token for token in name.split(" ") if len(token) > 1) or name)
        for name in names
    ]
    names_df = small_table(spark, list(zip([*names, None])), "name string")
    assert_same_rows(
        names_df.select("name", similarity.bare_name("name")), [*expected, (None, None)]
    )
