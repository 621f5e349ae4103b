"""Test author identity resolution against synthetic data and librarian-reviewed labels."""

import random
from itertools import combinations
from statistics import fmean

import pyarrow.parquet as pq

from shelfmark.analysis.identities import resolve_author_identities
from shelfmark.jobs.catalog import author_identity_resolution
from shelfmark.plans.literals import small_table


def resolve_person_ids(spark, rows):
    catalog = small_table(
        spark, rows, "author string, title string, lang string"
    ).selectExpr("*", "'v' AS volume_id")
    return {
        row.author: row.person_id
        for row in resolve_author_identities(catalog).collect()
    }


def test_separates_namesakes_and_merges_name_variants(spark):
    # Synthetic catalog rows (heading, title, language), keyed by expected person ID.
    rows_by_person = {
        "tal ek orve (1702-1771)": [
            ("Orvé, Tal Ek, 1702-1771.", "Salt roads", "fre"),
            ("Orvé, T. E. (Tal Ek), 1702-1771, author.", "Winter letters", "fre"),
            ("Orvé, Tal E.", "Salt roads : a tale", None),
            ("Orvé, Tal, d. 1771.", "Poems", "eng"),
            ("Orvée, Tal Ek, b. ca. 1702", None, None),
            ("Orvé, fl. 1730", "Winter letters / by T. Orvé", "und"),
        ],
        "tal ek orve (1931-)": [
            ("Orvé, Tal Ek, 1931-", "Machine looms", "rus"),
            ("Orvé, Tal Ek, d. 2001", "Machine looms", None),
            ("[Orvé, Tal Ek] 1931-", None, None),
            ("Orvé, Tal Ek. [from old catalog]", "Machine looms", "RUS"),
        ],
        "14th radioactive ores board": [
            ("14th Radioactive Ores Board.", "Poems", "fre")
        ],
        "tal ulm orve": [("Orvé, Tal Ulm", "Poems", "fre")],
    }
    rows = [row for group in rows_by_person.values() for row in group] + [
        (None, "Poems", "fre"),
        ("...", None, None),
    ]
    assert resolve_person_ids(spark, rows) == {
        row[0]: person_id
        for person_id, group in rows_by_person.items()
        for row in group
    }


def test_death_year_matches_birth_year_only_with_shared_title(spark):
    rows = [
        ("Ness, Ola, 1850-1920", "Salt roads", "nor"),
        ("Ness, Ola, d. 1850", "Winter letters", "nor"),
    ]
    rows += [
        ("Berg, Una, 1850-1920", "Machine looms", "nor"),
        ("Berg, Una, d. 1850", "Machine looms", "fre"),
    ]
    person_ids = resolve_person_ids(spark, rows)
    assert (
        person_ids[rows[0][0]] != person_ids[rows[1][0]]
        and person_ids[rows[2][0]] == person_ids[rows[3][0]]
    )


def test_partially_dated_heading_does_not_merge_conflicting_identities(spark):
    headings = ["Orve, Tal, d. 1790", "Orve, Tal, 1702-", "Orve, Tal, 1702-1771"]
    headings += ["Berg, Una, d. 1890", "Berg, Una, 1820-", "Berg, Una, d. 1871"]
    person_ids = resolve_person_ids(
        spark, [(heading, f"Letters of {heading[:4]}", None) for heading in headings]
    )
    assert person_ids[headings[0]] != person_ids[headings[1]] == person_ids[headings[2]]
    assert person_ids[headings[3]] != person_ids[headings[5]]


def test_precision_and_recall_on_synthetic_namesakes(spark):
    rng, rows, ground_truth = random.Random(1), [], {}

    def random_word():
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(4)
        ).title()

    # Three people share each name, and each one's birth year is the previous one's death year.
    for last, first in [(random_word(), random_word()) for _ in range(60)]:
        birth = rng.randrange(1700, 1720)
        for person_index in range(3):
            death, titles = birth + rng.randrange(40, 90), [
                f"{random_word()} of {random_word()}" for _ in range(2)
            ]
            canonical = f"{last}, {first}, {birth}-{death}."
            undated = [f"{last}, {first}", f"{last}, {first[0]}.", f"{last}"][
                person_index
            ]
            variants = [
                f"{last}, {first}, {birth}-",
                f"{last}, {first[0]}., d. {death}",
                f"{last}h, {first}, {birth}-",
            ]
            rows += [(canonical, title, "eng") for title in titles] + [
                (undated, titles[0], "eng")
            ]
            rows += [
                (variant, rng.choice([*titles, "Poems"]), rng.choice(["eng", None]))
                for variant in variants
            ]
            ground_truth.update(
                dict.fromkeys([canonical, undated, *variants], canonical)
            )
            birth = death
    person_ids = resolve_person_ids(spark, rows)
    pairs = [
        (person_ids[a] == person_ids[b], ground_truth[a] == ground_truth[b])
        for a, b in combinations(ground_truth, 2)
    ]
    assert fmean(actual for predicted, actual in pairs if predicted) >= 0.99
    assert fmean(predicted for predicted, actual in pairs if actual) >= 0.95


def test_precision_and_recall_on_reviewed_ambiguous_pairs(spark, shared):
    person_ids = {
        row.author: row.person_id
        for row in author_identity_resolution(spark, shared.folder).collect()
    }
    pairs = [
        (
            person_ids[review["author_a"]] == person_ids[review["author_b"]],
            review["verdict"] == "same",
        )
        for review in pq.read_table(
            f"{shared.folder}/heading_reviews.parquet"
        ).to_pylist()
        if review["verdict"] in ("same", "different")
        and {review["author_a"], review["author_b"]} <= person_ids.keys()
    ]
    assert len(pairs) > 200
    assert fmean(actual for predicted, actual in pairs if predicted) >= 0.85
    assert fmean(predicted for predicted, actual in pairs if actual) >= 0.75
