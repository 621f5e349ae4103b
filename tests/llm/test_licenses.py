import random
import textwrap
from itertools import combinations, pairwise

import pytest

from shelfmark.llm import queries
from shelfmark.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    UNKNOWN_LICENSE,
    build_standard_templates,
)
from shelfmark.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    random_words,
    shared_data_dir,
    read_shared_rows,
    with_edge_case_rows,
)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def dice(left_words, right_words):
    a = set(pairwise(left_words))
    b = set(pairwise(right_words))
    return 2 * len(a & b) / (len(a) + len(b))


def test_detects_every_template_in_wrapped_comment(spark):
    templates = build_standard_templates()
    filler = " ".join(random_words(random.Random(11), 60))
    comments = (
        textwrap.fill(template.upper(), 40, subsequent_indent=" * ")
        for _, template in templates
    )
    rows = [
        (i, f"{filler}\n/* {comment} */\n{filler}")
        for i, comment in enumerate(comments)
    ]
    result = scan_licenses(documents(spark, rows)).select("doc_id", "licenses", "dice")
    assert_same_rows(
        result, [(i, [name], 1.0) for i, (name, _) in enumerate(templates)]
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_size_bounds_cause_no_false_negatives(spark, min_dice):
    rng = random.Random(12)
    templates = [
        (f"L{size}", " ".join(rng.choices("abcdefg", k=size))) for size in (5, 9, 14)
    ]
    texts = [rng.choices("abcdefghij", k=rng.randrange(12)) for _ in range(150)]
    texts += [
        [w if rng.random() < 0.8 else "x" for w in rng.choice(templates)[1].split()]
        + text
        for text in texts
    ]
    result = scan_licenses(
        documents(spark, list(enumerate(map(" ".join, texts)))), templates, min_dice
    ).collect()
    for row in result:
        words = texts[row.doc_id]
        spans = [
            [],
            *(
                words[start:end]
                for start, end in combinations(range(len(words) + 1), 2)
            ),
        ]
        best_dice = max(
            dice(span, template.split()) for span in spans for _, template in templates
        )
        assert bool(row.notices) == (best_dice >= min_dice)
        for notice in row.notices:
            assert (
                min_dice
                <= notice.dice
                == dice(notice.text.split(), dict(templates)[notice.license].split())
            )
    assert 20 < sum(bool(row.notices) for row in result) < 280


def test_handles_edited_multiple_trailing_and_missing_notices(spark):
    edited_mit = (
        dict(build_standard_templates())["MIT"]
        .replace("this software", "this work")
        .replace('"Software"', "“Work”")
    )
    cases = {
        "Distributed under the MIT licence": ["MIT"],
        f"© 2020 Nobody. {edited_mit}": ["MIT"],
        " ".join(random_words(random.Random(13), 400_000))
        + " ".join(["", *NOTICES]): sorted(NOTICES.values()),
        "The bar is licensed under the law of the land, and all seats are reserved.": [],
        "She studied at MIT and has a license to drive.": [],
    }
    rows = with_edge_case_rows(list(cases))
    result = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "licenses", "license IS NULL", "dice IS NULL"
    )
    assert_same_rows(
        result,
        [(i, cases.get(text, []), *[not cases.get(text)] * 2) for i, text in rows],
    )


def test_does_not_misclassify_similar_licenses(spark):
    bsd = dict(build_standard_templates())["BSD-3-Clause"]
    numbered_bsd = (
        bsd.replace("met:", "met: 1.")
        .replace("disclaimer.", "disclaimer. 2.")
        .replace("Neither", "3. Neither")
    )
    cases = {
        "SPDX-License-Identifier: LicenseRef-Proprietary": UNKNOWN_LICENSE,
        "SPDX-License-Identifier: Zlib": UNKNOWN_LICENSE,
        "Licensed under the Apache License, Version 1.0": UNKNOWN_LICENSE,
        "Licensed under CC BY-SA 1.0": UNKNOWN_LICENSE,
        "Licensed under the GNU Lesser General Public License": UNKNOWN_LICENSE,
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "Licensed under CC BY-NC-SA 2.5": "CC-BY-NC-SA-2.5",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 License": "CC-BY-NC-ND-3.0",
        "Licensed under the MIT-0 License": "MIT-0",
        numbered_bsd: "BSD-3-Clause",
    }
    result = scan_licenses(documents(spark, list(enumerate(cases)))).select(
        "text", "licenses"
    )
    assert_same_rows(result, [(text, [name]) for text, name in cases.items()])


def test_query_finds_all_notices_without_false_positives(spark):
    expected = [
        (doc_id, sorted(name for notice, name in NOTICES.items() if notice in text))
        for doc_id, text in read_shared_rows("documents", "doc_id", "text")
    ]
    assert_same_rows(
        queries.license_scan(spark, shared_data_dir()).select("doc_id", "licenses"),
        expected,
    )
