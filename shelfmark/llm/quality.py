"""Line-level quality filtering in pure Spark SQL, without a shuffle.

Each line is checked against punctuation, navigation and boilerplate rules, in the spirit of Raffel et al.
(2020) and Penedo et al. (2023). Failing lines are removed, and a document that loses too much of its
text that way is rejected as a whole.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfmark.llm.frames import unnest_columns, nest_columns
from shelfmark.llm.words import WORD_PATTERN

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>!?=~^_]{2,}"
_SENTENCE_END = r"""[.!?:;…。！？؟।]["'”’»)\]」]*\z"""
_SENTENCE_BREAK = r"""[.!?]["'”’»)\]]*\s|[。！？؟।]"""
_MENU_SEPARATOR = r" [|>»›•·]\s"
_REPEAT_NGRAM_SIZE = 3
# An n-gram's tag packs its position into these bits and its hash into the remaining bits.
_POSITION_MASK = 2**31 - 1

# Link and button labels, matched against the whole line.
_LINK_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "sign in",
    "sign up",
    "log in",
    "log out",
    "share",
    "print",
    "about us",
    "contact us",
    "add to cart",
    r"page \d+ of \d+",
    r"\d+ (?:likes|shares|comments|views)",
)
# Phrases that identify a short line as a site's legal or technical notice.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "subscribe to our newsletter",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Attributes:
        min_words: Minimum word count; shorter documents are rejected.
        max_repeat_percent: Maximum percentage of a document's words that may be in repeated trigrams.
        max_noise_share: Maximum symbol runs, such as ``***`` or ``!!``, per word in a line with several of them.
        max_separator_share: Maximum menu separators per word in a line with several of them.
        max_notice_chars: Maximum length of a notice. A longer line counts as prose even if it contains a
            boilerplate phrase, and may end mid-sentence if its second half has a sentence boundary.
        max_lost_share: Maximum fraction of its line characters that a document may lose and still be kept.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_noise_share: float = 0.3
    max_separator_share: float = 0.15
    max_notice_chars: int = 160
    max_lost_share: float = 0.4


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove low-quality lines from each document and flag whether the document should be kept.

    Adds metrics computed on the input text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` and ``base_failed`` (too short or
    too repetitive). Also adds the filter results: ``clean_text``, ``n_<rule>_lines`` for each of
    ``LINE_RULES`` (a line counts only toward the first rule it fails), ``lost_share`` and ``kept``.

    A null or empty text has counts of zero and an empty ``clean_text``, and is not kept. Blank lines
    pass every rule. A value exactly at a threshold passes. Rows are evaluated independently, so ids may
    be null or duplicated, and the cost is O(n log n) in the length of a text.
    """
    df = nest_columns(documents, text=coalesce("text", lit("")))
    df = df.withColumns({"words": _words(col("text")), "lines": split("text", "\n")})
    df = _with_repeat_starts(df).withColumns(
        {
            "filled": F.filter("lines", lambda line: line.rlike(WORD_PATTERN)),
            "judged": transform(
                "lines",
                lambda line: struct(
                    line.alias("line"), _first_failed_rule(line, rules)
                ),
            ),
        }
    )
    metrics = _text_metric_columns() | _line_filter_columns()
    # The generator blocks predicate pushdown, which would re-evaluate all the expressions above in a later filter.
    df = df.select(
        "row",
        inline(
            array(struct(*(column.alias(name) for name, column in metrics.items())))
        ),
    )
    df = df.withColumn(
        "base_failed",
        expr(
            f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
        ),
    )
    df = df.withColumn(
        "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
    )
    return unnest_columns(df, *metrics, "base_failed", "kept")


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first of ``LINE_RULES`` that the line fails, or null if it passes them all."""

    def exceeds_density(pattern: str, max_per_word: float) -> Column:
        n_matches = regexp_count(line, lit(pattern))
        return (n_matches > 1) & (n_matches > max_per_word * size(_words(line)))

    is_short = length(line) <= rules.max_notice_chars
    is_label = is_short & line.rlike(
        rf"(?i)\A[\s\p{{Punct}}]*(?:{'|'.join(_LINK_LABELS)})[\s\p{{Punct}}]*\z"
    )
    is_notice = is_short & line.rlike(rf"(?iu)\b(?:{'|'.join(_BOILERPLATE_PHRASES)})")
    ends_sentence = right(rtrim(line, lit(" \t\v\f\r")), lit(8)).rlike(_SENTENCE_END)
    is_truncated_prose = ~is_short & right(line, shiftright(length(line), 1)).rlike(
        _SENTENCE_BREAK
    )
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(
            is_label | exceeds_density(_MENU_SEPARATOR, rules.max_separator_share),
            "navigation",
        )
        .when(is_notice, "boilerplate")
        .when(
            ~(ends_sentence | is_truncated_prose)
            | exceeds_density(_NOISE, rules.max_noise_share),
            "punctuation",
        )
        .alias("rule")
    )


def _line_filter_columns() -> dict[str, Column]:
    def count_chars(lines: Column) -> Column:
        return aggregate(
            lines, lit(0).cast("long"), lambda acc, line: acc + length(line)
        )

    def count_failures(rule: str) -> Column:
        return size(F.filter("judged", lambda result: result.rule == rule)).cast("long")

    passed_lines = F.filter("judged", lambda result: result.rule.isNull())["line"]
    failed_lines = F.filter("judged", lambda result: result.rule.isNotNull())["line"]
    return {
        "clean_text": array_join(passed_lines, "\n"),
        **{f"n_{rule}_lines": count_failures(rule) for rule in LINE_RULES},
        "lost_share": count_chars(failed_lines)
        / greatest(count_chars(col("filled")), lit(1)),
    }


def _text_metric_columns() -> dict[str, Column]:
    newly_covered = f"transform(starts, (start, i) -> least({_REPEAT_NGRAM_SIZE}, start - get(starts, i - 1)))"
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(_SYMBOL)),
        "n_dup_lines": size("filled") - size(array_distinct("filled")),
        "n_repeat_words": expr(
            f"aggregate({newly_covered}, 0, (total, n) -> total + n)"
        ),
    }
    return {name: column.cast("long") for name, column in metrics.items()}


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add ``starts``, the sorted positions of repeated n-grams, found by sorting so that duplicates are adjacent.

    Integers sort much faster than strings, so only n-grams with duplicate hashes are compared by their text.
    """

    def filter_to_duplicates(sorted_array: str, key_template: str) -> str:
        prev_key, key, next_key = (
            key_template.format(item)
            for item in (
                f"get({sorted_array}, i - 1)",
                "own",
                f"get({sorted_array}, i + 1)",
            )
        )
        return f"filter({sorted_array}, (own, i) -> {key} = {prev_key} OR {key} = {next_key})"

    ngram_words = ", ".join(f"words[start + {k}]" for k in range(_REPEAT_NGRAM_SIZE))
    tag = f"(xxhash64({ngram_words}) & ~{_POSITION_MASK}L) | start"
    tags = f"transform(slice(words, {_REPEAT_NGRAM_SIZE}, size(words)), (word, start) -> {tag})"
    candidates = f"transform({filter_to_duplicates('tags', f'({{}} | {_POSITION_MASK}L)')}, tag -> int(tag & {_POSITION_MASK}L))"
    ngram_text = f"concat_ws(' ', {ngram_words}) AS wording"
    return (
        df.withColumn("tags", sort_array(expr(tags)))
        .withColumn(
            "windows",
            sort_array(
                expr(f"transform({candidates}, start -> struct({ngram_text}, start))")
            ),
        )
        .withColumn(
            "starts",
            sort_array(expr(filter_to_duplicates("windows", "{}.wording"))["start"]),
        )
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)
