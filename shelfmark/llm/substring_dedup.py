"""Exact substring deduplication: remove long passages that also occur in an earlier document.

Searching every document against every shard's index would be quadratic, so passages are sharded by
content. A window's *anchor* is the minimum hash of its shorter word n-grams (Schleimer, Wilkerson
and Aiken, "Winnowing", 2003), and the anchor's *owner* is a section of the first document containing it.
Identical windows have the same owner, so each passage only needs to be routed to its owner's shard.
Passages whose anchors occur in no other document are skipped, and duplicates of a very long document are
spread over many shards. Each shard builds an :class:`FMIndex` of its earlier passages and queries it
with the later ones. Hashes are only used for routing; words are compared byte for byte.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from shelfmark.llm.arrays import sizes_to_offsets, expand_row_indices
from shelfmark.llm.batches import flat_map, map_groups, with_kernel_columns
from shelfmark.llm.fm_index import FMIndex
from shelfmark.llm.frames import join_lookup, unnest_columns, nest_columns
from shelfmark.llm.words import Words, ngram_hashes
from shelfmark.plans.checkpoints import checkpoint, stage

# A passage is keyed by its document and the index of its first word in that document.
_PASSAGE_COLUMNS = ["doc_id", "text_hash", "start"]
_PASSAGE_SCHEMA = "doc_id long, text_hash long, start int"
_ANCHOR_LENGTH_RATIO = 0.4
# Sized so that a shard fits one section and about twenty duplicates of it.
_SHARD_BYTES_PER_SECTION_WORD = 128


def remove_duplicate_spans(
    documents: DataFrame, window: int = 50, shard_bytes: int = 4_000_000
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``spans`` (the removed word index ranges, as ``[start, end)``) and
    ``kept_text``, which preserves the whitespace after each remaining word. Windows are matched against
    the original input, so the first occurrence is always kept, as are repeats within a single document.

    Null text has no words and stays null. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and rows with a null id are excluded from matching. Empty input
    produces empty output. Ids must be integers.

    Args:
        shard_bytes: Target bytes of text per index; a shard may reach twice this size.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    nested_df = nest_columns(
        documents,
        text=col("text"),
        doc_id=col("doc_id").cast("long"),
        text_hash=xxhash64("text"),
    )
    texts_df = nested_df.where("doc_id IS NOT NULL").selectExpr(
        "text", "doc_id", "text_hash", "0 AS start"
    )
    matches_df = map_groups(
        _shard_passages(texts_df, window, shard_bytes),
        partial(_search_shard, window),
        "doc_id long, text_hash long, start int, end int",
        shard_bytes,
    )
    spans_df = matches_df.groupBy("doc_id", "text_hash").agg(
        expr("sort_array(collect_set(struct(start, end))) AS spans")
    )
    schema = "n_words long, n_removed long, spans array<struct<start: int, end: int>>, kept_text string"
    deduped_df = with_kernel_columns(
        join_lookup(nested_df, spans_df, ["doc_id", "text_hash"], "left"),
        ["text", "spans"],
        _remove_spans,
        schema,
    )
    return unnest_columns(deduped_df, "n_words", "n_removed", "spans", "kept_text")


def _shard_passages(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Assign passages to size-bounded groups, so that each window shares a group with its first occurrence.

    Passages of skewed owners are routed again, using whole windows as anchors. Each new owner contains those
    exact windows, so the other passages only need comparing with the owner's and can be split arbitrarily.
    """
    section_words = max(window, shard_bytes // _SHARD_BYTES_PER_SECTION_WORD)
    passages_df = _find_candidate_passages(
        texts, window, max(1, int(window * _ANCHOR_LENGTH_RATIO)), section_words
    )
    skewed_owners = stage(_find_skewed_owners(passages_df, shard_bytes))
    unskewed_df = join_lookup(passages_df, skewed_owners, "owner", "anti").selectExpr(
        "xxhash64(owner) AS group", "text", *_PASSAGE_COLUMNS
    )
    if skewed_owners.is_empty:
        return unskewed_df
    skewed_df = checkpoint(
        join_lookup(passages_df, skewed_owners, "owner", "semi")
        .select(texts.columns)
        .distinct()
    )
    passages_df = _find_candidate_passages(skewed_df, window, window, section_words)
    salt_expr = f"if(doc_id = earliest, sequence(0, parts - 1), array(pmod(xxhash64({', '.join(_PASSAGE_COLUMNS)}), parts)))"
    return unskewed_df.union(
        join_lookup(
            passages_df, _find_skewed_owners(passages_df, shard_bytes), "owner", "left"
        )
        .fillna({"parts": 1})
        .selectExpr("*", f"explode({salt_expr}) AS part")
        .selectExpr("xxhash64(owner, part)", "text", *_PASSAGE_COLUMNS)
    )


def _find_skewed_owners(passages_df: DataFrame, shard_bytes: int) -> DataFrame:
    n_parts = expr(f"ceil(sum(octet_length(text)) / {shard_bytes}) AS parts")
    return (
        passages_df.groupBy("owner")
        .agg(n_parts, expr("min(doc_id) AS earliest"))
        .where("parts > 1")
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_words: int, section_words: int
) -> DataFrame:
    """Return the maximal runs of windows whose anchors occur in multiple documents and share an ``owner``."""
    schema = f"anchor long, first int, last int, {_PASSAGE_SCHEMA}"
    # Recomputing the anchors is cheaper than persisting them.
    anchors_df = flat_map(texts, partial(_find_anchors, window, anchor_words), schema)
    owners_df = anchors_df.groupBy("anchor").agg(
        expr(
            f"min_by(xxhash64(doc_id, start, first DIV {section_words}), doc_id) AS owner"
        ),
        expr("min(doc_id) < max(doc_id) AS is_shared"),
    )

    def is_contiguous_sql(left: str, right: str) -> str:
        return f"({left}.owner = {right}.owner AND {left}.last + 1 = {right}.first) IS TRUE"

    ranges_df = (
        join_lookup(
            anchors_df, owners_df.where("is_shared").drop("is_shared"), "anchor"
        )
        .groupBy(*_PASSAGE_COLUMNS)
        .agg(expr("sort_array(collect_set(struct(first, last, owner))) AS runs"))
        .selectExpr(
            *_PASSAGE_COLUMNS,
            f"filter(runs, (run, i) -> NOT {is_contiguous_sql('get(runs, i - 1)', 'run')}) AS openers",
            f"filter(runs, (run, i) -> NOT {is_contiguous_sql('run', 'get(runs, i + 1)')}).last AS lasts",
        )
        .selectExpr(
            *_PASSAGE_COLUMNS,
            "openers.owner AS owners",
            "openers.first AS firsts",
            "lasts",
        )
    )
    joined_df = join_lookup(texts, ranges_df, _PASSAGE_COLUMNS).select(
        "text", "owners", "firsts", "lasts", *_PASSAGE_COLUMNS
    )
    return checkpoint(
        flat_map(
            joined_df,
            partial(_extract_passages, window),
            f"text string, owner long, {_PASSAGE_SCHEMA}",
        )
    )


def _find_anchors(
    window: int, anchor_words: int, texts: pa.Array, *passage: pa.Array
) -> tuple:
    """Return each run of consecutive windows with the same anchor, from ``first`` to ``last`` inclusive."""
    words = Words(texts)
    min_hashes = ngram_hashes(words.hashes(), anchor_words)
    width = 1
    while step := min(width, window - anchor_words + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    row, pos = expand_row_indices(np.maximum(words.counts - window + 1, 0))
    anchors = min_hashes[words.bounds[row] + pos]
    is_run_start = (pos == 0) | (anchors != np.roll(anchors, 1))
    run_starts = np.flatnonzero(is_run_start)
    run_ends = np.flatnonzero(np.roll(is_run_start, -1))
    return (
        anchors[run_starts].view(np.int64),
        pos[run_starts],
        pos[run_ends],
        *(c.take(row[run_starts]) for c in passage),
    )


def _extract_passages(
    window: int, texts: pa.Array, owners: pa.Array, *columns: pa.Array
) -> tuple:
    firsts, lasts, doc_ids, text_hashes, starts = columns
    words = Words(texts)
    row = expand_row_indices(owners.value_lengths().to_numpy())[0]
    first = firsts.flatten().to_numpy()
    last = lasts.flatten().to_numpy()
    passages = pa.array(
        words.cut(words.bounds[row] + first, words.bounds[row] + last + window - 1),
        pa.binary(),
    )
    start = starts.to_numpy()[row] + first
    return (
        passages.view(pa.string()),
        owners.flatten(),
        doc_ids.take(row),
        text_hashes.take(row),
        start,
    )


def _search_shard(
    window: int, groups: pa.Array, texts: pa.Array, *passage: pa.Array
) -> tuple:
    """Return the intervals of each passage that match an earlier document for at least ``window`` words."""
    doc_ids, text_hashes, starts = passage
    doc_rank = np.unique(doc_ids.to_numpy(), return_inverse=True)[1]
    group_idx = np.unique(groups.to_numpy(), return_inverse=True)[1]
    earlier_rows = np.flatnonzero(
        doc_rank < -_min_by_key(group_idx, -doc_rank)[group_idx]
    )
    later_rows = np.flatnonzero(doc_rank > _min_by_key(group_idx, doc_rank)[group_idx])
    if not len(later_rows):
        return [], [], [], []

    # Deduplicate passages so that each distinct text is indexed once and searched once.
    encoded_texts = texts.dictionary_encode()
    text_ids = encoded_texts.indices.to_numpy()
    words = Words(encoded_texts.dictionary)
    encoded_words = words.spellings().dictionary_encode()

    def get_word_ids(selected_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row, pos = expand_row_indices(words.counts[selected_ids])
        return encoded_words.indices.to_numpy()[
            words.bounds[selected_ids][row] + pos
        ], sizes_to_offsets(words.counts[selected_ids])

    indexed_ids = np.unique(text_ids[earlier_rows])
    index = FMIndex(
        *get_word_ids(indexed_ids),
        _min_by_key(text_ids, doc_rank)[indexed_ids],
        len(encoded_words.dictionary),
        window,
    )
    query_ids, row_to_query = np.unique(text_ids[later_rows], return_inverse=True)
    word_ids, offsets = get_word_ids(query_ids)
    match_lengths, earliest_rank = index.matching_statistics(word_ids, offsets)

    row, pos = expand_row_indices(words.counts[text_ids[later_rows]] - window + 1)
    query_pos, row = offsets[row_to_query][row] + pos, later_rows[row]
    is_duplicate = (match_lengths[query_pos] >= window) & (
        earliest_rank[query_pos] < doc_rank[row]
    )
    extends_run = is_duplicate & np.roll(is_duplicate, 1) & (pos > 0)
    run_starts = np.flatnonzero(is_duplicate & ~extends_run)
    run_ends = np.flatnonzero(is_duplicate & ~np.roll(extends_run, -1))
    row = row[run_starts]
    start = starts.to_numpy()[row]
    return (
        doc_ids.take(row),
        text_hashes.take(row),
        start + pos[run_starts],
        start + pos[run_ends] + window,
    )


def _min_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(keys.max() + 1, values.max())
    np.minimum.at(min_values, keys, values)
    return min_values


def _remove_spans(texts: pa.Array, found: pa.Array) -> tuple:
    words = Words(texts)
    n_removed, all_spans, kept_texts = [], [], []
    for row, (intervals, is_valid) in enumerate(
        zip(found.to_pylist(), texts.is_valid().to_pylist())
    ):
        spans = _merge_intervals(intervals or [])
        word_starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
        cursor = words.origins[row]
        text_end = words.origins[row + 1] - 1
        segments = []
        for start, end in spans:
            segments.append(words.data[cursor : word_starts[start]])
            cursor = word_starts[end] if end < len(word_starts) else text_end
        n_removed.append(sum(end - start for start, end in spans))
        all_spans.append(spans)
        kept_texts.append(
            b"".join([*segments, words.data[cursor:text_end]]) if is_valid else None
        )
    return (
        words.counts,
        n_removed,
        all_spans,
        pa.array(kept_texts, pa.binary()).view(pa.string()),
    )


def _merge_intervals(intervals: list[dict]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals. The input must be sorted by start."""
    spans = []
    for interval in intervals:
        if spans and interval["start"] <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], interval["end"])
        else:
            spans.append((interval["start"], interval["end"]))
    return spans
