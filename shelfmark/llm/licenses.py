"""Detect license notices anywhere in a document, without a shuffle.

A passage ``P`` matches a template ``T`` if the Dice coefficient of their word bigram sets,
``2 |P & T| / (|P| + |T|)``, is at least a threshold ``d``. This bounds the passage size: it must share
at least ``|T| d / (2 - d)`` bigrams with the template and can contain at most ``|T| (2 - d) / d``. The
lower bound prunes nearly all templates for a document, and the upper bound limits the search window.

Notices for different licenses may differ by a single word, which barely changes the coefficient.
The coefficient therefore only locates a notice; the license is confirmed by the words in its identifier.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, get, sort_array

from shelfmark.llm.arrays import sizes_to_offsets, expand_row_indices
from shelfmark.llm.batches import with_kernel_columns
from shelfmark.llm.license_templates import UNKNOWN_LICENSE, build_standard_templates
from shelfmark.llm.words import Words, ngram_hashes, without_marks

_ROUNDING_MARGIN = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Scan the full text of each document and add columns describing its license notices.

    ``notices`` lists non-overlapping passages, each with its ``license``, ``dice`` and ``text``.
    Overlapping matches are ranked by shared bigram count times the squared Dice coefficient, with ties
    going to the earlier passage and then the earlier template. The list is sorted in the same order.
    ``license`` and ``dice`` come from the first notice, and ``licenses`` holds the sorted, distinct licenses.

    A passage must contain every word that its template shares with the license identifier, such as
    "MIT" or a version number. Otherwise it is treated as an unknown license and labeled "NOASSERTION".

    Matching ignores case, punctuation, comment markers and line breaks. Texts without a notice, including
    null or empty ones, get empty lists and nulls. Rows are scanned independently, so IDs may be null or
    duplicated.

    Args:
        templates: (license ID, template text) pairs, each text at least two words long. Defaults to the
            standard templates.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    scanner = _LicenseScanner(
        build_standard_templates() if templates is None else templates, min_dice
    )
    schema = "notices array<struct<license: string, dice: double, text: string>>"
    top_notice = get("notices", 0)
    return with_kernel_columns(documents, ["text"], scanner.scan, schema).withColumns(
        {
            "license": top_notice.license,
            "dice": top_notice.dice,
            "licenses": sort_array(array_distinct("notices.license")),
        }
    )


class _Match(NamedTuple):
    """A bigram span, ``first`` to ``last`` inclusive, that matches a template. Better matches sort first."""

    weakness: float
    first: int
    template: int
    last: int
    dice: float


class _LicenseScanner:
    def __init__(self, templates: Sequence[tuple[str, str]], min_dice: float):
        self._licenses = [license_id for license_id, _ in templates]
        self._min_dice = min_dice
        words = _tokenize_and_normalize(
            pa.array([text for _, text in templates], pa.string())
        )
        if not templates or (words.counts < 2).any():
            raise ValueError("there must be templates, each of at least two words")
        id_words = _tokenize_and_normalize(pa.array(self._licenses))
        self._name_words = [
            text_counts & id_counts
            for text_counts, id_counts in zip(
                _count_words(words), _count_words(id_words)
            )
        ]
        bigrams = ngram_hashes(words.hashes(), 2)
        self._sets = [
            np.unique(bigrams[start : end - 1])
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        sizes = np.array([len(bigram_set) for bigram_set in self._sets])
        self._fewest = np.ceil(
            sizes * min_dice / (2 - min_dice) - _ROUNDING_MARGIN
        ).astype(int)
        self._most = np.floor(
            sizes * (2 - min_dice) / min_dice + _ROUNDING_MARGIN
        ).astype(int)
        # Build an inverted index from each bigram to the templates that contain it.
        template_bigrams = np.concatenate(self._sets)
        self._known, self._n_holders = np.unique(template_bigrams, return_counts=True)
        self._holders = expand_row_indices(sizes)[0][np.argsort(template_bigrams)]

    def scan(self, texts: pa.Array) -> list:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        words = _tokenize_and_normalize(texts)
        hashes = words.hashes()
        bigrams = ngram_hashes(hashes, 2)
        matches_by_row: dict[int, list[_Match]] = {}
        for row, template_idx in self._candidates(bigrams, words.bounds):
            row_bigrams = bigrams[words.bounds[row] : words.bounds[row + 1] - 1]
            matches_by_row.setdefault(row, []).extend(
                self._passages(row_bigrams, template_idx)
            )
        notices = [[] for _ in raw_texts]
        for row, matches in matches_by_row.items():
            is_covered = np.zeros(words.counts[row], bool)
            for _, first, template_idx, last, dice in sorted(matches):
                if not is_covered[first : last + 1].any():
                    is_covered[first : last + 1] = True
                    word_indices = words.bounds[row] + np.arange(first, last + 2)
                    start = words.starts[word_indices[0]] - words.origins[row]
                    end = words.ends[word_indices[-1]] - words.origins[row]
                    license_id = self._confirmed_name(
                        template_idx, hashes[word_indices]
                    )
                    notices[row].append(
                        (
                            license_id,
                            dice,
                            raw_texts[row][start:end].decode(errors="replace"),
                        )
                    )
        return [notices]

    def _confirmed_name(self, template_idx: int, word_hashes: np.ndarray) -> str:
        return (
            self._licenses[template_idx]
            if self._name_words[template_idx] <= Counter(word_hashes)
            else UNKNOWN_LICENSE
        )

    def _candidates(
        self, bigrams: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the (row, template) index pairs that share enough distinct bigrams to possibly match."""
        bigram_ids = (
            pc.index_in(pa.array(bigrams), pa.array(self._known))
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(bigram_ids >= 0)
        rows = np.searchsorted(offsets, hits, "right") - 1
        rows, bigram_ids = np.divmod(
            np.unique(rows * len(self._known) + bigram_ids[hits]), len(self._known)
        )
        hit_indices, posting_indices = expand_row_indices(self._n_holders[bigram_ids])
        template_indices = self._holders[
            sizes_to_offsets(self._n_holders)[bigram_ids[hit_indices]] + posting_indices
        ]
        pair_keys, shared_counts = np.unique(
            rows[hit_indices] * len(self._sets) + template_indices, return_counts=True
        )
        rows, template_indices = np.divmod(pair_keys, len(self._sets))
        is_candidate = shared_counts >= self._fewest[template_indices]
        return zip(rows[is_candidate].tolist(), template_indices[is_candidate].tolist())

    def _passages(self, bigrams: np.ndarray, template_idx: int) -> Iterator[_Match]:
        """Yield the best match, if any, starting at each bigram that the text shares with the template."""
        template_bigrams = self._sets[template_idx]
        max_size = self._most[template_idx]
        is_shared = (
            template_bigrams.take(
                np.searchsorted(template_bigrams, bigrams), mode="clip"
            )
            == bigrams
        )
        # Scan backwards so the window (next position of each nearby distinct bigram) can be updated incrementally.
        window: dict[int, int] = {}
        window_start = len(bigrams)
        for first in np.flatnonzero(is_shared)[::-1].tolist():
            new_window: dict[int, int] = {}
            for position in chain(range(first, window_start), window.values()):
                new_window.setdefault(bigrams.item(position), position)
                if len(new_window) == max_size:
                    break
            window, window_start = new_window, first
            n_shared, best_match = 0, None
            for size, position in enumerate(window.values(), 1):
                n_shared += is_shared.item(position)
                dice = 2 * n_shared / (size + len(template_bigrams))
                if dice >= self._min_dice and (
                    best_match is None or dice > best_match.dice
                ):
                    best_match = _Match(
                        -n_shared * dice**2, first, template_idx, position, dice
                    )
            if best_match:
                yield best_match


def _count_words(words: Words) -> Iterator[Counter]:
    """Return the word counts of each text, keyed by word hash."""
    return map(Counter, np.split(words.hashes(), words.bounds[1:-1]))


def _tokenize_and_normalize(texts: pa.Array) -> Words:
    """Split into lowercase words without punctuation, mapping "licence" to "license" and preserving byte offsets."""
    return Words(texts, lambda data: without_marks(data).replace(b"licenc", b"licens"))
