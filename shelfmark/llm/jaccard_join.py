"""Exact Jaccard similarity self-join of documents on their word shingles.

Each document is assigned a few blocking keys such that similar documents share at least one. Most
documents share no key and are never compared. The rest form candidate groups, which are split into
bounded-size tiles and joined with a :class:`SignatureTree`. Documents with identical shingle sets form
one equivalence *class* (``node``) and are compared only once.

Shingles are compared by 64-bit fingerprints and shingle sets by 128-bit fingerprints.
"""

import hashlib
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, xxhash64

from shelfmark.llm.batches import map_groups, with_kernel_columns
from shelfmark.llm.frames import (
    join_lookup,
    assign_component_ids,
    unnest_columns,
    nest_columns,
    split_into_tiles,
)
from shelfmark.llm.key_groups import group_by_shared_keys
from shelfmark.llm.shingles import Shingler, blocking_keys
from shelfmark.llm.signature_tree import Pairs, SignatureTree
from shelfmark.plans.checkpoints import Staged, checkpoint, stage
from shelfmark.plans.components import component_roots

_BUNDLE_BYTES = 2 * 1024 * 1024
# Cost of one shingle set in a tile. The constant overhead caps the number of tiny sets per tile.
_WEIGHT_SQL = "n_shingles + 100"
# Above this many blocks, comparing all block pairs costs more than clustering near-duplicates first.
_MAX_PAIRED_BLOCKS = 4


class JaccardJoin:
    """Match pairs of documents for which ``100 * intersection >= percent * union``.

    Each document is represented by its set of distinct shingles of ``shingle_words`` words, with ASCII
    letters lowercased. A shorter text yields a single shingle. A text that is null or has no words
    yields the empty set and matches nothing. Duplicate rows match each other, and rows that only share
    an ID are treated as separate documents. A null ID is never chosen as the minimum of a component
    that has a non-null ID. Empty input produces empty output.

    Args:
        block_shingles: Roughly half the number of shingles that one task compares at a time.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        block_shingles: int = 400_000,
    ):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")
        self._documents = documents
        self._percent = percent
        self._block_shingles = block_shingles
        self._shingler = Shingler(documents, shingle_words)
        features_df = with_kernel_columns(
            documents.selectExpr("doc_id", "text", "xxhash64(text) AS text_hash"),
            ["text"],
            partial(_compute_set_features, self._shingler, percent),
            "node binary, n_shingles long, keys binary",
        )
        self._profiles = checkpoint(features_df.drop("text"))

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's minimum ID)."""
        return self._labelled().selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the documents, keeping one row per connected component with all its columns.

        The row with the minimum ID is kept. Ties are broken deterministically by row content.
        """
        join_keys = ["id_hash", "text_hash"]
        duplicates = (
            self._labelled()
            .where("root IS NOT NULL")
            .withColumn("id_hash", xxhash64("doc_id"))
        )
        canonical_df = duplicates.groupBy("root").agg(
            expr("min(struct(doc_id IS NULL, doc_id, text_hash)) AS first")
        )
        duplicates = (
            join_lookup(duplicates, canonical_df, "root")
            .groupBy(*join_keys)
            .agg(
                expr(
                    "count_if(doc_id <=> first.doc_id AND text_hash = first.text_hash) AS n_first"
                )
            )
            .where("n_first != 1")
        )
        nested_df = nest_columns(
            self._documents, id_hash=xxhash64("doc_id"), text_hash=xxhash64("text")
        )
        duplicates = stage(duplicates)
        deduped_df = join_lookup(nested_df, duplicates, join_keys, "anti").select("row")
        tied_keys = stage(duplicates.frame.where("n_first > 1"))
        if not tied_keys.is_empty:
            tied_df = join_lookup(nested_df, tied_keys, join_keys)
            deduped_df = deduped_df.union(
                tied_df.groupBy(*join_keys)
                .agg(expr("min_by(row, xxhash64(to_json(row)))"))
                .drop(*join_keys)
            )
        return unnest_columns(deduped_df)

    def pairs(self) -> tuple[DataFrame, DataFrame]:
        """Return each document's ``class_id`` and all matching class pairs (``class_a``, ``class_b``).

        ``class_id`` is the minimum ID among documents with the same shingle set. The number of pairs is
        quadratic in the size of a near-duplicate cluster; :meth:`components` avoids enumerating them.
        """
        shingled_df = self._profiles.where("node IS NOT NULL")
        classes = stage(
            shingled_df.groupBy("node").agg(expr("min(doc_id) AS class_id"))
        )
        edges_df = self._links(
            split_into_tiles(self._groups(), _WEIGHT_SQL, self._block_shingles),
            SignatureTree.all_pairs,
        )
        edges_df = edges_df.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        for side in "ab":
            edges_df = join_lookup(
                edges_df,
                classes.select(f"node AS {side}", f"class_id AS id_{side}"),
                side,
            )
        members_df = join_lookup(
            self._profiles.select("doc_id", "node"), classes, "node", "left"
        )
        return (
            members_df.selectExpr("doc_id", "coalesce(class_id, doc_id) AS class_id"),
            edges_df.selectExpr(
                "least(id_a, id_b) AS class_a", "greatest(id_a, id_b) AS class_b"
            ),
        )

    def _labelled(self) -> DataFrame:
        """Return the documents with ``root`` and ``component_id``, which are null for unmatched documents."""
        profiles_df = self._profiles.drop("keys")
        components = assign_component_ids(
            profiles_df.select("doc_id", "node"), self._spanning_links()
        )
        return join_lookup(profiles_df, components, "node", "left")

    def _spanning_links(self) -> DataFrame:
        """Return a subset of edges that spans every connected component.

        An oversized group consists mostly of near-duplicates. These are connected first, at linear cost,
        and need not be compared with each other again. Only the remaining members are then compared
        against the whole group.
        """
        members_df = self._groups()
        block_count = expr(
            f"ceil(sum({_WEIGHT_SQL}) / {self._block_shingles}) AS blocks"
        )
        oversized_groups = stage(
            members_df.groupBy("group")
            .agg(block_count)
            .where(f"blocks > {_MAX_PAIRED_BLOCKS}")
        )
        if oversized_groups.is_empty:
            return self._links(
                split_into_tiles(members_df, _WEIGHT_SQL, self._block_shingles),
                SignatureTree.spanning_pairs,
            )
        roots = component_roots(
            self._links(
                _assign_two_random_tiles(members_df, oversized_groups),
                SignatureTree.spanning_pairs,
            )
        )
        tiles_df = split_into_tiles(
            _find_unresolved_groups(members_df, roots),
            _WEIGHT_SQL,
            self._block_shingles,
            is_guest="root = main_root",
        )
        return self._links(tiles_df, SignatureTree.spanning_pairs).union(roots.frame)

    def _links(
        self, tiles_df: DataFrame, join: Callable[[SignatureTree], Pairs]
    ) -> DataFrame:
        """Shuffle one text per class to its tiles and return the matching class pairs (``a``, ``b``)."""
        tile_lookup_df = tiles_df.groupBy("text_hash").agg(
            expr("collect_set(tile) AS tiles")
        )
        texts_df = join_lookup(
            self._documents.selectExpr("text", "xxhash64(text) AS text_hash"),
            tile_lookup_df,
            "text_hash",
        )
        return map_groups(
            texts_df.distinct().selectExpr("explode(tiles) AS tile", "text"),
            partial(_join_bundle, self._shingler, self._percent, join),
            "a binary, b binary",
            _BUNDLE_BYTES,
        )

    def _groups(self) -> DataFrame:
        """Return one row per class and candidate ``group``, with its shingle count and a representative text hash."""
        shingled_df = self._profiles.where("node IS NOT NULL").withColumn(
            "tag", xxhash64("node")
        )
        classes_df = shingled_df.groupBy("tag", "node", "n_shingles").agg(
            expr("min(text_hash) AS text_hash")
        )
        return checkpoint(
            group_by_shared_keys(shingled_df).join(classes_df, "tag").drop("tag")
        )


def _assign_two_random_tiles(
    members_df: DataFrame, oversized_groups: Staged
) -> DataFrame:
    """Hash each class into two tiles of its first oversized group, so that components overlap across tiles."""
    return (
        join_lookup(members_df, oversized_groups, "group")
        .groupBy("text_hash")
        .agg(expr("min(group) AS group"), expr("min_by(blocks, group) AS blocks"))
        .selectExpr("*", "explode(array(0, 1)) AS draw")
        .selectExpr(
            "text_hash",
            "xxhash64(group, pmod(xxhash64(text_hash, draw), blocks)) AS tile",
        )
    )


def _find_unresolved_groups(members_df: DataFrame, roots: Staged) -> DataFrame:
    """Return the members of groups that still contain multiple components.

    Adds each member's ``root`` and the root of the group's largest component by weight, ``main_root``.
    """
    with_roots_df = join_lookup(members_df, roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    main_roots_df = (
        with_roots_df.groupBy("group", "root")
        .agg(expr(f"sum({_WEIGHT_SQL}) AS weight"))
        .groupBy("group")
        .agg(
            expr("max(struct(weight, root)).root AS main_root"),
            expr("count(*) AS n_roots"),
        )
    )
    return checkpoint(
        join_lookup(
            with_roots_df, main_roots_df.where("n_roots > 1").drop("n_roots"), "group"
        )
    )


def _compute_set_features(shingler: Shingler, percent: int, texts: pa.Array) -> tuple:
    shingles, offsets = shingler.sets(texts)
    return (
        _compute_digests(shingles, offsets),
        np.diff(offsets),
        blocking_keys(shingles, offsets, percent),
    )


def _join_bundle(
    shingler: Shingler,
    percent: int,
    join: Callable[[SignatureTree], Pairs],
    _: pa.Array,
    texts: pa.Array,
) -> list[pa.Array]:
    """Self-join all tiles in a bundle using one tree. This is safe because cross-tile matches are also valid."""
    shingles, offsets = shingler.sets(texts.unique())
    nodes = _compute_digests(shingles, offsets)
    return [
        nodes.take(set_indices)
        for set_indices in join(SignatureTree(shingles, offsets, percent))
    ]


def _compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    digests = [
        hashlib.sha256(shingles[start:end]).digest()[:16] if start < end else None
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.array(digests, pa.binary())
