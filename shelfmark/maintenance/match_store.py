"""Persisted matches, refreshed incrementally after catalog updates and corrected by librarian reviews."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.learning.labels import latest_verdicts, pair_labels
from shelfmark.maintenance.catalog_store import select_newer_updates
from shelfmark.operators.linkage import PreparedRequests, index_catalog, link
from shelfmark.plans.checkpoints import checkpoint
from shelfmark.plans.joins import skew_join
from shelfmark.rules import DEFAULT_RULES, MatchRules
from shelfmark.sources.batch_tables import KeyedTable

_MATCH_KEY = ["request_id", "volume_id"]
_VERSION_COLUMNS = ["volume_id", "update_id", "changed_at"]


class MatchStore:
    """Table of the currently matching ``(request_id, volume_id)`` pairs."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, "request_id bigint, volume_id string", _MATCH_KEY
        )
        schema = "volume_id string, update_id bigint, changed_at timestamp"
        self._versions = KeyedTable(spark, f"{path}/versions", schema, ["volume_id"])

    def load(self, pairs: DataFrame) -> None:
        """Run the initial load of a new store."""
        self._table.merge(0, pairs)

    def refresh(
        self,
        requests: PreparedRequests,
        updates: DataFrame,
        rules: MatchRules = DEFAULT_RULES,
    ) -> DataFrame:
        """Recompute matches for the updated volumes only and merge the changes into the store.

        Update batches may arrive out of order or be replayed. A failed batch must be retried.

        Returns:
            All previous and new pairs, with a ``status`` of "kept", "gained" or "lost".
        """
        updated_index = index_catalog(
            select_newer_updates(updates, self._versions.read()), _VERSION_COLUMNS
        )
        new_matches = (
            link(requests, updated_index, rules)
            .pairs()
            .selectExpr(*_MATCH_KEY, "true AS is_match")
        )
        existing_matches = self.read()
        affected_matches = skew_join(
            existing_matches,
            updated_index.rows.select("volume_id"),
            "volume_id",
            "semi",
        )
        changes = checkpoint(
            affected_matches.selectExpr(*_MATCH_KEY, "true AS was_match")
            .join(new_matches, _MATCH_KEY, "full")
            .where("was_match IS NULL OR is_match IS NULL")
            .selectExpr(*_MATCH_KEY, "is_match IS NULL AS deleted")
        )
        self._table.merge(self._table.next_batch(), changes)
        self._versions.merge(
            self._versions.next_batch(), updated_index.rows.select(_VERSION_COLUMNS)
        )
        unchanged_matches = existing_matches.join(
            changes, _MATCH_KEY, "anti"
        ).selectExpr(*_MATCH_KEY, "'kept' AS status")
        return unchanged_matches.union(
            changes.selectExpr(*_MATCH_KEY, "if(deleted, 'lost', 'gained')")
        )

    def read(self) -> DataFrame:
        """Return the current matching pairs."""
        return self._table.read()


def apply_verdicts(
    matches: DataFrame, suggested_pairs: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Reconcile automatic matches with the latest review verdict for each request and volume.

    ``status`` is "automatic" for unreviewed matches, "confirmed" or "rejected" for reviewed ones, and
    "added" for pairs that a reviewer labelled as a match but the rules missed.
    """
    verdicts = pair_labels(reviews).join(
        suggested_pairs.select("pair_id", *_MATCH_KEY), "pair_id"
    )
    return (
        matches.selectExpr(*_MATCH_KEY, "true AS automatic")
        .join(latest_verdicts(verdicts, _MATCH_KEY), _MATCH_KEY, "full")
        .where("automatic OR label")
        .selectExpr(
            *_MATCH_KEY,
            """CASE WHEN automatic IS NULL THEN 'added'
                    WHEN label IS NULL THEN 'automatic'
                    WHEN label THEN 'confirmed'
                    ELSE 'rejected' END AS status""",
            "review_id",
        )
    )
