"""Long-running lookup that persists its results in batches so it can be stopped and resumed."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shelfmark.functions.fields import format_id_list, collect_sorted_set
from shelfmark.operators.linkage import (
    CatalogIndex,
    Linkage,
    build_index_entries,
    add_catalog_keys,
    link,
    prepare_requests,
)
from shelfmark.plans.checkpoints import measure
from shelfmark.plans.literals import small_table
from shelfmark.rules import DEFAULT_RULES, MatchRules
from shelfmark.sources.batch_tables import BatchTable

_SETTINGS_SCHEMA = "rules string"
_INDEX_ENTRIES_SCHEMA = "filed_under string, title_key string, bare_author string"


class ResumableLookup:
    """Persists the catalog keys, index entries and results of each completed request batch under ``output``.

    Requests are hash-partitioned into ``portions`` batches. Every run on the same output must use the
    same input tables. The match rules are persisted with the output.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        portions: int,
        rules: MatchRules = DEFAULT_RULES,
    ):
        self._portions, self._rules = portions, rules
        self._settings = BatchTable(spark, f"{output}/settings", _SETTINGS_SCHEMA)
        self._catalog_keys = BatchTable(
            spark,
            f"{output}/catalog_keys",
            "volume_id string, title_key string, author_key string",
        )
        self._cards = BatchTable(
            spark, f"{output}/catalog_keys/cards", _INDEX_ENTRIES_SCHEMA
        )
        self._answers = BatchTable(
            spark,
            f"{output}/answers_in_{portions}",
            "request_id bigint, n_volumes bigint, match_ids string",
        )

    def pending(self) -> list[int]:
        """Return the ids of uncommitted batches, including partially written ones."""
        return sorted(set(range(self._portions)) - set(self._answers.finished()))

    def run(
        self, requests: DataFrame, catalog: DataFrame, stop_after: int | None = None
    ) -> None:
        """Process the pending batches, or only the first ``stop_after`` of them.

        Raises:
            ValueError: If the output was created with different rules.
        """
        settings = small_table(
            requests.sparkSession,
            [(json.dumps(asdict(self._rules)),)],
            _SETTINGS_SCHEMA,
        )
        self._settings.append(0, settings)
        stored_rules = MatchRules(**json.loads(self._settings.read().first().rules))
        if stored_rules != self._rules:
            raise ValueError(
                f"this lookup was begun under {stored_rules} and cannot go on under {self._rules}"
            )
        pending = self.pending()[:stop_after]
        if not pending:
            return
        self._catalog_keys.append(0, add_catalog_keys(catalog))
        catalog_keys = self._catalog_keys.read()
        self._cards.append(0, build_index_entries(catalog_keys))
        index = CatalogIndex.of_cards(catalog_keys, measure(self._cards.read()))
        for batch_id in pending:
            batch_requests = requests.where(
                f"pmod(xxhash64(request_id), {self._portions}) = {batch_id}"
            )
            self._answers.append(
                batch_id,
                _answers(link(prepare_requests(batch_requests), index, self._rules)),
            )

    def read(self) -> DataFrame:
        """Return one row per processed request, with ``n_volumes`` and ``match_ids``."""
        return self._answers.read()


def _answers(linkage: Linkage) -> DataFrame:
    volume_ids = collect_sorted_set("volume_id")
    matches_by_search = (
        linkage.hits()
        .groupBy("search_id")
        .agg(
            size(volume_ids).cast("bigint").alias("n_volumes"),
            format_id_list(volume_ids).alias("match_ids"),
        )
    )
    matched = linkage.per_request(matches_by_search).selectExpr(
        "request_id", "n_volumes", "match_ids"
    )
    return matched.union(
        linkage.unmatched_requests().selectExpr("request_id", "0L", "'[]'")
    )
