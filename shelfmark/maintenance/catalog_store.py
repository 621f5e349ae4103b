"""Persisted catalog with one current row per volume, and its key index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from shelfmark.functions.fields import collect_sorted_set
from shelfmark.operators.linkage import CatalogIndex, add_catalog_keys
from shelfmark.plans.ranking import first_per_group
from shelfmark.sources.batch_tables import KeyedTable
from shelfmark.sources.tables import CATALOG_COLUMNS, CATALOG_SCHEMA


class CatalogStore:
    """Table of the 26 catalog columns plus the ``update_id`` and ``changed_at`` of each volume's latest update."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{CATALOG_SCHEMA}, update_id bigint, changed_at timestamp"
        self._table = KeyedTable(spark, path, schema, ["volume_id"])

    def load(self, catalog: DataFrame) -> None:
        """Run the initial load, deduplicating by ``volume_id`` and keeping the latest ``rights_timestamp``."""
        latest_rows = first_per_group(
            catalog, ["volume_id"], [desc("rights_timestamp"), *CATALOG_COLUMNS[1:]]
        )
        null_version_exprs = (
            "bigint(NULL) AS update_id",
            "CAST(NULL AS timestamp) AS changed_at",
        )
        self._table.merge(
            0, latest_rows.selectExpr(*CATALOG_COLUMNS, *null_version_exprs)
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch from the update feed. Batches may arrive out of order or be replayed."""
        self._table.merge(
            self._table.next_batch(), select_newer_updates(updates, self.read())
        )

    def read(self) -> DataFrame:
        """Return the current catalog snapshot."""
        return self._table.read()


def select_newer_updates(updates: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each volume's latest update by ``(changed_at, update_id)``, if newer than its version in ``applied``."""
    versions = applied.selectExpr(
        "volume_id", "struct(changed_at, update_id) AS version"
    )
    return (
        first_per_group(updates, ["volume_id"], [desc("changed_at"), desc("update_id")])
        .join(versions.where("version.update_id IS NOT NULL"), "volume_id", "left")
        .where("version IS NULL OR struct(changed_at, update_id) > version")
        .drop("version")
    )


def build_key_index(catalog: DataFrame) -> DataFrame:
    """Return the distinct title and author key pairs with their ``volume_ids``, excluding null title keys."""
    return (
        add_catalog_keys(catalog, ["volume_id", "title", "author"])
        .where("title_key IS NOT NULL")
        .groupBy("title_key", "author_key")
        .agg(
            collect_sorted_set("volume_id").alias("volume_ids"),
            expr("count(DISTINCT struct(title, author)) AS n_spellings"),
        )
        .selectExpr(
            "title_key",
            "author_key",
            "volume_ids",
            "bigint(size(volume_ids)) AS n_volumes",
            "n_spellings",
        )
    )


def open_key_index(key_index: DataFrame) -> CatalogIndex:
    """Create a lookup index from persisted :func:`build_key_index` output without normalizing the catalog again."""
    return CatalogIndex.of_keyed_rows(
        key_index.selectExpr(
            "explode(volume_ids) AS volume_id", "title_key", "author_key"
        )
    )
