"""Schemas and readers for the Parquet input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources.filesystem import repartition_small_input

# The 26 columns of a catalog dump, in field order.
CATALOG_COLUMNS = (
    "volume_id",
    "access",
    "rights",
    "bib_key",
    "description",
    "source",
    "source_bib_num",
    "oclc_num",
    "isbn",
    "issn",
    "lccn",
    "title",
    "imprint",
    "rights_reason_code",
    "rights_timestamp",
    "us_gov_doc_flag",
    "rights_date_used",
    "pub_place",
    "lang",
    "bib_fmt",
    "collection_code",
    "content_provider_code",
    "responsible_entity_code",
    "digitization_agent_code",
    "access_profile_code",
    "author",
)
_CATALOG_TYPES = {"rights_timestamp": "timestamp", "us_gov_doc_flag": "int"}
CATALOG_SCHEMA = ", ".join(
    f"{name} {_CATALOG_TYPES.get(name, 'string')}" for name in CATALOG_COLUMNS
)

REQUEST_TEXT_COLUMNS = ("author", "title", "list_name", "isbn", "note")
REQUEST_FILE_COLUMNS = ("author", "title", "list_name", "note")

_LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"

SCHEMAS = {
    "catalog_volumes": CATALOG_SCHEMA,
    "catalog_updates": f"update_id bigint, changed_at timestamp, {CATALOG_SCHEMA}",
    "catalog_lines": _LINES_SCHEMA,
    "requests": (
        "request_id bigint, author string, title string, list_name string, isbn string, note string, "
        "submitted_at timestamp"
    ),
    "request_lines": _LINES_SCHEMA,
    "reading_list": "entry_id bigint, author string, title string, note string",
    "candidate_pairs": (
        "pair_id bigint, request_id bigint, volume_id string, request_author string, "
        "request_title string, volume_author string, volume_title string"
    ),
    "pair_reviews": "review_id bigint, pair_id bigint, verdict string, reviewed_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return repartition_small_input(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same data folder."""
    return [read_table(spark, data_dir, name) for name in names]
