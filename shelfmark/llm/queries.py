"""Queries that apply each corpus operator, with production parameters, to a full table in a data directory.

Large results, such as texts and token ids, are reported by their sizes and digests.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, regexp_extract_all, sha2

from shelfmark.llm.embedding_dedup import link_embeddings
from shelfmark.llm.jaccard_join import JaccardJoin
from shelfmark.llm.licenses import scan_licenses
from shelfmark.llm.lm_scoring import score_documents
from shelfmark.llm.packing import pack_documents
from shelfmark.llm.quality import clean_lines
from shelfmark.llm.sentence_pieces import round_trip
from shelfmark.llm.sharding import assign_shards
from shelfmark.llm.substring_dedup import remove_duplicate_spans
from shelfmark.llm.token_memo import TOKEN_ID
from shelfmark.llm.toxicity import score_toxicity, train_toxicity
from shelfmark.llm.toxicity_model import ToxicityModel
from shelfmark.llm.words import WORD_PATTERN

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SHARDS = 24
# The fold (one of five) that each model holds out from training for evaluation.
TOXICITY_FOLD, LANGUAGE_MODEL_FOLD = 0, 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def reference_sql(query_name: str) -> str:
    """Return the independent DuckDB reference SQL for one of the three deduplication queries."""
    return (
        resources.files(__package__)
        .joinpath(f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo 5, equals ``fold``; false for a null id."""
    return expr(f"crc32(string(doc_id)) % 5 <=> {fold}")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label vectors at cosine similarity >= 0.93, and keep one per component."""
    components = link_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report its token count and the digests of both results."""
    return round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL)
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {TOKEN_ID.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def feistel_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards balanced by row count, and report each document's stored size.

    A null text has the same size and checksum as an empty string.
    """
    return assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "coalesce(crc32(text), 0) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that appear in an earlier document, and report the digest of the remaining words."""
    deduplicated = remove_duplicate_spans(
        read_table(spark, data_dir, "documents"), window=50
    )
    kept_words = regexp_extract_all("kept_text", lit(WORD_PATTERN), 0)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(concat_ws(" ", kept_words), 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document declares, and report the text of its best-matching notice."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "license",
        "dice",
        "get(notices, 0).text AS notice",
        "size(notices) AS n_notices",
        "licenses",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens, and report each piece's position and checksum."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack the given documents and return the :func:`best_fit_packing` columns, followed by each piece's ``ids``."""
    return pack_documents(documents, tokenizer_file(PACKING_TOKENIZER)).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def maxent_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on an 80% split, and with a unigram baseline."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    documents = documents.withColumn("held_out", in_fold(LANGUAGE_MODEL_FOLD))
    return score_documents(documents, documents.where("NOT held_out"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at a 90% Jaccard similarity threshold on three-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    ).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on an 80% split of the labels."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(TOXICITY_FOLD).alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the classifier used by :func:`toxicity_scores`."""
    train_labels = read_table(spark, data_dir, "labels").where(~in_fold(TOXICITY_FOLD))
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def line_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, the number of lines each rule removes, and whether it is kept."""
    return clean_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text", "clean_text")
