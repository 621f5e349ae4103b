"""Contract tests for all operators: empty input, pass-through columns and invalid UTF-8."""

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import queries
from shelfmark.llm.embedding_dedup import link_embeddings
from shelfmark.llm.jaccard_join import JaccardJoin
from shelfmark.llm.licenses import scan_licenses
from shelfmark.llm.lm_scoring import score_documents
from shelfmark.llm.packing import pack_documents
from shelfmark.llm.quality import clean_lines
from shelfmark.llm.sentence_pieces import round_trip
from shelfmark.llm.sharding import assign_shards
from shelfmark.llm.substring_dedup import remove_duplicate_spans
from shelfmark.llm.toxicity import score_toxicity
from shelfmark.llm.toxicity_model import ToxicityModel
from tests.compare import assert_same_rows
from tests.llm.corpus import CLASHING_COLUMNS, documents, with_clashing_columns

OPERATORS = {
    "embeddings": link_embeddings,
    "pieces": lambda df: round_trip(df, queries.tokenizer_file(queries.PIECE_MODEL)),
    "sharding": lambda df: assign_shards(df, 2),
    "substrings": lambda df: remove_duplicate_spans(df, window=2),
    "licenses": scan_licenses,
    "packing": lambda df: pack_documents(
        df, queries.tokenizer_file(queries.PACKING_TOKENIZER)
    ),
    "language_model": lambda df: score_documents(df, df.coalesce(1)),
    "jaccard": lambda df: JaccardJoin(df).components(),
    "toxicity": lambda df: score_toxicity(
        df, ToxicityModel.fit(pa.array(["a", "b"]), np.arange(2), 0.5, steps=2)
    ),
    "quality": clean_lines,
}


@pytest.fixture
def table(spark):
    df = documents(
        spark,
        [(1, "a b c"), (2, "a b c"), (3, None), (4, "All rights reserved.")],
        partitions=1,
    )
    return df.selectExpr(
        "int(doc_id)",
        "text",
        "doc_id AS vec_id",
        "array(1F, float(doc_id)) AS embedding",
        "0 label",
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_extra_columns_and_empty_input(table, name):
    baseline_df = OPERATORS[name](table)
    extra_cols_df = OPERATORS[name](with_clashing_columns(table))
    rows = extra_cols_df.collect()
    assert_same_rows(
        [[row[column] for column in baseline_df.columns] for row in rows], baseline_df
    )
    if name not in ("packing", "jaccard"):
        passthrough_cols = [
            column
            for column in CLASHING_COLUMNS
            if column.lower() not in baseline_df.columns
        ]
        assert all(
            row[column] == "extra" for row in rows for column in passthrough_cols
        )

    empty_df = OPERATORS[name](table.where("doc_id < 0"))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize("name", [name for name in OPERATORS if name != "embeddings"])
def test_handles_invalid_utf8(spark, name):
    # Deliberately corrupted bytes.
    invalid_df = spark.range(2).selectExpr(
        "id AS doc_id", "string(X'61FF20C320E38120622E') AS text"
    )
    result = OPERATORS[name](invalid_df)
    assert len(result.selectExpr("hash(*)").collect()) == 2
