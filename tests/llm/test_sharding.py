import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfmark.llm import queries
from shelfmark.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    random_words,
    shared_data_dir,
    read_shared_rows,
    with_edge_case_rows,
)


def assert_gapless_and_balanced(rows, n_shards):
    assert sorted(row.slot * n_shards + row.shard for row in rows) == list(
        range(len(rows))
    )
    assert all(0 <= row.shard < n_shards for row in rows)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    return with_edge_case_rows(
        [" ".join(random_words(rng, size)) for size in (*range(1, 100), 200_000)]
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=-3)
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions)
        == permutation.inverse(positions).tolist()
        == list(range(size))
    )
    with pytest.raises(ValueError):
        permutation.forward([size])


def test_large_permutation_is_uncorrelated_across_adjacent_indices_and_seeds():
    first, second = (
        FeistelPermutation(10**15, seed).forward(np.arange(20_000)) for seed in (0, 1)
    )
    assert (
        abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.03
        and abs(np.corrcoef(first, second)[0, 1]) < 0.03
    )
    assert np.bincount(first % 24).min() > 700


def test_shard_assignment_follows_id_order_regardless_of_partitioning(spark, rows):
    assignments = assign_shards(documents(spark, rows, 1), 7, seed=5).collect()
    assert_same_rows([row[:2] for row in assignments], rows)
    assert_gapless_and_balanced(assignments, 7)
    assert_same_rows(
        assign_shards(documents(spark, rows[::-1], 6), 7, seed=5), assignments
    )
    assignments.sort(key=lambda row: row.row_number)
    assert [row.doc_id for row in assignments] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    positions = FeistelPermutation(len(rows), 5).forward(np.arange(len(rows)))
    assert [row.slot * 7 + row.shard for row in assignments] == positions.tolist()


def test_exact_duplicates_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = session.range(0, 4000, 1, 16).selectExpr(
        "id DIV 5000 AS doc_id", "'same' AS text"
    )
    assignments = (
        assign_shards(duplicates_df, 3)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert_gapless_and_balanced(assignments, 3)
    assert max(Counter(row.task for row in assignments).values()) <= 1000


def test_slot_determines_output_file_and_row_offset(spark, rows, tmp_path):
    write_shards(
        assign_shards(documents(spark, rows), 2),
        str(tmp_path / "shards"),
        rows_per_file=25,
    )
    for shard in range(2):
        slots = list(range(len(rows[shard::2])))
        for block in range(3):
            (file,) = tmp_path.glob(f"shards/shard={shard}/block={block}/*.parquet")
            assert (
                pq.read_table(file)["slot"].to_pylist()
                == slots[25 * block : 25 * (block + 1)]
            )


def test_query_returns_every_document_exactly_once(spark):
    assignments = queries.feistel_sharding(spark, shared_data_dir()).collect()
    assert_gapless_and_balanced(assignments, 24)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_shared_rows("documents", "doc_id", "text")
    ]
    assert_same_rows(
        [row[:4] for row in assignments],
        [(i, len(text) + 8, zlib.crc32(text), "rows") for i, text in texts],
    )


def test_query_treats_null_text_as_empty(spark, tmp_path):
    documents(spark, [(1, None), (2, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        queries.feistel_sharding(spark, str(tmp_path)).select("size", "text_crc32"),
        [(8, 0), (8, 0)],
    )
