import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmark.llm import queries
from shelfmark.llm.packing import (
    BestFitPacker,
    _DocumentChunker,
    _packing_group,
    assemble_sequences,
    pack_documents,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    random_words,
    shared_data_dir,
    read_shared_rows,
    with_edge_case_rows,
)


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def gapless_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset
            == sum(other.length for other in sequences[chunk.sequence_id])
            <= capacity - chunk.length
        )
        sequences[chunk.sequence_id].append(chunk)
    return sequences


@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_packer_selects_best_fit_bin(case):
    capacity, lengths = case
    packer = BestFitPacker(capacity)
    bin_loads = defaultdict(int)
    for length in lengths:
        best_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        bin_id, offset = packer.place(length)
        assert offset == bin_loads[bin_id] == best_load
        bin_loads[bin_id] += length


def test_per_word_tokenization_matches_full_text_tokenization():
    fragments = [
        *"aZ9 \t\n\x0b\x1c\x85\xa0\u2003\u0301\u0323\u0344İΣßÅ각日🙂'.",
        "\u1100\u1161",
        "'s",
        "<|endoftext|>",
    ]
    rng = random.Random(24)
    path = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(20)))) for i in range(20_000)
    ]
    ids, texts = map(pa.array, zip(*rows))
    token_bytes = _DocumentChunker(Path(path).read_text(encoding="utf-8"), 2048, 0).cut(
        texts, ids
    )[-1]
    assert token_bytes.to_pylist() == [
        chunk[-1] for chunk in expected_pieces(rows, path, 2048)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    texts = [" ".join(random_words(rng, rng.randrange(1, 40))) for _ in range(200)]
    return with_edge_case_rows(
        [*texts, "a " * 63, "a " * 64, "a " * 127, " ".join(random_words(rng, 20_000))]
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_sequences_contain_every_token_exactly_once(spark, rows, name):
    path = queries.tokenizer_file(name)
    packed_df = pack_documents(documents(spark, rows), path, capacity=64, lot_size=60)
    chunks = packed_df.collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected_pieces(rows, path, 64))
    expected = [
        (
            sequence_id,
            b"".join(c.ids for c in sequence),
            [c.doc_id for c in sequence],
            [c.length for c in sequence],
        )
        for sequence_id, sequence in gapless_sequences(chunks, 64).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


@pytest.mark.parametrize("lot_size", [7, 1000])
def test_matches_global_best_fit_decreasing_for_any_group_size(spark, rows, lot_size):
    path = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    chunks = pack_documents(
        documents(spark, rows), path, capacity=64, lot_size=lot_size
    ).collect()
    bin_loads = []
    for length in sorted((chunk.length for chunk in chunks), reverse=True):
        if best_load := max(
            (load for load in bin_loads if load + length <= 64), default=0
        ):
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert sorted(
        sum(c.length for c in sequence)
        for sequence in gapless_sequences(chunks, 64).values()
    ) == sorted(bin_loads)


def test_packing_is_independent_of_partitioning_and_downstream_filters(spark, rows):
    path = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    chunks = pack_documents(
        documents(spark, rows, 1), path, capacity=64, lot_size=60
    ).collect()
    repacked_df = pack_documents(
        documents(spark, rows[::-1], 5), path, capacity=64, lot_size=60
    )
    assert_same_rows(
        repacked_df.where("length < 20"),
        [chunk for chunk in chunks if chunk.length < 20],
    )


def test_skewed_doc_id_is_spread_across_packing_groups(spark):
    duplicates_df = spark.range(0, 600, 1, 6).selectExpr(
        "1 AS doc_id", "'the same' AS text"
    )
    chunks = pack_documents(
        duplicates_df, queries.tokenizer_file(queries.PACKING_TOKENIZER), lot_size=100
    ).collect()
    assert len(chunks) == 600 and len(gapless_sequences(chunks, 2048)) == 1
    assert (
        duplicates_df.selectExpr("bigint(doc_id) AS doc_id", "0 AS piece")
        .select(_packing_group(duplicates_df, 100))
        .distinct()
        .count()
        > 1
    )


def test_query_sequence_count_is_near_lower_bound(spark):
    chunks = queries.best_fit_packing(spark, shared_data_dir()).collect()
    path = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    expected = expected_pieces(
        read_shared_rows("documents", "doc_id", "text"), path, 2048
    )
    assert_same_rows(
        [chunk[:5] for chunk in chunks],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    assert len(gapless_sequences(chunks, 2048)) <= 1.01 * math.ceil(
        sum(chunk.length for chunk in chunks) / 2048
    )
