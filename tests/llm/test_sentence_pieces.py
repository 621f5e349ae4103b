import hashlib
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfmark.llm import queries
from shelfmark.llm.prefix_table import PrefixTable
from shelfmark.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents
from shelfmark.llm.token_memo import TokenCache
from shelfmark.llm.words import Words
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    random_words,
    shared_data_dir,
    read_shared_rows,
    with_edge_case_rows,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "▁",
    "\n",
    "a",
    "aa",
    "the",
    "ing",
    "-",
    "----",
    "*",
    "=",
    ".",
    "0",
    "é",
    "梦",
    "🙂",
]


@pytest.fixture(scope="module")
def model_path():
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path, add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def codec(library):
    return PieceCodec(library.serialized_model_proto())


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def reference_bpe_merge(text, scores):
    symbols = list(text)
    while candidates := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@settings(deadline=None, max_examples=300)
@given(st.randoms(use_true_random=True), st.text("abc", max_size=40))
def test_prefix_table_matches_reference_bpe_with_tied_scores(rng, text):
    pieces = [
        "".join(letters)
        for size in (2, 3, 4, 5)
        for letters in product("ab", repeat=size)
    ]
    scores = {
        piece: rng.randrange(4)
        for piece in rng.sample(pieces, rng.randrange(len(pieces)))
    }
    assert PrefixTable(scores).split(text) == reference_bpe_merge(text, scores)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        max_size=5,
    )
)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        packed(library.encode(text)) for text in texts
    ]


def test_encode_matches_sentencepiece_for_all_pieces_and_space_runs(codec, library):
    texts = [
        *library.id_to_piece(list(range(len(library)))),
        *(" " * n + suffix for n in range(70) for suffix in ("", "a")),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        packed(library.encode(text)) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 3) | st.integers(0, 270) | st.integers(0, 31_999),
            max_size=12,
        ),
        max_size=4,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library, sequences):
    decoded = codec.decode(
        pa.array(list(map(packed, sequences)), pa.binary())
    ).to_pylist()
    assert decoded == [library.decode(ids) if ids else "" for ids in sequences]


def test_cache_reset_at_capacity_preserves_results():
    cache = TokenCache(
        lambda words: [word.upper().encode() for word in words], capacity=8
    )
    rng = random.Random(7)
    for _ in range(20):
        text = random_words(rng, 30, vocabulary=20)
        words = Words(pa.array([" ".join(text)]))
        assert (
            cache.ids(words, words.bounds)[0].tobytes()
            == "".join(text).upper().encode()
        )


def test_round_trips_edge_case_rows(spark, library, model_path):
    rng = random.Random(8)
    rows = with_edge_case_rows(
        [" ".join(random_words(rng, size)) for size in (1, 5, 50, 500, 600_000)]
    )
    result = decode_documents(
        encode_documents(documents(spark, rows), model_path), model_path
    )
    encoded = [(doc_id, text, library.encode(text or "")) for doc_id, text in rows]
    assert_same_rows(
        result,
        [
            (doc_id, text, packed(ids), library.decode(ids))
            for doc_id, text, ids in encoded
        ],
    )
    assert (
        decode_documents(spark.sql("SELECT binary(NULL) AS ids"), model_path)
        .first()
        .decoded
        == ""
    )


def test_query_matches_sentencepiece(spark, library):
    encoded = [
        (doc_id, library.encode(text or ""))
        for doc_id, text in read_shared_rows("documents", "doc_id", "text")
    ]
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (packed(ids), library.decode(ids).encode())
            ),
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(
        queries.sentencepiece_round_trip(spark, shared_data_dir()), expected
    )
