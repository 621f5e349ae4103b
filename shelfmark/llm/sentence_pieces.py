"""Shuffle-free encoding and decoding with a SentencePiece BPE model.

The sentencepiece library is only used to load the model and normalise characters. Tokenization is done
by a :class:`PrefixTable` and matches the library's output. Token ids are stored as one binary value per
document, four little-endian bytes per id, which is the layout that data loaders memory-map.
"""

import re
from collections.abc import Callable
from functools import cached_property, partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from shelfmark.llm.arrays import sizes_to_offsets, from_binary, to_binary
from shelfmark.llm.batches import cache_per_worker, with_kernel_columns
from shelfmark.llm.prefix_table import PrefixTable
from shelfmark.llm.token_memo import TOKEN_ID, TokenCache
from shelfmark.llm.words import Spans

_SPACE_MARKER = "▁"
_SLICE_BYTES = 2 * 1024 * 1024
_PROBE_TEXT = "Internationalization,  unbelievably:\tthe 1234 naïve résumés\n\U000e0041 of thermodynamicists"


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, wrapped in BOS and EOS ids.

    Null text is encoded as an empty string. Rows are encoded independently, so document ids may be
    null or duplicated. ``model_path`` only needs to exist on the driver.
    """
    get_codec = _load_codec(documents.sparkSession, model_path)
    return with_kernel_columns(
        documents,
        ["text"],
        lambda texts: [get_codec().encode(texts)],
        "ids binary",
        _SLICE_BYTES,
    )


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null decodes to an empty string, and each invalid byte to U+FFFD."""
    get_codec = _load_codec(encoded_df.sparkSession, model_path)
    return with_kernel_columns(
        encoded_df,
        ["ids"],
        lambda ids: [get_codec().decode(ids)],
        "decoded string",
        _SLICE_BYTES,
    )


def round_trip(documents: DataFrame, model_path: str) -> DataFrame:
    """Apply :func:`encode_documents` and :func:`decode_documents` using a single Python worker per task."""
    get_codec = _load_codec(documents.sparkSession, model_path)

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = get_codec().encode(texts)
        return ids, get_codec().decode(ids)

    return with_kernel_columns(
        documents,
        ["text"],
        encode_and_decode,
        "ids binary, decoded string",
        _SLICE_BYTES,
    )


def _load_codec(spark: SparkSession, path: str) -> Callable[[], "PieceCodec"]:
    """Return a per-worker codec getter. The model must be BPE, with byte fallback and BOS/EOS ids."""
    model_proto = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)
    if (
        not processor.is_byte(processor.piece_to_id("<0x00>"))
        or min(processor.bos_id(), processor.eos_id()) < 0
    ):
        raise ValueError(f"{path} lacks byte pieces or begin and end ids")
    expected = _pack_ids(*processor.encode(_PROBE_TEXT, add_bos=True, add_eos=True))
    if PieceCodec(model_proto).encode(pa.array([_PROBE_TEXT]))[0].as_py() != expected:
        raise ValueError(f"{path} is not a model of the merge type")
    return cache_per_worker(spark, partial(PieceCodec, model_proto))


class PieceCodec:
    """SentencePiece encoder and decoder for Arrow arrays. Lookup tables are built lazily."""

    def __init__(self, model_proto: bytes):
        self._model = model_proto

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalized = [
            self._library.normalize(text).replace(_SPACE_MARKER.encode(), b" ")
            for text in raw_texts
        ]
        data = b"".join(normalized)
        text_offsets = sizes_to_offsets(list(map(len, normalized)))
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(byte_values) + 1, bool)
        if self._words_stand_alone:
            is_boundary[1:-1] = (byte_values[1:] == ord(" ")) & (
                byte_values[:-1] != ord(" ")
            )
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        ids = to_binary(
            *self._memo.ids(
                Spans(data, splits[:-1], splits[1:]),
                np.searchsorted(splits, text_offsets),
            )
        )
        bos = _pack_ids(self._library.bos_id())
        eos = _pack_ids(self._library.eos_id())
        return pc.binary_join_element_wise(bos, ids.cast(pa.binary()), eos, b"")

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each value of packed token ids to text."""
        values, offsets = from_binary(packed_ids)
        ids, offsets = (
            values.view(TOKEN_ID).astype(np.int64),
            offsets // TOKEN_ID.itemsize,
        )
        # Decode the first non-control piece of each text without the leading space added by encoding.
        non_control_idx = np.append(np.flatnonzero(~self._is_control[ids]), len(ids))
        first_idx = non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
        ids[first_idx[first_idx < offsets[1:]]] += len(self._library)
        surfaces = self._surfaces.take(ids)
        text_bytes, piece_offsets = from_binary(surfaces)
        try:
            return to_binary(text_bytes, piece_offsets[offsets]).cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    _decode_with_replacement(surfaces[a:b].to_pylist())
                    for a, b in zip(offsets, offsets[1:])
                ]
            )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _ids(self) -> dict[str, int]:
        """Mapping from each non-special piece to its id, with space markers replaced by plain spaces."""
        processor = self._library
        all_ids = list(range(len(self._library)))
        is_special = np.any(
            [
                check(all_ids)
                for check in (
                    processor.is_control,
                    processor.is_unknown,
                    processor.is_byte,
                )
            ],
            axis=0,
        )
        normal_ids = np.flatnonzero(~is_special).tolist()
        return {
            piece.replace(_SPACE_MARKER, " "): i
            for piece, i in zip(processor.id_to_piece(normal_ids), normal_ids)
        }

    @cached_property
    def _words_stand_alone(self) -> bool:
        """Whether words can be tokenized independently, i.e. pieces contain only leading spaces, if any."""
        return not any(" " in piece.lstrip(" ") for piece in self._ids)

    @cached_property
    def _byte_ids(self) -> list[int]:
        return [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    @cached_property
    def _memo(self) -> TokenCache:
        table = PrefixTable(
            dict(zip(self._ids, self._library.get_score(list(self._ids.values()))))
        )
        packed_ids = {piece: _pack_ids(i) for piece, i in self._ids.items()}

        def encode_bytes(character: str) -> bytes:
            return _pack_ids(*(self._byte_ids[byte] for byte in character.encode()))

        def encode_word(word: str) -> bytes:
            return b"".join(
                [
                    packed_ids.get(piece) or encode_bytes(piece)
                    for piece in table.split(word)
                ]
            )

        return TokenCache(lambda words: map(encode_word, words))

    @cached_property
    def _is_control(self) -> np.ndarray:
        return np.array(self._library.is_control(list(range(len(self._library)))))

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Decoded bytes by token id: all mid-text forms, followed by all start-of-text forms."""
        processor = self._library
        mid_forms = [b""] * len(processor)
        mid_forms[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for byte, i in enumerate(self._byte_ids):
            mid_forms[i] = bytes([byte])
        start_forms = list(mid_forms)
        dummy_prefix = (
            b" " if processor.normalize("a").startswith(_SPACE_MARKER) else b""
        )
        for piece, i in self._ids.items():
            mid_forms[i] = piece.encode()
            start_forms[i] = mid_forms[i].removeprefix(dummy_prefix)
        return pa.array(mid_forms + start_forms, pa.large_binary())


def _pack_ids(*ids: int) -> bytes:
    return b"".join(i.to_bytes(TOKEN_ID.itemsize, "little") for i in ids)


def _decode_with_replacement(surfaces: list[bytes]) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD. A character cannot span a control id (empty surface)."""
    segments = (
        b"".join(segment).decode(errors="surrogateescape")
        for _, segment in groupby(surfaces, bool)
    )
    return re.sub(r"[\udc80-\udcff]", "�", "".join(segments))
