"""Byte-level BPE tokenization with a pretrained vocabulary, using sentencepiece's merge loop.

No training is involved. The vocabulary is serialized directly into a sentencepiece BPE model: each byte maps to one
character, each token is a piece scored by its negative rank, and normalisation is the identity. Merging the
highest-scoring pair first is therefore equivalent to merging the lowest rank first, and a piece's id is its rank.
Texts are split into pre-tokens, which are encoded separately; decoding maps pieces back to their bytes.
"""

import base64
import codecs
import os
import struct
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.llm.batches import lists, sizes_to_offsets, iter_text_slices
from waybill.llm.pre_tokens import SPLIT_PATTERN, validate_pattern, make_splitter
from waybill.llm.rows import sanitize_text

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Visible ASCII maps to itself. Other bytes are shifted by 256 to avoid characters sentencepiece treats specially.
BYTE_TO_PIECE = "".join(
    chr(byte if 0x21 <= byte <= 0x7E else byte + 0x100) for byte in range(256)
)
PIECE_TO_BYTE = {ord(character): byte for byte, character in enumerate(BYTE_TO_PIECE)}
# Reserved pieces that no byte maps to: the pre-token separator and the unknown piece that sentencepiece requires.
BOUNDARY, UNKNOWN = "\u0200", "\u0201"
# Larger slices have a higher share of duplicate pre-tokens, which are encoded only once.
SLICE_BYTES = 2**22

# Enum values from sentencepiece's model format.
BPE_MODEL, NORMAL_PIECE, UNKNOWN_PIECE = 2, 1, 2


def read_ranks(path: str | None = None) -> list[bytes]:
    """Read tokens from a local rank file, in rank order. Defaults to the 50k vocabulary in `TOKENIZER_DIR`."""
    require(
        path or "TOKENIZER_DIR" in os.environ, "name a rank file or set TOKENIZER_DIR"
    )
    fields = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        .read_bytes()
        .split()
    )
    ranked = sorted(
        zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2]), strict=True)
    )
    require(
        [rank for rank, _ in ranked] == list(range(len(ranked))),
        "ranks must run from 0 without gaps",
    )
    return [token for _, token in ranked]


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize a sentencepiece model with token ranks as piece ids, followed by the boundary and unknown pieces."""
    require(
        {bytes([byte]) for byte in range(256)} <= set(tokens),
        "every single byte must be a token",
    )
    require(len(set(tokens)) == len(tokens), "a token occurs twice")
    # An empty token is never emitted, but it needs a placeholder to reserve its id.
    normal_pieces = [*(_to_piece(token) or UNKNOWN * 2 for token in tokens), BOUNDARY]
    typed_pieces = [
        *((piece, NORMAL_PIECE) for piece in normal_pieces),
        (UNKNOWN, UNKNOWN_PIECE),
    ]
    pieces = [
        _encode_protobuf_message((1, piece.encode()), (2, -float(rank)), (3, kind))
        for rank, (piece, kind) in enumerate(typed_pieces)
    ]
    trainer_spec = _encode_protobuf_message((3, BPE_MODEL), (4, len(pieces)))
    # Set the normalizer name and disable the dummy prefix, whitespace trimming and whitespace escaping.
    normalizer_spec = _encode_protobuf_message((1, b"identity"), (3, 0), (4, 0), (5, 0))
    return _encode_protobuf_message(
        *((1, piece) for piece in pieces), (2, trainer_spec), (3, normalizer_spec)
    )


def _to_piece(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", BYTE_TO_PIECE)[0]


def _from_piece(piece: str) -> bytes:
    return codecs.charmap_encode(piece, "ignore", PIECE_TO_BYTE)[0]


def _encode_protobuf_message(*fields: tuple[int, bytes | float | int]) -> bytes:
    """Encode (field number, value) pairs in the protobuf wire format."""
    encoded = []
    for field_number, value in fields:
        if isinstance(value, bytes):
            encoded += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            encoded += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            encoded += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(encoded)


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )


class BpeCodec:
    """Encodes and decodes Arrow arrays inside a task."""

    def __init__(self, model: bytes, pattern: str):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = make_splitter(pattern)
        self._boundary = self._processor.piece_to_id(BOUNDARY)
        pieces = self._processor.id_to_piece(list(range(self._boundary)))
        self._tokens = pa.array(map(_from_piece, pieces), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Each distinct pre-token is encoded only once."""
        split_texts = self._split(texts)
        pre_tokens = split_texts.values.dictionary_encode()
        encoded = self._merge(pre_tokens.dictionary.to_pylist()).take(
            pre_tokens.indices
        )
        return lists(
            encoded.offsets.to_numpy()[split_texts.offsets.to_numpy()], encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        pieces = lists(
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
            self._tokens.take(valid_ids),
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(pieces, b""), None)

    def _merge(self, pre_tokens: list[bytes], batch_size: int = 16) -> pa.ListArray:
        """Apply BPE merges to pre-tokens in small batches, reducing calls while keeping the pair queue small."""
        delimited = [_to_piece(pre_token) + BOUNDARY for pre_token in pre_tokens]
        batches = [
            "".join(delimited[start : start + batch_size])
            for start in range(0, len(delimited), batch_size)
        ]
        ids = np.fromiter(
            chain.from_iterable(map(self._processor.encode, batches)), np.int32
        )
        boundaries = np.flatnonzero(ids == self._boundary)
        return lists(
            np.append(0, boundaries - np.arange(len(boundaries))),
            np.delete(ids, boundaries),
        )


class BpeTokenizer:
    """Provides tokenization column functions for one vocabulary. The model is broadcast once.

    Each row is processed independently and without truncation, so duplicate rows and other columns do not affect
    the result. There are no special tokens; their strings are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
    ):
        validate_pattern(pattern)
        self._model = spark.sparkContext.broadcast(serialize_model(tokens))
        self._pattern = pattern

    def codec(self) -> BpeCodec:
        """Create a codec for use inside a task."""
        return BpeCodec(self._model.value, self._pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text returns an empty array."""
        return self._over_texts(text, BpeCodec.encode, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, which may not be valid UTF-8.

        Returns null if the array is null or contains a null or unknown id.
        """

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self.codec().decode, batches)

        return decode_ids(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token `ids` and their `decoded` bytes, to verify the encoding in the same pass."""

        def encode_and_decode(codec: BpeCodec, texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

        return self._over_texts(
            text, encode_and_decode, "ids array<int>, decoded binary"
        )

    def _over_texts(
        self,
        text: Column | str,
        func: Callable[[BpeCodec, pa.Array], pa.Array],
        return_type: str,
    ) -> Column:
        """Apply `func` in an Arrow UDF, yielding results per slice because token ids use more memory than text."""

        @F.arrow_udf(return_type)
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = self.codec()
            for batch in batches:
                yield from (
                    func(codec, texts) for texts in iter_text_slices(batch, SLICE_BYTES)
                )

        return encode_texts(sanitize_text(text))
