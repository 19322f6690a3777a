"""Byte-level BPE tokenization of a tiktoken vocabulary using SentencePiece.

Each byte maps to one character, so each token becomes a SentencePiece piece whose score is its negated rank.
The model is serialised directly with identity normalisation; no training is involved. Pieces are ordered by rank,
so piece ids equal token ranks. Decoding maps the pieces' characters back to bytes.
"""

import base64
import struct
from collections.abc import Iterator
from itertools import chain
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from balancete.functions.columns import ColumnLike, as_column
from balancete.llm.arrays import lengths_to_bounds, to_binaries, to_buffer
from balancete.llm.frames import BlockFunction, map_blocks, to_valid_utf8
from balancete.llm.text import (
    BYTE_ALPHABET,
    SPACE,
    TokenCache,
    as_objects,
    blocks,
    bytes_to_unicode,
    split_distinct_pieces,
)

# Pre-tokenization pattern of the public 50k byte-level vocabularies. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Field numbers and enum values from the SentencePiece model protobuf schema.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE, VOCAB_SIZE = 3, 4
NORMALIZER_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5
TYPE_UNKNOWN, TYPE_BPE = 2, 2

# SentencePiece requires an unknown piece. It is never emitted and cannot collide: byte-mapped tokens have no spaces.
UNKNOWN_PIECE = "<not used>"


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_message(fields: dict[int, int | float | bytes]) -> bytes:
    """Encode integer, 32-bit float and bytes fields as a protobuf message."""
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
    return encoded


def serialize_model(tokens: list[bytes]) -> bytes:
    """Serialise a SentencePiece BPE model in which piece id `rank` represents `tokens[rank]`."""
    mapped_tokens = bytes_to_unicode(pa.array(tokens))
    pieces = [
        {PIECE_TEXT: piece.encode(), PIECE_SCORE: -float(rank)}
        for rank, piece in enumerate(mapped_tokens)
    ]
    pieces.append({PIECE_TEXT: UNKNOWN_PIECE.encode(), PIECE_TYPE: TYPE_UNKNOWN})
    normalizer_spec = {
        NORMALIZER_NAME: b"identity",
        ADD_DUMMY_PREFIX: 0,
        REMOVE_EXTRA_WHITESPACES: 0,
        ESCAPE_WHITESPACES: 0,
    }
    trainer_spec = {MODEL_TYPE: TYPE_BPE, VOCAB_SIZE: len(pieces)}
    encoded_pieces = b"".join(
        _encode_protobuf_message({PIECES: _encode_protobuf_message(piece)})
        for piece in pieces
    )
    return encoded_pieces + _encode_protobuf_message(
        {
            TRAINER_SPEC: _encode_protobuf_message(trainer_spec),
            NORMALIZER_SPEC: _encode_protobuf_message(normalizer_spec),
        }
    )


def _find_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the pre-token boundaries that can be detected from two adjacent ASCII characters."""
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_visible = (data > SPACE) & (data < 0x7F)
    return (np.roll(is_letter, 1) & ~is_letter & (data < 0x80)) | (
        np.roll(is_visible, 1) & (data == SPACE)
    )


class ByteBpeTokenizer:
    """Byte-level BPE tokenizer that exposes `encode` and `decode` as column functions.

    Both operate row by row without a shuffle, so duplicate rows, other columns and empty tables are unaffected. Each
    text is encoded in a single task, which needs about 20 times the text's size in memory.
    """

    def __init__(self, rank_file: str | PathLike):
        lines = map(
            bytes.split, filter(None, Path(rank_file).read_bytes().splitlines())
        )
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if (
            set(tokens) != set(range(len(tokens)))
            or sum(len(token) == 1 for token in tokens.values()) != 256
        ):
            raise ValueError(
                f"{rank_file} must rank its tokens from 0 without gaps, and hold every single byte."
            )
        self.size = len(tokens)
        self.model = serialize_model([tokens[rank] for rank in range(self.size)])

    def encode(self, text: ColumnLike = "text") -> Column:
        """Encode text as token ids, matching tiktoken without special tokens. Null or empty text yields no ids."""
        return map_blocks(to_valid_utf8(text), self._encoder, "array<int>")

    def decode(self, ids: ColumnLike) -> Column:
        """Decode token ids to bytes. A null array yields empty bytes; a null or unknown id raises an error."""
        return map_blocks(as_column(ids), self._decoder, "binary", block_size=2**20)

    def round_trip(self, text: ColumnLike = "text") -> Column:
        """Return a struct of token `ids` and their `decoded` bytes, to verify the encoding in a single pass."""

        def make_round_trip_fn() -> BlockFunction:
            encode, decode = self._encoder(), self._decoder()
            return lambda texts: pa.StructArray.from_arrays(
                [ids := encode(texts), decode(ids)], ["ids", "decoded"]
            )

        return map_blocks(
            to_valid_utf8(text),
            make_round_trip_fn,
            "struct<ids: array<int>, decoded: binary>",
        )

    def _load(self) -> tuple[SentencePieceProcessor, list[str]]:
        processor = SentencePieceProcessor(model_proto=self.model)
        return processor, processor.id_to_piece(list(range(self.size)))

    def _encoder(self) -> BlockFunction:
        processor, pieces = self._load()
        ranks = {piece: rank for rank, piece in enumerate(pieces)}
        splitter = Split(Regex(SPLIT_PATTERN), "isolated")

        def pre_tokenize(chunk: str) -> list[str]:
            is_single_word = chunk.removeprefix(" ").isalpha()
            return (
                [chunk]
                if is_single_word
                else [match for match, _ in splitter.pre_tokenize_str(chunk)]
            )

        def encode_chunks(chunks: pa.Array) -> Iterator[list[int]]:
            for block in blocks(chunks, 2**15):
                pre_tokens_per_chunk = list(
                    map(pre_tokenize, as_objects(chunks[block]))
                )
                mapped_pre_tokens = bytes_to_unicode(
                    pa.array(chain.from_iterable(pre_tokens_per_chunk), pa.string())
                )
                bpe_results = zip(
                    mapped_pre_tokens,
                    processor.encode(mapped_pre_tokens, num_threads=1),
                )
                # As in tiktoken, a pre-token in the vocabulary is emitted as one token even if no merges produce it.
                encoded = (
                    [ranks[pre_token]] if pre_token in ranks else ids
                    for pre_token, ids in bpe_results
                )
                for pre_tokens in pre_tokens_per_chunk:
                    yield [token_id for _ in pre_tokens for token_id in next(encoded)]

        cache = TokenCache(encode_chunks)
        return lambda texts: cache.join(
            *split_distinct_pieces(texts, _find_chunk_starts)
        )

    def _decoder(self) -> BlockFunction:
        unicode_to_byte = str.maketrans(BYTE_ALPHABET, "".join(map(chr, range(256))))
        tokens = pa.array(
            [
                piece.translate(unicode_to_byte).encode("latin-1")
                for piece in self._load()[1]
            ]
        )

        def decode(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            if ((ids < 0) | (ids >= len(tokens))).any():
                raise ValueError(f"Token ids must lie between 0 and {len(tokens) - 1}.")
            data, token_bounds = to_buffer(tokens.take(ids))
            return to_binaries(
                data,
                token_bounds[
                    lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
                ],
            )

        return decode
