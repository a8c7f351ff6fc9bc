"""Byte-level BPE using a SentencePiece model built directly from a token rank table.

Each byte maps to one character and each token to a piece scored by its negative rank, with an
identity normaliser. SentencePiece merges the highest-scoring adjacent pair first, leftmost on
ties, which reproduces the merge order defined by the ranks. No training is involved.
"""

import base64
import os
import struct
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from latebird.llm import batches
from latebird.llm.rows import ROW_COL, pack_rows, unpack_rows

# Pre-tokenisation pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. tiktoken still treats them as symbols, so they are
# split the same way here. This keeps token ids stable across versions of the regex package.
NEWER_UNICODE_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_LETTER_RE = regex.compile(
    "[%s]"
    % regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_UNICODE_LETTERS
    )
)

# Byte b maps to the character U+0100 + b, a letter with no special meaning in SentencePiece.
_TO_PIECE = {byte: 0x100 + byte for byte in range(256)}
_TO_BYTE = {code_point: byte for byte, code_point in _TO_PIECE.items()}
_MAX_CACHE_BYTES = 2**26
_BYTES_PER_ENTRY = 160


@dataclass(frozen=True)
class Vocabulary:
    """Tokens ordered by rank, which is also the token id, and the pre-tokenisation pattern."""

    tokens: Sequence[bytes]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, filename: str = "byte_bpe_50k.tiktoken", directory: str | None = None
    ) -> "Vocabulary":
        """Load a vocabulary file containing one base64-encoded token and its rank per line.

        ``directory`` defaults to ``$TOKENIZER_DIR``. The vocabulary is serialised with each task,
        so executors do not need access to the file.
        """
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
        ) as vocab_file:
            entries = filter(None, map(bytes.split, vocab_file))
            tokens_by_rank = {
                int(rank): base64.b64decode(token) for token, rank in entries
            }
        single_byte_tokens = {
            token for token in tokens_by_rank.values() if len(token) == 1
        }
        if (
            sorted(tokens_by_rank) != list(range(len(tokens_by_rank)))
            or len(single_byte_tokens) < 256
        ):
            raise ValueError(
                f"{filename} must have ranks without gaps, and a token for every byte"
            )
        return cls([tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    def model_proto(self) -> bytes:
        """Serialise the vocabulary as a SentencePiece model whose ids equal the token ranks."""
        normal, unknown, control, bpe = 1, 2, 3, 2
        pieces = [
            (
                (_token_to_piece(token), -rank, normal)
                if token
                else (f"<empty {rank}>", 0, control)
            )
            for rank, token in enumerate(self.tokens)
        ]
        # ModelProto field numbers: 1 pieces (1 text, 2 score, 3 type), 2 trainer (3 model type),
        # 3 normaliser (1 name, 3 dummy prefix, 4 remove extra whitespace, 5 escape whitespace).
        entries = [
            _encode_protobuf_field(
                1,
                _encode_protobuf_field(1, text.encode())
                + _encode_protobuf_field(2, float(score))
                + _encode_protobuf_field(3, piece_type),
            )
            for text, score, piece_type in [*pieces, ("<unk>", 0, unknown)]
        ]
        normaliser = (
            _encode_protobuf_field(1, b"identity")
            + _encode_protobuf_field(3, 0)
            + _encode_protobuf_field(4, 0)
            + _encode_protobuf_field(5, 0)
        )
        return b"".join(
            [
                *entries,
                _encode_protobuf_field(2, _encode_protobuf_field(3, bpe)),
                _encode_protobuf_field(3, normaliser),
            ]
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise the full ``text`` into ``token_ids``, overwriting that column if it exists.

    Special tokens are neither added nor recognised. Null or empty text yields no ids, and invalid
    UTF-8 is replaced with U+FFFD. Rows are encoded independently without a shuffle, so duplicate
    rows get the same ids and empty input produces empty output.
    """
    codec = _Codec(vocabulary.model_proto(), vocabulary.pattern)
    token_ids = batches.apply_arrow_udf(
        codec.encode, batches.encode_utf8("text"), "array<int>"
    )
    return docs.withColumn("token_ids", token_ids)


def decoded(token_ids_col: str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, returning null if the array is null or contains an invalid id."""
    codec = _Codec(vocabulary.model_proto(), vocabulary.pattern)
    return batches.apply_arrow_udf(codec.decode, F.col(token_ids_col), "binary")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, following the same rules as ``encode``.

    Adds ``token_ids``, ``packed_ids`` (the same ids as little-endian uint32 bytes), and the
    ``decoded`` bytes.
    """
    codec = _Codec(vocabulary.model_proto(), vocabulary.pattern)
    schema = "token_ids array<int>, packed_ids binary, decoded binary"
    encoded_df = pack_rows(
        docs,
        coded=batches.apply_arrow_udf(
            codec.round_trip, batches.encode_utf8("text"), schema
        ),
    )
    return unpack_rows(
        encoded_df.select(ROW_COL, "coded.*"), "token_ids", "packed_ids", "decoded"
    )


class _Codec:
    """Per-task SentencePiece codec that caches the token ids of recently seen pre-tokens."""

    def __init__(self, model_proto: bytes, pattern: str) -> None:
        self._model_proto = model_proto
        self._pattern = regex.compile(pattern)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        self._has_later_letters = False

    def encode(self, texts: pa.Array) -> pa.Array:
        decoded_texts = [text.decode(errors="replace") for text in texts.to_pylist()]
        pre_token_lists = list(map(self._pattern.findall, decoded_texts))
        cache_misses = self._unknown(pre_token_lists)
        # Letters added after Unicode 16 are rare, so only search the distinct pre-tokens for them.
        self._has_later_letters = bool(
            _NEWER_UNICODE_LETTER_RE.search(
                "".join(filterfalse(str.isascii, cache_misses))
            )
        )
        if self._has_later_letters:
            pre_token_lists = list(map(self._split_later_letters, decoded_texts))
            cache_misses = self._unknown(pre_token_lists)
        self._learn(cache_misses)
        packed_ids = [
            b"".join(map(self._known.__getitem__, pre_tokens))
            for pre_tokens in pre_token_lists
        ]
        return batches.to_list_array(
            [np.frombuffer(ids, np.int32) for ids in packed_ids]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        offsets = np.cumsum([0, *lengths], dtype=np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        id_lists = self.encode(texts)
        return batches.to_struct_array(
            token_ids=id_lists,
            packed_ids=pa.array(
                ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists
            ),
            decoded=self.decode(id_lists),
        )

    def _split_later_letters(self, text: str) -> list[str]:
        masked_text = _NEWER_UNICODE_LETTER_RE.sub("\ufffd", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _unknown(self, pre_token_lists: list[list[str]]) -> list[str]:
        """Return the distinct pre-tokens missing from the cache.

        The cache is cleared first if it exceeds its size limit or newer Unicode letters were seen,
        since those letters are only detected among cache misses.
        """
        if self._known_bytes > _MAX_CACHE_BYTES or self._has_later_letters:
            self._known, self._known_bytes = {}, 0
        return list(set().union(*pre_token_lists).difference(self._known))

    def _learn(self, pre_tokens: list[str]) -> None:
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        id_lists = self._processor.encode(pieces, num_threads=1)
        self._known.update(
            zip(
                pre_tokens, (array("i", ids).tobytes() for ids in id_lists), strict=True
            )
        )
        self._known_bytes += _BYTES_PER_ENTRY * len(pre_tokens) + 4 * sum(
            map(len, pieces)
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model_proto)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, excluding the model's final ``<unk>`` piece."""
        ids = list(range(len(self._processor) - 1))
        pieces = zip(
            self._processor.id_to_piece(ids),
            self._processor.is_control(ids),
            strict=True,
        )
        texts = [
            "" if is_empty else piece.translate(_TO_BYTE) for piece, is_empty in pieces
        ]
        return pa.array([text.encode("latin-1") for text in texts])


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_PIECE)


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
