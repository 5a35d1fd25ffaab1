"""Byte-level BPE tokenization with SentencePiece, using a vocabulary of ranked byte strings.

No training is involved. Each byte is mapped to a distinct character, so each token becomes a piece
whose score is its negated rank. SentencePiece then merges the lowest-ranked pair first and breaks
ties by leftmost position, matching rank-file tokenizers. A piece's ID is its rank.

Token IDs are stored as little-endian unsigned 32-bit integers in one binary value per document, the
format that training jobs memory-map.
"""

import base64
import codecs
import os
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from docketry.llm.arrays import to_binary_array, flatten_bytes, slices
from docketry.llm.columns import doc_id, text_or_empty

# The published pre-tokenization regex for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"
ID_TYPE = np.dtype("<u4")

# Byte n maps to U+0100 + n. SentencePiece treats none of these as whitespace or special characters.
_BYTE_CHARACTERS = "".join(chr(0x100 + byte) for byte in range(256))
_MAX_CACHE_SIZE = 400_000
_PRETOKEN_BATCH_SIZE = 100_000


def default_rank_file() -> Path:
    """Return the path to ``RANK_FILE`` under ``$TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], RANK_FILE)


@dataclass(frozen=True)
class Vocabulary:
    """BPE ``tokens`` in rank order, and the pre-tokenization ``pattern`` whose matches are encoded separately."""

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if (
            len(set(self.tokens)) < len(self.tokens)
            or sum(len(token) == 1 for token in self.tokens) < 256
        ):
            raise ValueError(
                "A byte-level vocabulary holds all 256 single bytes, and no token twice."
            )

    @classmethod
    def from_rank_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one Base64 token and rank per line. ``path`` defaults to :func:`default_rank_file`."""
        with open(path or default_rank_file(), "rb") as rank_file:
            ranked_tokens = sorted(
                (int(rank), token)
                for token, rank in filter(None, map(bytes.split, rank_file))
            )
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ValueError("The ranks must run from 0 without gaps.")
        return cls(
            tuple(base64.b64decode(token) for _, token in ranked_tokens), pattern
        )

    def model_proto(self) -> bytes:
        """Serialize as a SentencePiece BPE model. Field numbers follow its public ``ModelProto`` message."""
        pieces = [
            _encode_bytes_field(1, _bytes_to_piece(token).encode())
            + _encode_float_field(2, -rank)
            for rank, token in enumerate(self.tokens)
        ]
        unknown_piece = _encode_bytes_field(1, b"<unk>") + _encode_varint_field(3, 2)
        bpe_model_type = _encode_varint_field(3, 2)
        # Disable the dummy prefix, extra whitespace removal and whitespace escaping.
        normalizer_spec = (
            _encode_bytes_field(1, b"identity")
            + _encode_varint_field(3, 0)
            + _encode_varint_field(4, 0)
            + _encode_varint_field(5, 0)
        )
        serialized_pieces = b"".join(
            _encode_bytes_field(1, piece) for piece in [*pieces, unknown_piece]
        )
        return (
            serialized_pieces
            + _encode_bytes_field(2, bpe_model_type)
            + _encode_bytes_field(3, normalizer_spec)
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``docs`` without a shuffle, returning ``doc_id, n_tokens, token_ids`` for each input row.

    If ``round_trip`` is set, the same task also decodes the token IDs into the binary column ``decoded``.
    No special tokens are used. Null or empty text produces no tokens, and long text is not truncated.
    ``doc_id`` is passed through, so it may be null or duplicated. Other columns are ignored, and empty
    input produces empty output.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.model_proto(), vocabulary.tokens)
    )
    pattern = vocabulary.pattern

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proto, tokens = tokenizer_broadcast.value
        encoder = _Encoder(proto, tokens, pattern)
        token_lookup = pa.array(tokens, pa.large_binary())
        for batch in slices(batches):
            ids = [encoder.encode(text) for text in batch["text"].to_pylist()]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array(
                    [len(packed_ids) // ID_TYPE.itemsize for packed_ids in ids],
                    pa.int64(),
                ),
                "token_ids": pa.array(ids, pa.binary()),
            }
            yield pa.record_batch(
                columns
                | (
                    {"decoded": _decode(columns["token_ids"], token_lookup)}
                    if round_trip
                    else {}
                )
            )

    schema = "doc_id bigint, n_tokens bigint, token_ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    texts = docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(encode_batches, schema)


def decode(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id, decoded``. Null decodes to empty bytes; unknown IDs raise an error."""
    tokens_broadcast = encoded_docs.sparkSession.sparkContext.broadcast(
        vocabulary.tokens
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_lookup = pa.array(tokens_broadcast.value, pa.large_binary())
        for batch in slices(batches, "token_ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": _decode(batch["token_ids"], token_lookup),
                }
            )

    ids = encoded_docs.select(
        doc_id(), coalesce("token_ids", lit(b"")).alias("token_ids")
    )
    return ids.mapInArrow(decode_batches, "doc_id bigint, decoded binary")


class _Encoder(dict):
    """Per-task SentencePiece encoder that caches the packed token IDs of recently seen pre-tokens."""

    def __init__(self, proto: bytes, tokens: Sequence[bytes], pattern: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.pattern = regex.compile(pattern)

    def __missing__(self, pretoken: str) -> bytes:
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        raw_bytes = pretoken.encode()
        # A pre-token in the vocabulary is emitted as one token, even if no merge sequence produces it.
        ids = (
            [self.ranks[raw_bytes]]
            if raw_bytes in self.ranks
            else self.model.encode(_bytes_to_piece(raw_bytes))
        )
        packed_ids = self[pretoken] = struct.pack(f"<{len(ids)}I", *ids)
        return packed_ids

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as packed token IDs. Pre-tokens of long texts are streamed to limit memory use."""
        if len(text) <= _PRETOKEN_BATCH_SIZE and not self.pattern.groups:
            return b"".join(map(self.__getitem__, self.pattern.findall(text)))
        ids = (self[match.group()] for match in self.pattern.finditer(text))
        return b"".join(
            b"".join(chain([first], islice(ids, _PRETOKEN_BATCH_SIZE))) for first in ids
        )


def _decode(token_ids: pa.Array, token_lookup: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(token_ids)
    decoded, token_offsets = flatten_bytes(token_lookup.take(data.view(ID_TYPE)))
    return to_binary_array(decoded, token_offsets[offsets // ID_TYPE.itemsize])


def _bytes_to_piece(raw_bytes: bytes) -> str:
    return codecs.charmap_decode(raw_bytes, "strict", _BYTE_CHARACTERS)[0]


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_varint_field(field_number: int, value: int) -> bytes:
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_bytes_field(field_number: int, content: bytes) -> bytes:
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(content)) + content
    )


def _encode_float_field(field_number: int, value: float) -> bytes:
    return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
