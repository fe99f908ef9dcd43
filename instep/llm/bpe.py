"""Byte-level byte-pair encoding (BPE) and decoding using a rank table.

Each text's token ids are stored as one binary value of little-endian unsigned 32-bit integers, the format that
training jobs read from disk. No shuffle is needed: each task encodes the rows it reads.
"""

import base64
import string
import sys
from collections.abc import Mapping, Sequence
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from instep.errors import ConfigurationError
from instep.functions.columns import column
from instep.llm.arrays import Ragged, to_struct_array
from instep.llm.pair_merges import PairMerger
from instep.llm.runtime import (
    LARGE_BATCH_BYTES,
    make_batched_udf,
    sanitize_text_column,
    with_struct_fields,
)
from instep.llm.words import WordCache, Words, as_list, byte_pairs, code_points

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE, ID_BYTES = "<u4", 4

# A noncharacter, which no version of Unicode will assign.
_UNASSIGNED_CODE_POINT = 0xFDD0

_ENDS_IN_SPACE = 1
_ASCII_SPACE_FOLLOWS = 2
_LETTER_THEN_MARK = 4
_LINE_OPENS = 8


def packed_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids to their binary storage format."""
    return np.array(ids, ID_TYPE).tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def between_matches(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where UTF-8 data can be split without changing the ``SPLIT_PATTERN`` matches.

    Splits are made at the start of whitespace, between a letter and punctuation, and after a lone line feed.
    """
    pair_flags = _build_byte_pair_flags().take(byte_pairs(data))
    starts_whitespace = (pair_flags[:-1] & _ENDS_IN_SPACE == 0) & (
        pair_flags[1:] & _ASCII_SPACE_FOLLOWS > 0
    )
    is_boundary = pair_flags & _LETTER_THEN_MARK > 0
    is_boundary[1:] |= starts_whitespace
    is_boundary[2:] |= starts_whitespace[:-1] & (pair_flags[2:] & _LINE_OPENS > 0)
    return is_boundary


@cache
def _build_byte_pair_flags() -> np.ndarray:
    """Build the lookup table of bit flags per byte pair used by ``between_matches``."""
    flags = np.zeros((256, 256), np.uint8)
    flags[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = _LETTER_THEN_MARK
    flags[:, list(string.whitespace.encode())] = _ASCII_SPACE_FOLLOWS
    spaces = [
        character.encode()
        for character in map(chr, range(0x10000))
        if character.isspace()
    ]
    flags[
        ord("\n"), list(set(range(256)) - {space[0] for space in spaces})
    ] |= _LINE_OPENS
    for *prefix, last_byte in spaces:
        flags[prefix[-1] if prefix else slice(None), last_byte] |= _ENDS_IN_SPACE
    return flags


@cache
def _build_unsupported_code_point_mask() -> np.ndarray:
    """Flag the code points that ``regex`` treats as letters or digits but the tokenizer libraries do not yet."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumeric = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    unsupported = normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(
        alphanumeric
    )
    is_unsupported = np.zeros(sys.maxunicode + 1, bool)
    is_unsupported[list(map(ord, unsupported))] = True
    return is_unsupported


def split_texts(texts: pa.Array, pattern: regex.Pattern) -> list[list[str]]:
    """Return each text's matches, treating characters too new for the tokenizer libraries as unassigned."""
    strings = as_list(texts)
    chars = code_points(texts)
    matches = list(map(pattern.findall, strings))
    is_unsupported = _build_unsupported_code_point_mask()[chars.values]
    for row in np.flatnonzero(chars.sum(is_unsupported)):
        row_slice = slice(*chars.offsets[row : row + 2])
        masked = (
            np.where(
                is_unsupported[row_slice],
                _UNASSIGNED_CODE_POINT,
                chars.values[row_slice],
            )
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        matches[row] = [
            strings[row][match.start() : match.end()]
            for match in pattern.finditer(masked)
        ]
    return matches


class BytePairCodec:
    """A BPE codec matching tiktoken without special tokens. A token's rank is both its id and its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ConfigurationError(
                "A byte-level vocabulary must rank all 256 single bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ConfigurationError("The groups of a split pattern must not capture")

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a codec from a rank file."""
        return cls(read_ranks(path), pattern)

    def __reduce__(self):
        return type(self), (self._ranks, self._pattern.pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        # Safe word boundaries are only known for the default pattern.
        if self._pattern.pattern != SPLIT_PATTERN:
            return self._encode_afresh(texts)
        words = Words.cut(texts, between_matches)
        return words.codes.concatenate(self._encoded(words.distinct)).as_binaries()

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        rows = Ragged.of_bytes(ids, ID_TYPE)
        is_token = self._tokens.is_valid().to_numpy(zero_copy_only=False)
        if (
            rows.values.max(initial=0) >= len(is_token)
            or not is_token[rows.values].all()
        ):
            raise ValueError("Cannot decode an id that is not in the vocabulary")
        return rows.concatenate(self._tokens).as_binaries()

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids and the bytes they decode to."""
        ids = self.encode(texts)
        return to_struct_array(ids=ids, decoded=self.decode(ids))

    def _encode_afresh(self, texts: pa.Array) -> pa.Array:
        matches_by_text = split_texts(texts, self._pattern)
        matches = pa.array(
            chain.from_iterable(matches_by_text), pa.large_string()
        ).dictionary_encode()
        codes = Ragged.of_lengths(
            matches.indices.to_numpy(), np.fromiter(map(len, matches_by_text), np.int64)
        )
        return codes.concatenate(
            self._merger.merge_all(matches.dictionary)
        ).as_binaries()

    @cached_property
    def _encoded(self) -> WordCache:
        return WordCache(self._encode_afresh)

    @cached_property
    def _merger(self) -> PairMerger:
        return PairMerger(self._ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            list(map(by_rank.get, range(max(by_rank) + 1))), pa.large_binary()
        )


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, without truncation. Null or empty text yields no ids.

    Ties between equal pairs merge leftmost first. All rows, including duplicates, and all columns are preserved,
    except that an existing ``ids`` column is replaced. Empty input returns an empty DataFrame.
    """
    encode = make_batched_udf(
        docs.sparkSession, codec.encode, "binary", LARGE_BATCH_BYTES
    )
    return docs.withColumn("ids", encode(sanitize_text_column(text)))


def decode_ids(df: DataFrame, codec: BytePairCodec, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column, which is binary because the ids may end in the middle of a character.

    Null decodes to empty bytes, and an out-of-vocabulary id raises an error. Rows are preserved as in ``encode_texts``.
    """
    decode = make_batched_udf(df.sparkSession, codec.decode, "binary")
    return df.withColumn("decoded", decode(F.coalesce(column(ids), F.lit(b""))))


def encode_and_decode(
    docs: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Apply the equivalent of ``encode_texts`` and then ``decode_ids`` in a single Python UDF."""
    round_trip = make_batched_udf(
        docs.sparkSession,
        codec.round_trip,
        "ids binary, decoded binary",
        LARGE_BATCH_BYTES,
    )
    return with_struct_fields(docs, round_trip(sanitize_text_column(text)))
