"""Pack tokenized documents into training sequences without splitting any document that fits in one.

Pieces longer than a third of a sequence are paired greedily, and shorter ones are placed by best-fit decreasing.
Pieces of equal length are interchangeable, so the packing plan is computed from the length histogram, whose size
is bounded by the capacity regardless of corpus size. Spark then numbers the pieces of each length and joins them
to the plan. This is equivalent to packing the whole corpus at once, with no loss at partition boundaries.
"""

import json
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from instep.errors import ConfigurationError
from instep.functions.columns import column, columns
from instep.llm.arrays import Ragged, to_struct_array
from instep.llm.bpe import ID_BYTES, ID_TYPE, between_matches, packed_ids
from instep.llm.runtime import LARGE_BATCH_BYTES, make_batched_udf, sanitize_text_column
from instep.llm.words import WordCache, Words, as_list
from instep.operators.frames import create_literal_df
from instep.sources.storage import materialize

SEQUENCE_LENGTH = 2048

# Pieces of equal length are numbered in salt buckets (lanes) of about this many rows to avoid skew on common lengths.
LANE_ROWS = 250
MAX_LANES = 1 << 16

_WORDS_PER_CALL = 250
_PIECES_SCHEMA = "array<struct<start: long, length: long, ids: binary>>"
_RUNS_SCHEMA = "length long, first_piece long, first_sequence long, sequences long, each long, offset long"


class DocumentCutter:
    """Tokenizes texts with a ``tokenizers`` definition, appends ``end_id`` and splits them to fit ``capacity``.

    Special token strings in the input are encoded as ordinary text, so a document cannot inject a boundary.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int = 0, capacity: int = SEQUENCE_LENGTH
    ) -> None:
        self._definition = tokenizer_json
        self._end_id = end_id
        self._capacity = capacity
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encoded = WordCache(self._encode_words)

    @classmethod
    def from_file(
        cls, path: str, end_id: int = 0, capacity: int = SEQUENCE_LENGTH
    ) -> "DocumentCutter":
        """Create an instance from a tokenizer JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, capacity)

    def __reduce__(self):
        return type(self), (self._definition, self._end_id, self._capacity)

    def cut(self, texts: pa.Array) -> pa.Array:
        """Tokenize each text and split it into pieces. Only the first piece can be shorter than ``capacity``."""
        ids = self._encode(texts)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self._end_id)
        doc_lengths = ids.lengths + 1
        piece_counts = -(-doc_lengths // self._capacity)
        pieces = Ragged.of_lengths(np.arange(piece_counts.sum()), piece_counts)
        ends = (
            doc_lengths[pieces.owners]
            - (pieces.offsets[1:][pieces.owners] - 1 - pieces.values) * self._capacity
        )
        lengths = np.minimum(ends, self._capacity)
        structs = to_struct_array(
            start=ends - lengths,
            length=lengths,
            ids=Ragged.of_lengths(terminated_ids, lengths).as_binaries(),
        )
        return pa.ListArray.from_arrays(pa.array(pieces.offsets, pa.int32()), structs)

    def _keeps_words_apart(self) -> bool:
        """Return whether words can safely be encoded independently, as with the plain byte-level pre-tokenizer."""
        tokenizer = self._tokenizer
        config = (
            json.loads(tokenizer.pre_tokenizer.__getstate__())
            if tokenizer.pre_tokenizer
            else {}
        )
        is_plain_byte_level = (
            config.get("type") == "ByteLevel"
            and config["use_regex"]
            and not config["add_prefix_space"]
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            is_plain_byte_level
            and tokenizer.normalizer is None
            and all(token.special for token in added_tokens)
        )

    def _encode(self, texts: pa.Array) -> Ragged:
        if not self._keeps_words_apart():
            encodings = self._tokenizer.encode_batch_fast(
                as_list(texts), add_special_tokens=False
            )
            return Ragged.of_bytes(
                pa.array([packed_ids(enc.ids) for enc in encodings], pa.large_binary()),
                ID_TYPE,
            )
        words = Words.cut(texts, between_matches)
        encoded = words.codes.concatenate(self._encoded(words.distinct))
        return Ragged(encoded.values.view(ID_TYPE), encoded.offsets // ID_BYTES)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = as_list(words[start : start + _WORDS_PER_CALL])
            tokens = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(tokens.word_ids, np.int64), minlength=len(batch)
            )
            encoded.append(
                Ragged.of_lengths(np.array(tokens.ids, ID_TYPE), lengths).as_binaries()
            )
        return pa.concat_arrays(encoded)


class PackingRun(NamedTuple):
    """A range of sequences assigned ``each`` consecutive equal-length pieces per sequence, starting at ``offset``."""

    length: int
    first_piece: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


class _OpenSequenceRange(NamedTuple):
    """Consecutive sequences (bins) with the same remaining capacity."""

    room: int
    first: int
    count: int


class _PackingState:
    """Tracks the open sequences and the number of unassigned pieces of each length."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.histogram = histogram
        self.waiting = dict(histogram)
        self.capacity = capacity
        self.runs: list[PackingRun] = []
        self.gaps: list[_OpenSequenceRange] = []
        self.opened = 0

    def open(self, count: int) -> _OpenSequenceRange:
        self.opened += count
        return _OpenSequenceRange(self.capacity, self.opened - count, count)

    def put(
        self, bins: _OpenSequenceRange, length: int, pieces_per_bin: int = 1
    ) -> _OpenSequenceRange:
        n_assigned = self.histogram[length] - self.waiting[length]
        self.runs.append(
            PackingRun(
                length,
                n_assigned,
                bins.first,
                bins.count,
                pieces_per_bin,
                self.capacity - bins.room,
            )
        )
        self.waiting[length] -= bins.count * pieces_per_bin
        return bins._replace(room=bins.room - length * pieces_per_bin)

    def match(self, lengths: list[int]) -> None:
        """Greedily pair the longest unassigned piece with the longest that fits. Three this large never fit."""
        while lengths:
            longest = lengths[-1]
            n_fitting = bisect_right(lengths, self.capacity - longest)
            pair = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            bins = self.open(
                min(self.waiting[length] // pair.count(length) for length in pair)
            )
            if not bins.count:
                # The last remaining piece of a given length cannot be paired with itself.
                pair, bins = lengths[:-3:-1], self.open(1)
            for length in pair:
                bins = self.put(bins, length)
                if not self.waiting[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self.gaps, bins)

    def best_fit(self, length: int) -> None:
        """Assign all pieces of ``length`` by best fit. A bin remains the best fit until it cannot hold another."""
        while remaining := self.waiting[length]:
            best_index = bisect_left(self.gaps, (length,))
            has_fit = best_index < len(self.gaps)
            bins = (
                self.gaps.pop(best_index)
                if has_fit
                else self.open(-(-remaining // (self.capacity // length)))
            )
            pieces_per_bin = min(bins.room // length, remaining)
            n_used = min(bins.count, remaining // pieces_per_bin)
            insort(
                self.gaps, self.put(bins._replace(count=n_used), length, pieces_per_bin)
            )
            if n_used < bins.count:
                insort(
                    self.gaps,
                    _OpenSequenceRange(
                        bins.room, bins.first + n_used, bins.count - n_used
                    ),
                )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Compute a packing plan from a histogram of piece lengths.

    Each length creates only a few sequence ranges, and filling a range at least halves its remaining capacity, so
    the plan has O(capacity log capacity) runs regardless of the number of pieces.
    """
    state = _PackingState(histogram, capacity)
    lengths = sorted(histogram)
    split_index = bisect_right(lengths, capacity // 3)
    state.match(lengths[split_index:])
    for length in reversed(lengths[:split_index]):
        state.best_fit(length)
    return state.runs


def split_documents(
    docs: DataFrame, cutter: DocumentCutter, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per piece: the key, 0-based ``piece``, ``start`` within the document, ``length`` and ``ids``.

    Null or empty text produces only the end token, and long text is split without truncation. Duplicate rows and
    null keys are processed normally, other columns are dropped, and empty input returns an empty DataFrame.
    """
    split_udf = make_batched_udf(
        docs.sparkSession, cutter.cut, _PIECES_SCHEMA, LARGE_BATCH_BYTES
    )
    pieces_df = docs.select(
        column(key).alias("key"),
        F.posexplode_outer(split_udf(sanitize_text_column(text))).alias(
            "piece", "part"
        ),
    )
    return pieces_df.select(F.col("key").alias(key), "piece", "part.*")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to rows with a ``length`` between 1 and ``capacity``.

    Pieces of equal length are ordered deterministically from their ``keys``, so task retries give the same result.
    Duplicate rows and null keys each get their own slot. Existing ``sequence_id`` and ``offset`` columns are replaced
    and the rest preserved. Empty input gives empty output; a null or out-of-range length raises ``ConfigurationError``.
    """
    spark = pieces.sparkSession
    input_df = pieces.drop("sequence_id", "offset")
    materialized_df = materialize(input_df)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ConfigurationError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    lane_counts = [
        (length, min(MAX_LANES, -(-count // LANE_ROWS)))
        for length, count in histogram.items()
    ]
    salted_df = (
        materialized_df.select(
            "length", F.struct(columns(keys)).alias("key"), F.struct("*").alias("row")
        )
        .join(
            F.broadcast(
                create_literal_df(spark, lane_counts, "length long, lanes long")
            ),
            "length",
        )
        .withColumn("lane", F.pmod(F.xxhash64("key"), "lanes"))
    )
    lane_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    lane_offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", lane_offset.alias("earlier"))
    )
    index_in_lane = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("key")) - 1
    )
    numbered_df = salted_df.withColumn("turn", index_in_lane).join(
        lane_offsets_df, ["length", "lane"]
    )

    runs_df = create_literal_df(spark, plan_packing(histogram, capacity), _RUNS_SCHEMA)
    joined_df = numbered_df.join(F.broadcast(runs_df), "length").withColumn(
        "place", F.expr("earlier + turn - first_piece")
    )
    return joined_df.filter("place >= 0 AND place < sequences * each").selectExpr(
        "row.*",
        "first_sequence + place DIV each AS sequence_id",
        "offset + place % each * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its ``ids`` and attention boundary ``offsets``."""
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, ids))) AS parts")
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (head, tail) -> head || tail) AS ids",
        "parts.offset AS offsets",
    )
