"""Fingerprints that embed edit distance into Hamming distance.

A random walk over a text emits the current character, then advances or stays based on a random bit that depends only
on that character and the step number. All texts share the same random bits, so two walks misaligned by an edit soon
resynchronize (Chakraborty, Goldenberg and Koucký, 2016). A fingerprint samples bits from several such walks.
Matching LSH bands produce candidate pairs, which are verified by exact edit distance (Zhang and Zhang, 2017).

Scattered edits keep whole-text walks misaligned for long stretches, so additional bands are built by MinHash over
short n-grams, or chunks (Broder, 1997), where an edit affects only the n-grams that contain it.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.functions.columns import column
from instep.llm.arrays import Ragged, run_start_mask, mix64, window_hashes
from instep.llm.blocks import BlockJoin
from instep.llm.edit_sweeps import (
    WORD_BITS,
    encode_symbols,
    edit_distance_lower_bound,
    verify_banded_edit_distance,
)
from instep.llm.linking import with_components
from instep.llm.runtime import (
    broadcast_if_small,
    make_batched_udf,
    iter_batch_slices,
    ship_package,
    materialize_and_release_shuffles,
    sanitize_text_column,
)
from instep.llm.words import code_points

# The period of the random bits in steps, and the maximum number of steps a walk spends on one character.
_PERIOD, _LONGEST_STAY = 512, 24

# Characters are hashed to symbols starting at 1. Texts are padded to whole tiles with 0, which consumes no steps.
_SYMBOLS, _TILE = 256, 16

# Walks are vectorized across a batch, so a batch takes one NumPy call per character of its longest text.
_BATCH_BYTES = 24 << 20

# Approximate number of characters compared per verification step, however repetitive the texts are.
_COMPARISON_BATCH_SIZE = 1 << 18

# Approximate bytes of text per side in one vectorized verification batch.
_VERIFY_BATCH_BYTES = 256 << 10

# Bit-parallel batch sizes in words: the target for DP columns, to fit the CPU cache, and the cap for the symbol table.
_SWEPT_WORDS, _TABLE_WORDS = 1 << 13, 1 << 22

# Approximate cost of a bit-parallel column, and of each word in it, measured in cells of the diagonal algorithm.
_CELLS_PER_COLUMN, _CELLS_PER_WORD = 800, 0.25

# The lower-bound filter sizes its n-grams so that the allowed edits can affect this percentage of them.
_AFFECTED_NGRAMS = 40

# Each scale is (min length, max length, percentage of n-grams the allowed edits may affect). Longer texts need larger
# n-grams to be distinguished from unrelated ones, and more bands to compensate.
_SCALES = ((0, 128, 20), (128, 1024, 30), (1024, 8192, 40), (8192, math.inf, 50))

# A band takes one n-gram from each of this many parts of a text, so a shared passage alone rarely yields a candidate.
_NUM_PARTS = 4

# Target false-negative rate for evenly spread edits. A short text's few edits fall unevenly, hence the band minimum.
_MISS, _FEWEST_BANDS = 0.01, 96

# Every band scans all n-grams in a batch, so a batch should fit in the CPU cache.
_CHUNK_BATCH_BYTES = 256 << 10


@dataclass(frozen=True)
class EditEmbedding:
    """An embedding of ``walks`` shared random walks, each sampled at ``samples`` steps for eight bits per sample.

    Fingerprints are comparable only if ``walks``, ``samples`` and ``seed`` all match.
    """

    walks: int = 4
    samples: int = 32
    seed: int = 0

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return each text's fingerprint as a hex string."""
        tile_counts = np.maximum(1, -(-pc.utf8_length(texts).to_numpy() // _TILE))
        tiles = Ragged.of_lengths(
            np.concatenate(
                [
                    _tile_texts(texts[batch_slice])
                    for batch_slice in iter_batch_slices(texts)
                ]
            ),
            tile_counts,
        )
        step_counts = self._steps_spent(tiles)
        bits = np.hstack(
            [
                self._sampled(walk, tiles, step_counts[walk])
                for walk in range(self.walks)
            ]
        )
        return pa.array([row.tobytes().hex() for row in bits], pa.string())

    def _dice(self, stream_id: int, *shape: int) -> np.ndarray:
        start = mix64(np.array([2 * self.seed + stream_id]))
        return mix64(start + np.arange(np.prod(shape), dtype=np.uint64)).reshape(shape)

    @cached_property
    def stays(self) -> np.ndarray:
        """The number of steps until a walk advances to the next character, indexed by walk, step and symbol."""
        advances = self._dice(0, self.walks, _PERIOD, _SYMBOLS) % 2 == 1
        dwell_steps = np.ones(advances.shape, np.uint8)
        for _ in range(_LONGEST_STAY - 1):
            dwell_steps = np.where(advances, 1, np.roll(dwell_steps, -1, axis=1) + 1)
        dwell_steps[:, :, 0] = 0
        return dwell_steps

    @cached_property
    def places(self) -> np.ndarray:
        """Increasing candidate steps for each walk and sample. A text samples the last one its walk reaches.

        The sampled step is uniform over a walk of any length, and two walks pick the same one as often as possible.
        """
        uniform = (self._dice(1, 96, self.walks, self.samples) + 1.0) / 2.0**64
        steps = [np.zeros(uniform.shape[1:])]
        for draw in uniform:
            steps.append(np.minimum(np.floor((steps[-1] + 1) / draw), 2.0**40))
        return np.stack(steps, axis=-1).astype(np.int64)

    @cached_property
    def _transitions(self) -> np.ndarray:
        """Transition table from state + symbol to next state. A state is a (walk, step) flat offset into ``stays``."""
        walks, steps, _ = np.ogrid[: self.walks, :_PERIOD, :1]
        return ((walks * _PERIOD + (steps + self.stays) % _PERIOD) * _SYMBOLS).ravel()

    def _steps_spent(self, tiles: Ragged) -> np.ndarray:
        """Count the steps each walk spends on each tile."""
        longest_first = np.argsort(-tiles.lengths)
        first_tiles = tiles.offsets[longest_first]
        tile_counts = tiles.lengths[longest_first]
        states = np.repeat(
            np.arange(self.walks)[:, None] * _PERIOD * _SYMBOLS, len(tiles), axis=1
        )
        step_counts = np.empty((self.walks, len(tiles.values)), np.int16)
        advance = self._transitions.take
        for tile_idx, num_active in enumerate(
            np.searchsorted(-tile_counts, -np.arange(tile_counts[0])).tolist()
        ):
            rows = first_tiles[:num_active] + tile_idx
            entry_states = states[:, :num_active]
            states = entry_states
            for symbols in np.repeat(
                tiles.values[rows].T[:, None].astype(np.int64), self.walks, axis=1
            ):
                states = advance(states + symbols)
            step_counts[:, rows] = (states - entry_states) // _SYMBOLS & _PERIOD - 1
        return step_counts

    def _sampled(self, walk: int, tiles: Ragged, step_counts: np.ndarray) -> np.ndarray:
        """Hash the symbols one walk emits at its sampled steps, replaying only the tiles that contain those steps."""
        step_offsets = np.concatenate([[0], np.cumsum(step_counts, dtype=np.int64)])
        starts = step_offsets[tiles.offsets[:-1], None]
        lengths = np.maximum(1, np.diff(step_offsets[tiles.offsets]))
        sampled_steps = np.stack(
            [
                candidates[np.searchsorted(candidates, lengths) - 1]
                for candidates in self.places[walk]
            ],
            axis=1,
        )
        rows = (
            np.minimum(
                np.searchsorted(step_offsets, starts + sampled_steps, "right"),
                tiles.offsets[1:, None],
            )
            - 1
        )
        steps = step_offsets[rows] - starts
        emitted = np.zeros(rows.shape, np.uint8)
        dwell_steps = self.stays[walk].ravel()
        for symbols in np.moveaxis(tiles.values[rows], -1, 0).copy():
            np.copyto(emitted, symbols, where=steps <= sampled_steps)
            steps += dwell_steps.take((steps & _PERIOD - 1) * _SYMBOLS + symbols)
        sample_ids = walk * self.samples + np.arange(self.samples)
        return mix64(
            (sampled_steps * _SYMBOLS + emitted) * (self.walks * self.samples)
            + sample_ids
        ).astype(np.uint8)


def _tile_texts(texts: pa.Array) -> np.ndarray:
    characters = code_points(texts)
    padding = np.where(characters.lengths > 0, -characters.lengths % _TILE, _TILE)
    is_character = np.repeat(
        np.tile([True, False], len(padding)),
        np.stack([characters.lengths, padding], axis=1).ravel(),
    )
    symbols = np.zeros(len(is_character), np.uint8)
    symbols[is_character] = characters.values % (_SYMBOLS - 1) + 1
    return symbols.reshape(-1, _TILE)


def chunk_bands(texts: pa.Array, max_percent: int) -> pa.Array:
    """Return each text's MinHash bands. Texts within ``max_percent`` edit distance very likely share one.

    The n-gram size and number of bands are derived from ``max_percent`` so that this holds at any text length.
    """
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    percent = max(1, max_percent)
    row_ids = [np.empty(0, np.int64)]
    bands = [np.empty(0, np.uint64)]
    for min_length, max_length, affected_percent in _SCALES:
        # A pair is matched at the scale of its longer text, so include texts just below the scale's minimum length.
        rows = np.flatnonzero(
            (100 * lengths >= (100 - max_percent) * min_length) & (lengths < max_length)
        )
        if not len(rows):
            continue
        if ngram_size := affected_percent // percent:
            intact_fraction = 1 - ngram_size * percent / 100
            match_probability = (intact_fraction / (2 - intact_fraction)) ** _NUM_PARTS
            num_bands = max(
                _FEWEST_BANDS, math.ceil(math.log(_MISS, 1 - match_probability))
            )
            scale_bands = _minhash_chunks(
                _hash_chunks(texts.take(rows), ngram_size), num_bands
            )
        else:
            # This many edits can affect too many n-grams of any size, so every pair is a candidate.
            scale_bands = np.full((len(rows), 1), min_length, np.uint64)
        row_ids.append(np.repeat(rows, scale_bands.shape[1]))
        bands.append(scale_bands.ravel())
    row_ids = np.concatenate(row_ids)
    bands_by_text = np.concatenate(bands)[np.argsort(row_ids, kind="stable")].view(
        np.int64
    )
    return Ragged.of_lengths(
        bands_by_text, np.bincount(row_ids, minlength=len(texts))
    ).as_lists()


def _hash_chunks(texts: pa.Array, ngram_size: int) -> Ragged:
    """Hash every character n-gram in each part of each text. Repeats of an n-gram hash differently."""
    # Padding puts the ends of a text in as many n-grams as its middle, and ensures no part is empty.
    padding = " " * (ngram_size + _NUM_PARTS)
    ngrams = window_hashes(
        code_points(
            pc.binary_join_element_wise(padding, texts.cast(pa.string()), padding, "")
        ),
        ngram_size,
    )
    part_sizes = np.diff(
        ngrams.lengths[:, None] * np.arange(_NUM_PARTS + 1) // _NUM_PARTS
    ).ravel()
    parts = Ragged.of_lengths(ngrams.values.astype(np.uint32), part_sizes)
    sorted_keys = np.sort(parts.owners << 32 | parts.values)
    positions = np.arange(len(parts.values))
    occurrence_idx = positions - np.maximum.accumulate(
        positions * run_start_mask(sorted_keys)
    )
    return Ragged(
        mix64(occurrence_idx << 32 | sorted_keys.astype(np.uint32)).astype(np.uint32),
        parts.offsets,
    )


def _minhash_chunks(ngram_hashes: Ragged, num_bands: int) -> np.ndarray:
    """Return ``num_bands`` hashes per text, each combining the MinHash of every part under one random permutation."""
    multipliers = mix64(np.arange(num_bands)).astype(np.uint32) | 1
    minhashes = np.stack(
        [
            np.minimum.reduceat(
                ngram_hashes.values * multiplier, ngram_hashes.offsets[:-1]
            )
            for multiplier in multipliers
        ],
        axis=1,
    )
    bands = mix64(multipliers)
    for part in range(_NUM_PARTS):
        bands = mix64(bands ^ minhashes[part::_NUM_PARTS])
    return bands


def within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most ``limit``.

    Tracks only the furthest-reaching point on each diagonal per edit count (Ukkonen, 1985), so near-duplicates
    cost about one pass plus the square of their distance, rather than the square of their length.
    """
    return bool(
        _within_edit_distance_batch(
            pa.array([left]), pa.array([right]), np.array([limit])
        )[0]
    )


def within_edit_percent(ones: pa.Array, others: pa.Array, max_percent: int) -> pa.Array:
    """Return whether each pair's edit distance is at most ``max_percent`` of the longer text's length."""
    texts = pa.concat_arrays([side.cast(pa.large_string()) for side in (ones, others)])
    rows = np.arange(len(ones))
    return pa.array(near_pairs(texts, rows, rows + len(ones), max_percent))


def near_pairs(
    texts: pa.Array, ones: np.ndarray, others: np.ndarray, max_percent: int
) -> np.ndarray:
    """Evaluate ``within_edit_percent`` for pairs of indices into ``texts``.

    Lower bounds prune most dissimilar pairs. The rest are batched by length and length difference. Large batches use
    the bit-parallel algorithm, while small batches or very similar pairs are faster with the diagonal algorithm.
    """
    symbols, alphabet_size = encode_symbols(code_points(texts))
    left_lengths = symbols.lengths[ones]
    right_lengths = symbols.lengths[others]
    length_diffs = left_lengths - right_lengths
    max_lengths = np.maximum(left_lengths, right_lengths)
    within_limit = np.zeros(len(ones), bool)
    limits = max_percent * max_lengths // 100
    lower_bounds = abs(length_diffs)
    candidates = np.flatnonzero(lower_bounds <= limits)
    word_counts = 2 ** np.ceil(np.log2(limits[candidates] // WORD_BITS + 1)).astype(
        np.int64
    )

    def verify(pairs: np.ndarray) -> None:
        diagonal_cost = (
            np.minimum(limits[pairs], 2 * lower_bounds[pairs]) ** 2 + max_lengths[pairs]
        ).sum()
        if diagonal_cost > max_lengths[pairs].max() * (
            _CELLS_PER_COLUMN + _CELLS_PER_WORD * limits[pairs].sum() / WORD_BITS
        ):
            within_limit[pairs] = verify_banded_edit_distance(
                symbols, alphabet_size, ones[pairs], others[pairs], limits[pairs]
            )
            return
        for batch_slice in iter_batch_slices(
            texts.take(ones[pairs]), _VERIFY_BATCH_BYTES
        ):
            batch_pairs = pairs[batch_slice]
            within_limit[batch_pairs] = _within_edit_distance_batch(
                texts.take(ones[batch_pairs]),
                texts.take(others[batch_pairs]),
                limits[batch_pairs],
            )

    for num_words in np.unique(word_counts):
        bucket = candidates[word_counts == num_words]
        lower_bounds[bucket] = edit_distance_lower_bound(
            symbols,
            ones[bucket],
            others[bucket],
            max(1, _AFFECTED_NGRAMS // max(1, max_percent)),
        )
        bucket = bucket[lower_bounds[bucket] <= limits[bucket]]
        batch_size = max(1, _SWEPT_WORDS // num_words)
        if (
            table_capacity := max(1, _TABLE_WORDS // (num_words * alphabet_size))
        ) < len(np.unique(ones[bucket])):
            batch_size = min(batch_size, table_capacity)
        if len(bucket):
            for batch in np.array_split(
                bucket[np.argsort(length_diffs[bucket], kind="stable")],
                -(-len(bucket) // batch_size),
            ):
                verify(batch)
    return within_limit


def _within_edit_distance_batch(
    ones: pa.Array, others: pa.Array, limits: np.ndarray
) -> np.ndarray:
    # Each side has its own negative sentinel, so diagonal extension always stops at the end of a text.
    (left, left_starts, left_lengths), (right, right_starts, right_lengths) = (
        _concat_with_sentinel(ones, -1),
        _concat_with_sentinel(others, -2),
    )
    target_diagonals = right_lengths - left_lengths
    shifts = right_starts - left_starts
    within_limit = np.zeros(len(limits), bool)
    pairs = np.flatnonzero(abs(target_diagonals) <= limits)[:, None]
    diagonals = np.zeros(1, np.int64)
    rows = np.zeros(pairs.shape, np.int64)
    for edits in range(limits.max() + 1):
        remaining_edits = np.where(within_limit[pairs], -1, limits[pairs] - edits)
        is_feasible = diagonals >= np.maximum(
            target_diagonals[pairs] - remaining_edits, -left_lengths[pairs]
        )
        is_feasible &= diagonals <= np.minimum(
            target_diagonals[pairs] + remaining_edits, right_lengths[pairs]
        )
        if not (is_active := is_feasible.any(axis=1)).any():
            break
        first, last = np.flatnonzero(is_feasible.any(axis=0))[[0, -1]]
        active_region = is_active, slice(first, last + 1)
        pairs = pairs[is_active]
        diagonals = diagonals[first : last + 1]
        is_feasible = is_feasible[active_region]
        rows = np.minimum(
            rows[active_region],
            np.minimum(left_lengths[pairs], right_lengths[pairs] - diagonals),
        )
        positions = (rows + left_starts[pairs])[is_feasible]
        _extend_diagonals(
            left, right, (diagonals + shifts[pairs])[is_feasible], positions
        )
        frontier = np.full((len(pairs), len(diagonals) + 4), -2)
        frontier[:, 2:-2][is_feasible] = positions
        frontier -= left_starts[pairs]
        within_limit[pairs[:, 0]] = (
            (frontier[:, 2:-2] == left_lengths[pairs])
            & (diagonals == target_diagonals[pairs])
        ).any(axis=1)
        rows = np.maximum(
            frontier[:, :-2], np.maximum(frontier[:, 1:-1], frontier[:, 2:]) + 1
        )
        diagonals = np.arange(diagonals[0] - 1, diagonals[-1] + 2)
    return within_limit


def _concat_with_sentinel(
    texts: pa.Array, sentinel: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all code points with ``sentinel`` after each text, plus each text's start offset and length."""
    characters = code_points(texts)
    values = np.insert(characters.values.view("<i4"), characters.offsets[1:], sentinel)
    return values, characters.offsets[:-1] + np.arange(len(texts)), characters.lengths


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, diagonals: np.ndarray, rows: np.ndarray
) -> None:
    """Advance each diagonal's row in place to the next mismatch, using a growing lookahead window."""
    active = np.flatnonzero(left[rows] == right[rows + diagonals])
    window_size = 1
    while len(active):
        window_size = min(8 * window_size, 1 + _COMPARISON_BATCH_SIZE // len(active))
        positions = rows[active, None] + np.arange(window_size)
        mismatches = left.take(positions, mode="clip") != right.take(
            positions + diagonals[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        rows[active] += np.where(has_mismatch, mismatches.argmax(axis=1), window_size)
        active = active[~has_mismatch]


def fingerprint(
    spark: SparkSession, text: str, embedding: EditEmbedding = EditEmbedding()
) -> Column:
    """Return a fixed-length fingerprint of each full text in a column. Null is treated as empty.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same fingerprint.
    """
    ship_package(spark)
    broadcast_embedding = spark.sparkContext.broadcast(embedding)

    # Fingerprints are small enough to return for a whole batch, which lets several columns share one worker.
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_embedding.value.fingerprints(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts, _BATCH_BYTES)
            ]
        )

    return F.arrow_udf(fingerprints, "string")(sanitize_text_column(text))


def fingerprint_similarity(
    spark: SparkSession, left_col: Column | str, right_col: Column | str
) -> Column:
    """Return the fraction of matching samples in two fingerprints, from 0 to 1, or null if either is null."""

    def compute_similarity(ones: pa.Array, others: pa.Array) -> pa.Array:
        both_valid = pc.and_(ones.is_valid(), others.is_valid())
        left, right = (
            Ragged.of_bytes(side.filter(both_valid), "<u2") for side in (ones, others)
        )
        similarities = pa.array(left.sum(left.values == right.values) / left.lengths)
        return pc.replace_with_mask(
            pa.nulls(len(ones), pa.float64()), both_valid, similarities
        )

    ship_package(spark)
    return F.arrow_udf(compute_similarity, "double")(left_col, right_col)


def edit_components(
    docs: DataFrame,
    max_percent: int = 5,
    band: int = 8,
    embedding: EditEmbedding = EditEmbedding(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key and ``component_id``, the smallest key in its connected component of near-duplicates.

    Texts are near-duplicates if their edit distance is at most ``max_percent`` of the longer length. The distance is
    computed for pairs that share one of their ``chunk_bands`` or a full ``band`` of fingerprint samples. There are no
    false positives, and false negatives are rare unless edits affect nearly every n-gram in a quarter of the text.
    Identical texts always match, null text is treated as empty, and duplicate rows count as extra copies. A null key
    gets a null component. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(
        column(key).alias("id"), sanitize_text_column(text).alias("text")
    )
    fingerprint_col = fingerprint(docs.sparkSession, "text", embedding).alias("print")
    compute_bands = partial(chunk_bands, max_percent=max_percent)
    chunk_bands_udf = make_batched_udf(
        docs.sparkSession, compute_bands, "array<long>", _CHUNK_BATCH_BYTES
    )
    feature_cols = (
        F.expr("unhex(md5(text)) digest"),
        F.expr("length(text) size"),
        fingerprint_col,
        chunk_bands_udf("text").alias("chunked"),
    )
    features = materialize_and_release_shuffles(texts.select("id", *feature_cols))
    nodes = materialize_and_release_shuffles(
        features.dropna(subset="id").groupBy("digest").agg(F.min("id").alias("node"))
    )
    band_starts = range(1, 2 * embedding.walks * embedding.samples, 2 * band)
    bands = F.array(
        [
            F.xxhash64(F.lit(start), F.substring("print", start, 2 * band))
            for start in band_starts
        ]
    )
    representatives = features.withColumnRenamed("id", "node").join(
        broadcast_if_small(nodes), ["digest", "node"], "left_semi"
    )
    postings = representatives.select(
        "node", "size", F.explode(F.concat(bands, "chunked")).alias("token")
    )
    verify_pairs = partial(near_pairs, max_percent=max_percent)
    block_join = BlockJoin.of(
        postings, texts.toDF("node", "content"), max_percent, verify_pairs
    )
    labels = materialize_and_release_shuffles(
        with_components(nodes, block_join.leaders())
    )
    component = F.when(F.col("id").isNotNull(), F.col("component_id")).alias(
        "component_id"
    )
    return features.join(labels, "digest", "left").select(
        F.col("id").alias(key), component
    )
