"""Batched bit-parallel banded edit distance, with 64 diagonals per word (Myers, 1999; Hyyrö, 2003)."""

import numpy as np

from instep.llm.arrays import Ragged, run_start_mask

WORD_BITS = 64

_ALL_ONES = ~np.uint64(0)
_BIT_MASKS = np.uint64(1) << np.arange(WORD_BITS, dtype=np.uint64)

# An odd multiplier that mixes n-grams into the high bits of the hash.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Approximate number of words per batch when intersecting n-gram bitsets.
_INTERSECTION_BATCH_WORDS = 1 << 15


def encode_symbols(characters: Ragged) -> tuple[Ragged, int]:
    """Return the characters as dense ids starting at 1, and the alphabet size including 0 for padding."""
    is_present = np.zeros(int(characters.values.max(initial=0)) + 1, bool)
    is_present[characters.values] = True
    symbol_ids = np.cumsum(is_present, dtype=np.uint32)
    return (
        Ragged(symbol_ids[characters.values], characters.offsets),
        int(symbol_ids[-1]) + 1,
    )


def edit_distance_lower_bound(
    texts: Ragged, left_idx: np.ndarray, right_idx: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a lower bound on each pair's edit distance, given that an edit removes at most ``ngram_size`` n-grams.

    N-grams are hashed into bitsets, with each repeat hashed separately. Collisions can only lower the bound.
    """
    rows, inverse = np.unique(
        np.concatenate([left_idx, right_idx]), return_inverse=True
    )
    hash_bits = min(32, max(WORD_BITS, 8 * int(texts.lengths[rows].max())).bit_length())
    bitsets = np.stack(
        [
            _build_ngram_bitsets(
                texts.values[texts.offsets[row] : texts.offsets[row + 1]],
                ngram_size,
                hash_bits,
            )
            for row in rows
        ]
    )
    sizes = np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)
    missing = []
    for left, right in np.array_split(
        inverse.reshape(2, -1),
        1 + len(left_idx) * bitsets.shape[1] // _INTERSECTION_BATCH_WORDS,
        axis=1,
    ):
        common = np.bitwise_count(bitsets[left] & bitsets[right]).sum(
            axis=1, dtype=np.uint32
        )
        missing.append(np.maximum(sizes[left], sizes[right]) - common)
    return -(-np.concatenate(missing) // ngram_size)


def _build_ngram_bitsets(
    symbols: np.ndarray, ngram_size: int, hash_bits: int
) -> np.ndarray:
    hashes = np.zeros(max(0, len(symbols) - ngram_size + 1), np.uint32)
    bits = np.zeros(1 << hash_bits, bool)
    for start in range(ngram_size):
        hashes += symbols[start : start + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    hashes.sort()
    positions = np.arange(len(hashes), dtype=np.uint32)
    occurrence_idx = positions - np.maximum.accumulate(
        positions * run_start_mask(hashes)
    )
    bits[(hashes + occurrence_idx) * _HASH_MULTIPLIER >> 32 - hash_bits] = True
    return np.packbits(bits).view(np.uint64)


def verify_banded_edit_distance(
    texts: Ragged,
    alphabet_size: int,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of texts is within its edit limit. Length differences must not exceed the limits.

    All DP matrices advance one column at a time, in the band of diagonals reachable within the limit. The distance
    never decreases along the final cell's diagonal, so a pair is pruned as soon as it exceeds the limit there.
    """
    lengths = texts.lengths
    length_diffs = lengths[left_idx] - lengths[right_idx]
    min_diagonal = -((limits - length_diffs) // 2).max()
    max_diagonal = ((limits + length_diffs) // 2).max()
    diagonals = np.arange(min_diagonal, max_diagonal + 1, WORD_BITS)[:, None]
    # Vertical deltas: cells of the current column that are one more (vp) or one less (vn) than the cell above.
    vp = np.repeat(
        _ALL_ONES << np.clip(-diagonals, 0, WORD_BITS).astype(np.uint64),
        len(left_idx),
        axis=1,
    )
    vn = ~vp
    target_bits = np.where(
        (length_diffs - diagonals) // WORD_BITS == 0,
        _BIT_MASKS[(length_diffs - diagonals) % WORD_BITS],
        np.uint64(0),
    )
    left_rows, left_inverse = np.unique(left_idx, return_inverse=True)
    right_rows, right_inverse = np.unique(right_idx, return_inverse=True)
    match_masks = np.stack(
        [_places(texts, alphabet_size, left_rows, start) for start in diagonals.ravel()]
    )
    within_limit = np.zeros(len(left_idx), bool)
    pairs = np.arange(len(left_idx))
    remaining_edits = limits - abs(length_diffs)
    offset = 0
    while len(pairs):
        match_masks = np.vstack(
            [
                match_masks[-len(diagonals) :],
                _places(
                    texts,
                    alphabet_size,
                    left_rows,
                    offset + diagonals[-1, 0] + WORD_BITS,
                ),
            ]
        )
        mask_offsets = left_inverse[pairs] * alphabet_size
        active_right = right_inverse[pairs]
        zero_delta_counts = np.zeros(vp.shape, np.uint8)
        for step, symbols in enumerate(_get_symbol_window(texts, right_rows, offset)):
            symbol_masks = match_masks.take(
                mask_offsets + symbols.take(active_right, mode="wrap"),
                axis=1,
                mode="wrap",
            )
            matches = symbol_masks[:-1] >> step
            symbol_masks <<= WORD_BITS - step
            matches |= symbol_masks[1:]
            zero_delta = _advance_column(matches, vp, vn)
            zero_delta &= target_bits
            zero_delta_counts += (zero_delta != 0).view(np.uint8)
        offset += WORD_BITS
        remaining_edits -= WORD_BITS - zero_delta_counts.sum(axis=0, dtype=np.int64)
        within_limit[pairs] = remaining_edits >= 0
        active = np.flatnonzero(
            (remaining_edits >= 0) & (lengths[right_idx[pairs]] > offset)
        )
        state = pairs, remaining_edits, vp, vn, target_bits
        pairs, remaining_edits, vp, vn, target_bits = (
            array.take(active, axis=-1) for array in state
        )
    return within_limit


def _get_symbol_window(texts: Ragged, rows: np.ndarray, start: int) -> np.ndarray:
    """Return 64 symbols of each text from ``start``, zero-padded out of range. Shared padding costs no edits."""
    row_starts = texts.offsets[rows]
    positions = row_starts + np.arange(start, start + WORD_BITS)[:, None]
    in_bounds = (positions >= row_starts) & (positions < texts.offsets[rows + 1])
    symbols = np.zeros(positions.shape, np.int64)
    symbols[in_bounds] = texts.values[positions[in_bounds]]
    return symbols


def _places(
    texts: Ragged, alphabet_size: int, rows: np.ndarray, start: int
) -> np.ndarray:
    """Return a bitmask per (text, symbol) marking where the symbol occurs in the 64 positions from ``start``."""
    masks = np.zeros(len(rows) * alphabet_size, np.uint64)
    np.add.at(
        masks,
        (
            _get_symbol_window(texts, rows, start)
            + np.arange(len(rows)) * alphabet_size
        ).ravel(),
        _BIT_MASKS.repeat(len(rows)),
    )
    return masks


def _advance_column(matches: np.ndarray, vp: np.ndarray, vn: np.ndarray) -> np.ndarray:
    """Advance ``vp`` and ``vn`` one column in place, and return the mask of cells with a zero diagonal delta."""
    zero_delta = matches & vp
    _add(zero_delta, vp)
    zero_delta ^= vp
    zero_delta |= matches
    zero_delta |= vn
    hp = np.invert(np.bitwise_or(zero_delta, vp, out=matches), out=matches)
    hp |= vn
    vp &= zero_delta
    shifted = zero_delta >> 1
    shifted[:-1] |= zero_delta[1:] << WORD_BITS - 1
    np.bitwise_and(shifted, hp, out=vn)
    shifted |= hp
    vp |= np.invert(shifted, out=shifted)
    return zero_delta


def _add(totals: np.ndarray, addend: np.ndarray) -> None:
    """Add ``addend`` to ``totals`` in place. Each column is a multiword integer, least significant word first."""
    totals += addend
    carries = totals[:-1] < addend[:-1]
    if len(carries) > 1:
        propagates, stride = totals[1:-1] == _ALL_ONES, 1
        while stride < len(carries):
            carries[stride:] |= propagates & carries[:-stride]
            propagates = propagates[stride:] & propagates[:-stride]
            stride = 2 * stride
    totals[1:] += carries
