"""Word splitting and dictionary encoding for text batches, so that expensive work runs once per distinct word."""

import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from instep.llm.arrays import Ragged

# Character classes. Letters of caseless scripts count as lowercase.
LOWER, UPPER, ACCENT, DIGIT, PUNCTUATION, SYMBOL = range(6)

# Unicode classifies these as punctuation, but they are not sentence punctuation, so treat them as symbols.
_SYMBOL_CHARS = "#%&*/@\\_"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: ``distinct`` holds the vocabulary, and ``codes`` holds each text's indices into it."""

    distinct: pa.Array
    codes: Ragged

    @classmethod
    def _of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets))

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, dropping empty words."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = cls._of(
            word_lists.values, word_lists.offsets.to_numpy().astype(np.int64)
        )
        empty_code = words.distinct.index("").as_py()
        return (
            words
            if empty_code < 0
            else cls(
                words.distinct, words.codes.where(words.codes.values != empty_code)
            )
        )

    @classmethod
    def cut(
        cls, texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        """Split texts losslessly. ``find_boundaries`` takes the bytes and returns a mask of those that end a word."""
        text_bytes = Ragged.of_bytes(texts)
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[1:-1] = find_boundaries(text_bytes.values)
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(text_bytes.values, boundaries).as_binaries().view(pa.string())
        return cls._of(words, np.searchsorted(boundaries, text_bytes.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = as_list(self.distinct.cast(pa.large_binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class WordCache:
    """Caches a function's result for each distinct word across batches, using up to about ``max_bytes``.

    When full, it evicts the newer half of its entries, since common words tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            self._words, self._results = (
                self._words[: len(self._words) // 2],
                self._results[: len(self._words) // 2],
            )
        # Look up the cached words in the batch so that the hash table is built on the smaller side.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[hit_indices]] = hit_indices
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._results = pa.concat_arrays([self._results, self._compute(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._results.take(cache_indices)


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as an index into a flattened 256 x 256 table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def as_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def code_points(strings: pa.Array) -> Ragged:
    """Return the Unicode code points of each string."""
    utf32_bytes = str(Ragged.of_bytes(strings).values.data, "utf-8").encode("utf-32-le")
    return Ragged.of_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(strings).to_numpy()
    )


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to character class."""
    categories = np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "S2"
    )
    char_classes = np.full(len(categories), SYMBOL, np.uint8)
    for prefix, char_class in (
        (b"L", LOWER),
        (b"Lu", UPPER),
        (b"M", ACCENT),
        (b"N", DIGIT),
        (b"P", PUNCTUATION),
    ):
        char_classes[np.char.startswith(categories, prefix)] = char_class
    char_classes[list(_SYMBOL_CHARS.encode())] = SYMBOL
    return char_classes
