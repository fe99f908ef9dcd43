"""Unigram token counting that does not materialize the tokens.

An Aho-Corasick automaton finds the pieces that end at each character. The Viterbi recursion then tracks only
the best score and that path's token count, so no lattice or backtracking is needed.
"""

import math
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from instep.llm.runtime import LARGE_BATCH_BYTES, make_batched_udf, sanitize_text_column
from instep.llm.words import WordCache, Words, as_list, byte_pairs

# SentencePiece's whitespace marker, and its penalty for an unknown character relative to the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """A unigram token counter that uses the pieces, scores and normalisation of a SentencePiece model.

    Ties go to the path whose last piece starts earliest. An out-of-vocabulary character counts as one token per
    UTF-8 byte if the model has byte fallback; otherwise a run of such characters is one token. Models trained as
    BPE are also segmented this way, so the result can differ from applying their merges.
    """

    def __init__(self, model: bytes) -> None:
        self._model = model
        self._processor = sp = SentencePieceProcessor(model_proto=model)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        regular_ids = [
            i for i in range(len(sp)) if not any(check(i) for check in special_checks)
        ]
        self._scores = {
            sp.id_to_piece(i).replace(SPACE_MARKER, " "): sp.get_score(i)
            for i in regular_ids
        }
        self._has_bytes = any(map(sp.is_byte, range(len(sp))))
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._alphabet = frozenset(piece for piece in self._scores if len(piece) == 1)

    @classmethod
    def from_file(cls, path: str) -> "UnigramCounter":
        """Load a SentencePiece ``.model`` file."""
        return cls(Path(path).read_bytes())

    def __reduce__(self):
        return type(self), (self._model,)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        normalised = [
            self._processor.normalize(text).replace(SPACE_MARKER, " ")
            for text in as_list(texts)
        ]
        # A position that no piece spans is a boundary on every path, so the segments can be counted independently.
        words = Words.cut(
            pa.array(normalised, pa.large_string()),
            lambda data: self._unspanned.take(byte_pairs(data)),
        )
        return pa.array(
            words.codes.sum(
                np.array(self._counted(words.distinct), np.int64)[words.codes.values]
            )
        )

    @cached_property
    def _counted(self) -> WordCache:
        return WordCache(
            lambda words: pa.array(map(self._best_count, as_list(words)), pa.int64())
        )

    @cached_property
    def _unspanned(self) -> np.ndarray:
        """A mask of byte pairs that are safe to split: no piece, character or run of unknown characters spans them."""
        is_boundary = np.zeros((256, 256), bool)
        leading_bytes = [*range(0x80), *range(0xC0, 0x100)]
        known_bytes = [
            ord(character) for character in self._alphabet if character.isascii()
        ]
        is_boundary[:, leading_bytes if self._has_bytes else known_bytes] = True
        for piece in self._scores:
            for pair in pairwise(piece.encode()):
                is_boundary[pair] = False
        return is_boundary

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    def _best_count(self, text: str) -> int:
        # Matches are ordered by end position, then longest first. Tie-breaking relies on this order.
        matches = self._automaton.iter(text)
        unknown_score = self._unknown_score
        if not self._alphabet.issuperset(text):
            unknown_matches = [
                (i, (1, unknown_score))
                for i, character in enumerate(text)
                if character not in self._alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_run_end = -1
        for last_index, (length, score) in matches:
            end = last_index + 1
            path_score = scores[end - length] + score
            if path_score > scores[end]:
                n_tokens = 1
                if score == unknown_score:
                    n_tokens = (
                        len(text[last_index].encode())
                        if self._has_bytes
                        else int(unknown_run_end != last_index)
                    )
                    unknown_run_end = end
                scores[end], counts[end] = path_score, counts[end - length] + n_tokens
        return counts[-1]


def count_tokens(
    docs: DataFrame, counter: UnigramCounter, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text without truncation. It is 0 for a null or empty text.

    All rows, including duplicates, and all columns are preserved, except that an existing ``n_tokens`` is replaced.
    Empty input stays empty. No shuffle is required.
    """
    count_udf = make_batched_udf(
        docs.sparkSession, counter.count, "long", LARGE_BATCH_BYTES
    )
    return docs.withColumn("n_tokens", count_udf(sanitize_text_column(text)))
