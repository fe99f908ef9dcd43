"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from lowercased, space-padded words, with non-letters treated as spaces. The document n-gram
counts are then the product of two sparse matrices, document-by-word and word-by-n-gram, so each distinct word in
a batch is featurized and scored only once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.errors import ConfigurationError
from instep.functions.columns import column
from instep.llm.arrays import Ragged, to_struct_array
from instep.llm.runtime import (
    make_batched_udf,
    iter_batch_slices,
    ship_package,
    sanitize_text_column,
    with_struct_fields,
)
from instep.llm.words import ACCENT, UPPER, Words, character_kinds, code_points

UNDETERMINED = "und"

# A model has one weight per language and bucket. Cap it at 128 MB so it can be collected and broadcast.
MAX_MODEL_CELLS = 1 << 25

# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes n-grams of up to ``longest`` characters into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def of(self, words: pa.Array) -> Iterator[Ragged]:
        """Yield every word's hash buckets for each n-gram length, skipping n-grams with no letters."""
        space = pa.scalar(" ", words.type)
        padded = code_points(
            pc.binary_join_element_wise(space, space, pc.utf8_lower(words))
        )
        is_letter = character_kinds()[padded.values] <= ACCENT
        characters = np.where(is_letter, padded.values, np.uint32(ord(" ")))
        hashes = np.zeros(len(characters), np.uint32)
        has_letter = np.zeros(len(characters), bool)
        in_bounds = np.ones(len(characters), bool)
        for offset in range(self.longest):
            head = slice(max(0, len(characters) - offset))
            hashes[head] = (
                hashes[head] ^ hashes[head] >> 15 ^ characters[offset:]
            ) * _HASH_MULTIPLIER
            has_letter[head] |= is_letter[offset:]
            yield Ragged(hashes >> 32 - self.bits, padded.offsets).where(
                in_bounds & has_letter
            )
            in_bounds[
                np.maximum(padded.offsets[1:] - offset - 1, padded.offsets[:-1])
            ] = False

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Count the n-grams in each hash bucket across all texts."""
        words = Words.between_spaces(texts)
        word_counts = np.bincount(
            words.codes.values, minlength=len(words.distinct)
        ).astype(np.float64)
        ngrams_by_length = self.of(words.distinct)
        return sum(
            np.bincount(
                ngrams.values, np.repeat(word_counts, ngrams.lengths), 1 << self.bits
            )
            for ngrams in ngrams_by_length
        )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior per language and a log-likelihood per language and hash bucket."""

    grams: CharNgramHasher
    languages: Sequence[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most probable language of each text and its posterior probability."""
        if not self.languages:
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        language_indices, posterior, _ = self._weighed(texts)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(language_indices),
            score=posterior,
        )

    def accepts(
        self, wanted: Sequence[str], min_score: float, texts: pa.Array
    ) -> pa.Array:
        """Return a mask of in-distribution texts in a ``wanted`` language with posterior at least ``min_score``."""
        language_indices, posterior, is_out_of_distribution = self._weighed(texts)
        is_allowed = np.array(
            [language in wanted for language in [*self.languages, UNDETERMINED]]
        )
        return pa.array(
            is_allowed[language_indices]
            & (posterior >= min_score)
            & ~is_out_of_distribution
        )

    def _weighed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language index, its posterior, and whether a uniform baseline fits better."""
        words = Words.between_spaces(texts)
        ngrams_by_length = list(self.grams.of(words.distinct))
        log_joint = np.tile(self.log_priors, (len(texts), 1))
        for language_index, weights in enumerate(self.log_likelihoods):
            word_scores = sum(
                ngrams.sum(weights[ngrams.values]) for ngrams in ngrams_by_length
            )
            log_joint[:, language_index] += words.codes.sum(
                word_scores[words.codes.values]
            )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        ngram_counts = words.codes.sum(
            sum(ngrams.lengths for ngrams in ngrams_by_length)[words.codes.values]
        )
        is_out_of_distribution = (log_joint - self.log_priors).max(
            axis=1
        ) < ngram_counts * np.log(0.5**self.grams.bits)

        characters = code_points(words.distinct)
        letter_counts = characters.sum(character_kinds()[characters.values] <= UPPER)
        has_letter = words.codes.sum(letter_counts[words.codes.values]) > 0
        language_indices = np.where(
            has_letter, log_joint.argmax(axis=1), len(self.languages)
        )
        return language_indices, posterior * has_letter, is_out_of_distribution


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    grams: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on n-gram counts from the full text of every labelled row, including duplicates.

    Each task pre-aggregates its counts before the shuffle, so skewed labels are safe. With no labelled rows the model
    has no languages. Raises ``ConfigurationError`` if there are too many labels to fit in ``MAX_MODEL_CELLS``.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(
        sanitize_text_column(text).alias("text"),
        column(label).cast("string").alias("label"),
    ).dropna()
    max_languages = MAX_MODEL_CELLS >> grams.bits
    doc_counts = dict(sorted(labelled.groupBy("label").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ConfigurationError(
            f"A model of {grams.bits} bits can hold at most {max_languages} languages"
        )
    languages = list(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for language in batch["label"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["label"], language))
                totals[language] = sum(
                    (
                        grams.counts(texts[batch_slice])
                        for batch_slice in iter_batch_slices(texts)
                    ),
                    totals.get(language, 0),
                )
        for language, counts in totals.items():
            buckets = np.flatnonzero(counts)
            cell_indices = languages.index(language) << grams.bits | buckets
            yield pa.record_batch(
                {
                    "cell": cell_indices.astype(np.int32),
                    "uses": counts[buckets].astype(np.int64),
                }
            )

    cell_counts = (
        labelled.mapInArrow(count_ngrams, "cell int, uses long")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.full((len(languages), 1 << grams.bits), smoothing, np.float32)
    counts.reshape(-1)[cell_counts["cell"].to_numpy()] += cell_counts["uses"].to_numpy()
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True))
    return LanguageModel(
        grams,
        languages,
        np.log(np.array(list(doc_counts.values())) / sum(doc_counts.values())),
        log_likelihoods,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, classifying each full text independently.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. All rows, including duplicates, and all other columns are preserved.
    Existing ``lang_pred`` and ``score`` columns are overwritten. Empty input produces an empty DataFrame.
    """
    return with_struct_fields(
        docs,
        make_batched_udf(docs.sparkSession, model.predict, _PREDICTION_SCHEMA)(
            sanitize_text_column(text)
        ),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, that are classified as a ``wanted`` language with at least ``min_score``.

    Scores are relative to the model's languages and can be high for an unsupported language. A text is therefore also
    dropped if a uniform n-gram baseline fits it better than every language, as with a script not seen in training.
    ``wanted`` defaults to all of the model's languages. If the model has no languages, all rows are kept.
    """
    if not model.languages:
        return docs
    predicate = partial(
        model.accepts, list(model.languages if wanted is None else wanted), min_score
    )
    return docs.filter(
        make_batched_udf(docs.sparkSession, predicate, "boolean")(
            sanitize_text_column(text)
        )
    )
