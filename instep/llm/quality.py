"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. Expectation-maximisation (EM) estimates their accuracies from
their agreement (Dawid and Skene, 1979), and the resulting soft labels train a logistic regression on hashed features.
The classifier also scores documents on which the labelling functions abstain or disagree.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.errors import ConfigurationError
from instep.llm.arrays import (
    Ragged,
    mix64,
    to_struct_array,
    count_values_per_row,
    window_hashes,
)
from instep.llm.runtime import make_batched_udf, sanitize_text_column
from instep.llm.words import SYMBOL, Words, character_kinds, code_points

ABSTAIN, BAD, GOOD = range(3)

# Documents are grouped by vote pattern, and this many labelling functions allow about half a million patterns.
MAX_LABELLING_FUNCTIONS = 12

FEATURE_BITS = 12
_SIGNAL_STEPS = 12

# Ratios over fewer words than this are noisy, so the features are scaled down and the score stays near the prior.
_MIN_WORDS = 16

_EM_STEPS = 200
_IMAGINED_DOCUMENTS = 5
_LEAST_OBJECTION = 0.1
_DESCENT_STEPS = 80
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-5


class LabellingFunction(NamedTuple):
    """A threshold rule that votes bad for a signal at or beyond ``bad``, and good for one at or beyond ``good``.

    It abstains between the two thresholds, and on texts with fewer than ``min_words`` words.
    """

    signal: str
    good: float
    bad: float
    min_words: int = 3

    def votes(
        self, signals: Mapping[str, np.ndarray], n_words: np.ndarray
    ) -> np.ndarray:
        """Return the vote for each text."""
        badness = (signals[self.signal] - self.good) / (self.bad - self.good)
        return np.select(
            [n_words < self.min_words, badness >= 1, badness <= 0],
            [ABSTAIN, BAD, GOOD],
            ABSTAIN,
        )


# Each type of low-quality text triggers several rules, which lets their accuracies be estimated from their agreement.
LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", good=0.04, bad=0.10),
    LabellingFunction("capitals", good=0.25, bad=0.60),
    LabellingFunction("plain_words", good=0.80, bad=0.62, min_words=12),
    LabellingFunction("decorated_words", good=0.15, bad=0.40),
    LabellingFunction("bare_signs", good=0.10, bad=0.25, min_words=5),
    LabellingFunction("function_words", good=0.15, bad=0.06, min_words=30),
    LabellingFunction("stutters", good=0.10, bad=0.35, min_words=5),
    LabellingFunction("commonest_word", good=0.18, bad=0.28, min_words=30),
    LabellingFunction("repeated_phrases", good=0.25, bad=0.60, min_words=12),
)


class _TextProfile:
    """Statistics of a batch of texts, used for labelling and scoring. Every signal is a ratio from 0 to 1."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words.between_spaces(texts)
        codes = self.words.codes
        characters = code_points(self.words.distinct)
        flat_indices = (
            characters.owners * (SYMBOL + 1) + character_kinds()[characters.values]
        )
        self.makeup = np.bincount(
            flat_indices, minlength=len(characters) * (SYMBOL + 1)
        ).reshape(-1, SYMBOL + 1)
        lower, upper, _, digits, punctuation, symbols = self.makeup.T
        self.vocabulary, self.uses = count_values_per_row(codes)
        self.n_words = codes.lengths

        is_plain = (lower > upper) & (symbols + digits == 0)
        is_repeat = np.diff(codes.values, prepend=-1) == 0
        is_repeat[codes.offsets[:-1][self.n_words > 0]] = False
        trigrams = window_hashes(codes, 3)
        max_word_counts = np.zeros(len(codes), np.int64)
        np.maximum.at(max_word_counts, self.vocabulary.owners, self.uses)
        ratio_terms = {
            "symbols": (self._total(symbols), self._total(characters.lengths)),
            "capitals": (self._total(upper), self._total(lower + upper)),
            "plain_words": (self._total(is_plain), self.n_words),
            "decorated_words": (
                self._total((punctuation + symbols > 1) & (digits == 0)),
                self.n_words,
            ),
            "bare_signs": (self._total(lower + upper + digits == 0), self.n_words),
            "function_words": (
                self._total(is_plain & (lower + upper <= 3)),
                self.n_words,
            ),
            "stutters": (codes.sum(is_repeat), self.n_words),
            "commonest_word": (max_word_counts - (max_word_counts > 0), self.n_words),
            "repeated_phrases": (
                trigrams.lengths - count_values_per_row(trigrams)[0].lengths,
                trigrams.lengths,
            ),
        }
        self.signals = {
            name: count / np.maximum(total, 1)
            for name, (count, total) in ratio_terms.items()
        }

    def _total(self, word_values: np.ndarray) -> np.ndarray:
        return self.vocabulary.sum(word_values[self.vocabulary.values] * self.uses)

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (text index, bucket, value) features: word and word shape frequencies, and binned signals."""
        shapes = np.minimum(self.makeup, 7) @ 8 ** np.arange(SYMBOL + 1)
        row_ids = self.vocabulary.owners
        frequencies = self.uses / self.n_words[row_ids]
        bins = (np.stack(list(self.signals.values()), axis=1) * _SIGNAL_STEPS).astype(
            np.int64
        )
        # Thermometer-encode the signals, so that a value worse than any seen in training never scores better.
        text_ids, signal_ids, bin_ids = np.nonzero(
            bins[:, :, None] > np.arange(_SIGNAL_STEPS)
        )
        feature_hashes = (
            self.words.hashes(),
            mix64(shapes),
            mix64(~(signal_ids * _SIGNAL_STEPS + bin_ids)),
        )
        word, shape, level = (
            (hashes >> 64 - FEATURE_BITS).astype(np.int16) for hashes in feature_hashes
        )
        buckets = np.concatenate(
            [word[self.vocabulary.values], shape[self.vocabulary.values], level]
        )
        row_ids = np.concatenate([row_ids, row_ids, text_ids])
        scale = np.minimum(1, self.n_words / _MIN_WORDS)
        return (
            row_ids,
            buckets,
            np.concatenate([frequencies, frequencies, np.ones(len(text_ids))])
            * scale[row_ids],
        )

    def ballots(self, labellers: Sequence[LabellingFunction]) -> np.ndarray:
        """Encode each text's vote pattern as a base-3 integer with one digit per labelling function."""
        return sum(
            labeller.votes(self.signals, self.n_words) * 3**i
            for i, labeller in enumerate(labellers)
        )


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and each labelling function's rate of bad votes per class (``objects``).

    The first class is good text, so its rates are false positive rates. Bad text is a mixture of several classes,
    because the labelling functions that detect one type of defect are correlated and miss the other types.
    """

    shares: np.ndarray
    objects: np.ndarray

    @classmethod
    def fit(
        cls, vote_patterns: np.ndarray, counts: np.ndarray, labellers: int
    ) -> "LabelModel":
        """Fit the model by EM from the document count of each vote pattern.

        The prior, used for initialisation and for pseudo-count smoothing, is that each labelling function rarely
        flags good text and detects one class of bad text. Rates have a floor so that no class can perfectly fit
        the bad votes that one function casts alone, which therefore count as that function's errors.
        """
        prior_rates = np.vstack(
            [np.full(labellers, 0.01), 0.3 + 0.65 * np.eye(labellers)]
        )
        model = prior = cls(
            np.array([0.8, *[0.2 / labellers] * labellers]), prior_rates
        )
        good_votes, bad_votes = _decode_votes(vote_patterns, labellers)

        def smooth_rate(
            successes: np.ndarray, trials: np.ndarray, prior_rate: np.ndarray
        ) -> np.ndarray:
            return (successes + _IMAGINED_DOCUMENTS * prior_rate) / (
                trials + _IMAGINED_DOCUMENTS
            )

        for _ in range(_EM_STEPS):
            soft_counts = model._memberships(good_votes, bad_votes).T * counts
            bad_vote_rates = smooth_rate(
                soft_counts @ bad_votes,
                soft_counts @ (good_votes | bad_votes),
                prior.objects,
            )
            bad_vote_rates[1:] = np.maximum(bad_vote_rates[1:], _LEAST_OBJECTION)
            model = cls(
                smooth_rate(soft_counts.sum(axis=1), counts.sum(), prior.shares),
                bad_vote_rates,
            )
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function when it does not abstain."""
        return (
            self.shares[0] * (1 - self.objects[0]) + self.shares[1:] @ self.objects[1:]
        )

    def posterior(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, given each vote pattern."""
        return self._memberships(*_decode_votes(vote_patterns, self.objects.shape[1]))[
            :, 0
        ]

    def _memberships(self, good_votes: np.ndarray, bad_votes: np.ndarray) -> np.ndarray:
        joint = self.shares * np.exp(
            good_votes @ np.log1p(-self.objects).T + bad_votes @ np.log(self.objects).T
        )
        return joint / joint.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier and the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good."""
        profile = _TextProfile(texts)
        row_ids, buckets, values = profile.features()
        logits = self.bias + np.bincount(
            row_ids, self.weights[buckets] * values, len(texts)
        )
        return pa.array(_sigmoid(logits) * (profile.n_words > 0))


def _decode_votes(
    vote_patterns: np.ndarray, labellers: int
) -> tuple[np.ndarray, np.ndarray]:
    votes = vote_patterns[:, None] // 3 ** np.arange(labellers) % 3
    return votes == GOOD, votes == BAD


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _apply_labelling_functions(
    labellers: Sequence[LabellingFunction], texts: pa.Array
) -> pa.Array:
    return pa.array(_TextProfile(texts).ballots(labellers), pa.int64())


def _build_training_examples(
    labellers: Sequence[LabellingFunction], texts: pa.Array
) -> pa.Array:
    """Return each text's vote pattern and sparse features, with values summed per hash bucket."""
    profile = _TextProfile(texts)
    row_ids, buckets, values = profile.features()
    flat_indices, inverse = np.unique(
        row_ids << FEATURE_BITS | buckets, return_inverse=True
    )
    offsets = np.searchsorted(flat_indices >> FEATURE_BITS, np.arange(len(texts) + 1))
    return to_struct_array(
        ballot=profile.ballots(labellers),
        buckets=Ragged(
            (flat_indices % (1 << FEATURE_BITS)).astype("<i2"), offsets
        ).as_binaries(),
        values=Ragged(
            np.bincount(inverse, values).astype("<f4"), offsets
        ).as_binaries(),
    )


def _fit_logistic_regression(
    label_model: LabelModel, examples: pa.Table
) -> QualityModel:
    """Fit a logistic regression to soft labels by gradient descent with momentum. The bias is the prior log-odds."""
    weights = np.zeros(1 << FEATURE_BITS)
    bias = np.log(label_model.shares[0] / label_model.shares[1:].sum())
    if not len(examples):
        return QualityModel(label_model, weights, bias)
    targets = label_model.posterior(examples["ballot"].to_numpy())
    rows = Ragged.of_bytes(examples["buckets"].combine_chunks(), "<i2")
    values = Ragged.of_bytes(examples["values"].combine_chunks(), "<f4").values
    buckets = rows.values.astype(np.intp)
    velocity = 0.0
    for _ in range(_DESCENT_STEPS):
        errors = (_sigmoid(bias + rows.sum(weights[buckets] * values)) - targets) / len(
            targets
        )
        gradient = np.bincount(
            buckets, np.repeat(errors, rows.lengths) * values, len(weights)
        )
        velocity = _MOMENTUM * velocity - gradient - _WEIGHT_DECAY * weights
        weights = weights + velocity
    return QualityModel(label_model, weights, bias)


def train_quality_model(
    docs: DataFrame,
    text: str = "text",
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = 5000,
) -> QualityModel:
    """Train a quality classifier on unlabelled texts.

    The label model is fitted on the votes for all rows, which Spark counts by vote pattern. The classifier is fitted
    on at most ``max_examples`` distinct texts, sampled by hash so that neither duplicates nor partitioning bias it.
    Empty input yields a model that classifies every text with at least one word as good.
    """
    if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ConfigurationError(
            f"There must be from 1 to {MAX_LABELLING_FUNCTIONS} labellers"
        )
    spark = docs.sparkSession
    texts = docs.select(sanitize_text_column(text).alias("text"))
    vote_udf = make_batched_udf(
        spark, partial(_apply_labelling_functions, labellers), "long"
    )
    vote_counts = (
        texts.select(vote_udf("text").alias("ballot"))
        .groupBy("ballot")
        .count()
        .toArrow()
        .sort_by("ballot")
    )
    counts = vote_counts["count"].to_numpy()
    label_model = LabelModel.fit(
        vote_counts["ballot"].to_numpy(), counts, len(labellers)
    )

    example_udf = make_batched_udf(
        spark,
        partial(_build_training_examples, labellers),
        "ballot long, buckets binary, values binary",
    )
    sampled = texts.withColumn("lot", F.xxhash64("text")).filter(
        F.pmod("lot", max(1, int(counts.sum()))) < max_examples
    )
    examples = (
        sampled.distinct()
        .select("lot", example_udf("text").alias("example"))
        .orderBy("lot")
        .limit(max_examples)
    )
    return _fit_logistic_regression(label_model, examples.select("example.*").toArrow())


def _scores(docs: DataFrame, model: QualityModel, text: str) -> Column:
    return make_batched_udf(docs.sparkSession, model.score, "double")(
        sanitize_text_column(text)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add a ``quality_score`` from 0 to 1 for each full text, and a ``keep`` flag for scores of at least ``min_score``.

    Null texts and texts with no words score 0; length is not otherwise penalised. All rows, including duplicates, and
    all columns are preserved, except that existing columns with these names are replaced. Empty input stays empty.
    """
    scored = docs.withColumn("quality_score", _scores(docs, model, text))
    return scored.withColumn("keep", F.col("quality_score") >= min_score)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that ``score_quality`` would flag as ``keep``, without adding columns."""
    return docs.filter(_scores(docs, model, text) >= min_score)
