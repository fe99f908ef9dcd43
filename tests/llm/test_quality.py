import random

import numpy as np
import pytest

from instep.llm.quality import (
    BAD,
    GOOD,
    LabelModel,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import SYLLABLES, collect_in_id_order, numbered, generate_prose

# Synthetic corruptions that turn a list of words into low-quality text.
CORRUPTIONS = (
    lambda words: " ".join(word + "@@~" for word in words),
    lambda words: " ".join(word.upper() + "??" for word in words[:9] * 9),
    lambda words: " > ".join(word for word in words if len(word) > 4),
    lambda words: " ".join(word for word in words[:3] for _ in range(30)),
)


def generate_corpus(seed, size):
    rng = random.Random(seed)
    texts = [
        generate_prose(rng, rng.randint(40, 300), rng.choice(list(SYLLABLES)))
        for _ in range(size)
    ]
    return [
        (
            (text, True)
            if rng.random() < 0.8
            else (rng.choice(CORRUPTIONS)(text.split()), False)
        )
        for text in texts
    ]


def test_drops_unseen_corrupted_text_and_keeps_clean_text_of_any_length(space):
    model = train_quality_model(
        numbered(space, [text for text, _ in generate_corpus(1, 600)]), max_examples=400
    )
    edge_cases = [
        (generate_prose(random.Random(num_words), num_words), True)
        for num_words in (1, 4, 40_000)
    ] + [(None, False), (" \n", False)]
    texts, is_good = zip(*generate_corpus(2, 300), *edge_cases, strict=True)
    docs_df = numbered(space, texts)
    assert collect_in_id_order(score_quality(docs_df, model), "keep") == list(is_good)
    assert (
        collect_in_id_order(filter_by_quality(docs_df, model), "doc_id")
        == np.flatnonzero(is_good).tolist()
    )


def test_model_is_independent_of_partitioning(space):
    docs_df = numbered(space, [text for text, _ in generate_corpus(3, 200)])
    coalesced_model, partitioned_model = (
        train_quality_model(df, max_examples=90)
        for df in (docs_df.coalesce(1), docs_df)
    )
    assert coalesced_model.weights == pytest.approx(partitioned_model.weights)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.95, 0.85, 0.93, 0.9])
    is_good = rng.random(60_000) < 0.75
    is_correct = rng.random((len(is_good), 6)) < accuracies
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD) * (
        rng.random(is_correct.shape) < 0.85
    )
    encoded_votes = votes @ 3 ** np.arange(6)
    model = LabelModel.fit(*np.unique(encoded_votes, return_counts=True), labellers=6)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert np.mean((model.posterior(encoded_votes) > 0.5) == is_good) > 0.98
