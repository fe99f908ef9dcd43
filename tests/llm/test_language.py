import math
import random
from collections import Counter

import pytest

from instep import ConfigurationError
from instep.llm.language import (
    CharNgramHasher,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import SYLLABLES, collect_in_id_order, numbered, generate_prose

LABELLED_SCHEMA = "text string, lang string"


def samples(seed, count, num_words):
    rng = random.Random(seed)
    return [
        (generate_prose(rng, num_words, language), language)
        for language in rng.choices(list(SYLLABLES), k=count)
    ]


def grams(text):
    padded = [
        "".join(c if c.isalpha() else " " for c in f" {word} ")
        for word in text.lower().split()
    ]
    ngrams = (
        word[start : start + n]
        for word in padded
        for n in (1, 2, 3, 4)
        for start in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram.strip())


def test_identifies_language_of_held_out_texts(space):
    model = train_language_model(
        space.frame(
            LABELLED_SCHEMA, *samples(1, 60, 80), (None, "en"), ("ñ" * 99, None)
        )
    )
    texts, languages = zip(*samples(2, 300, 8), *samples(3, 1, 50_000), strict=True)
    docs = numbered(space, [*texts, None, "", "12 !? ́"])
    *predictions, null_pred, empty_pred, symbols_pred = collect_in_id_order(
        identify_languages(docs, model), "lang_pred"
    )
    assert sum(map(str.__eq__, predictions, languages)) >= 0.98 * len(texts)
    assert null_pred == empty_pred == symbols_pred == "und"
    assert filter_by_language(docs, model).count() == len(texts)
    assert filter_by_language(docs, model, wanted=["de"]).count() == predictions.count(
        "de"
    )


def test_filters_out_unseen_scripts_despite_high_confidence(space):
    model = train_language_model(space.frame(LABELLED_SCHEMA, *samples(1, 60, 80)))
    rng = random.Random(4)
    unseen_script_texts = [
        "Это совсем другой язык. " * 5,
        "これは別の言語です。" * 5,
        "Αυτή είναι άλλη γλώσσα. " * 5,
    ]
    docs = numbered(
        space,
        [
            *unseen_script_texts,
            generate_prose(rng, 40),
            f"{generate_prose(rng, 40, 'de')} Это цитата.",
        ],
    )
    assert min(collect_in_id_order(identify_languages(docs, model), "score")) > 0.9
    assert collect_in_id_order(filter_by_language(docs, model), "doc_id") == [3, 4]


def test_scores_match_naive_bayes_posteriors(space):
    training_rows = [("The cat sat.", "en"), ("a hat", "en"), ("Der Bär, ü", "de")]
    texts = ["at", "er t", "Ä-a 7"]
    model = train_language_model(
        space.frame(LABELLED_SCHEMA, *training_rows),
        grams=CharNgramHasher(bits=22),
        smoothing=0.5,
    )

    def joint_prob(text, language):
        class_texts = [sample for sample, label in training_rows if label == language]
        ngram_counts = grams(" ".join(class_texts))
        likelihoods = (
            ((ngram_counts[ngram] + 0.5) / (ngram_counts.total() + 2**21)) ** count
            for ngram, count in grams(text).items()
        )
        return len(class_texts) * math.prod(likelihoods)

    expected = [
        max(joint_prob(text, "en"), joint_prob(text, "de"))
        / (joint_prob(text, "en") + joint_prob(text, "de"))
        for text in texts
    ]
    assert collect_in_id_order(
        identify_languages(numbered(space, texts), model), "score"
    ) == pytest.approx(expected, abs=1e-4)


def test_language_ties_are_broken_alphabetically(space):
    model = train_language_model(
        space.frame(LABELLED_SCHEMA, ("same", "zu"), ("same", "af"))
    )
    assert identify_languages(numbered(space, ["same"]), model).first()[2:] == (
        "af",
        0.5,
    )


def test_model_without_labels_predicts_undetermined_and_keeps_all_rows(space):
    docs = space.frame(LABELLED_SCHEMA, ("some words", None))
    model = train_language_model(docs)
    assert identify_languages(docs, model).first()[2:] == ("und", 0.0)
    assert filter_by_language(docs, model).count() == 1


def test_rejects_model_too_large_to_broadcast(space):
    with pytest.raises(ConfigurationError):
        train_language_model(
            space.frame(
                LABELLED_SCHEMA, *[("text", str(label)) for label in range(300)]
            )
        )
