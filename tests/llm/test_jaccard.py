import random
import re
from itertools import combinations
from unittest.mock import patch

import pytest

from instep import ConfigurationError
from instep.llm.jaccard import JaccardJoin, SimilarityConfig, deduplicate_by_jaccard
from instep.llm.linking import GroupedJoin
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_word_edits,
    collect_in_id_order,
    reference_components,
    numbered,
    generate_prose,
)
from tests.support import NO_BROADCASTS, configured, collect_sorted


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, percent):
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in enumerate(shingle_sets)
            if shingle_set
        ],
        2,
    )
    return [
        (i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= percent * len(a | b)
    ]


def generate_near_duplicates(seed):
    """Generate near-duplicate clusters and chains, similar small-vocabulary texts, and texts sharing a passage."""
    rng = random.Random(seed)
    passage = generate_prose(rng, 60)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A", "É", "é"]
    for num_words in (12, 30, 60, 150, 3000):
        original = edited = generate_prose(rng, num_words)
        for _ in range(12):
            edited = apply_word_edits(rng, edited, 1 + num_words // 60)
            texts += [
                edited,
                apply_word_edits(rng, original, rng.randint(0, 1 + num_words // 25)),
            ]
    texts += [f"{passage} {generate_prose(rng, rng.randrange(30))}" for _ in range(25)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(120)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 30), (3, 100)])
def test_edges_and_components_match_brute_force(space, width, percent):
    texts = generate_near_duplicates(width)
    shingle_sets = [shingles(text, width) for text in texts]
    edges = brute_force_similar_pairs(shingle_sets, percent)
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    with configured(space.spark, NO_BROADCASTS):
        join = JaccardJoin(numbered(space, texts), SimilarityConfig(width, percent))
        components = reference_components(range(len(texts)), edges)
        assert collect_sorted(join.components()) == list(
            zip(range(len(texts)), map(len, shingle_sets), components, strict=True)
        )
        assert collect_in_id_order(join.classes(), "class_id") == class_ids
        assert collect_sorted(join.links()) == [
            (i, j) for i, j in edges if class_ids[i] == i and class_ids[j] == j
        ]


def test_similarity_threshold_is_inclusive(space):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in (("a", 20), ("a", 17), ("b", 20), ("b", 16))
    ]
    join = JaccardJoin(numbered(space, texts), SimilarityConfig(1, 85))
    assert collect_in_id_order(join.components(), "component_id") == [0, 0, 2, 3]


def test_large_cluster_is_connected_with_linear_number_of_comparisons(space):
    rng = random.Random(5)
    original = generate_prose(rng, 300)
    pair_counts = []
    verify = GroupedJoin._verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return verify(join, pairs)

    with patch.object(GroupedJoin, "_verified", count_and_verify):
        cluster_df = numbered(
            space,
            [
                f"{apply_word_edits(rng, original, 2)} own{doc_id}"
                for doc_id in range(1500)
            ],
        )
        assert set(
            collect_in_id_order(JaccardJoin(cluster_df).components(), "component_id")
        ) == {0}
    assert sum(pair_counts) < 15 * 1500


def test_deduplication_keeps_one_row_per_component_and_rows_with_null_id_or_text(space):
    text = generate_prose(random.Random(6), 200)
    expected = [(None, text), (3, text), (5, None), (5, None), (7, "own")]
    duplicates = [(4, f"{text} more"), (3, text), (9, text.upper())]
    assert (
        collect_sorted(
            deduplicate_by_jaccard(space.frame(DOCS_SCHEMA, *duplicates, *expected))
        )
        == expected
    )


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ConfigurationError):
        SimilarityConfig(percent=0)
