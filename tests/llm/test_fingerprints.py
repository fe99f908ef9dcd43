import random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from instep.llm import runtime
from instep.llm.arrays import mix64
from instep.llm.fingerprints import (
    EditEmbedding,
    edit_components,
    fingerprint,
    fingerprint_similarity,
    within_edit_distance,
    within_edit_percent,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_word_edits,
    collect_in_id_order,
    add_typos,
    numbered,
    generate_prose,
    random_strings,
)


def reference_fingerprint(embedding, text):
    """Compute the fingerprint by materializing the full output of each random walk."""
    keys = []
    for repeat_counts, sample_positions in zip(
        embedding.stays.tolist(), embedding.places.tolist(), strict=True
    ):
        walk = []
        for symbol in (ord(character) % 255 + 1 for character in text):
            walk += [symbol] * repeat_counts[len(walk) % len(repeat_counts)][symbol]
        for positions in sample_positions:
            step = max(
                position for position in positions if position < len(walk or [0])
            )
            keys.append(
                (step * 256 + (walk or [0])[step]) * embedding.walks * embedding.samples
                + len(keys)
            )
    return mix64(np.array(keys)).astype(np.uint8).tobytes().hex()


def test_vectorized_fingerprints_match_reference():
    embedding = EditEmbedding()
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *random_strings(4, 60),
        "x" * 16,
        generate_prose(random.Random(4), 4000),
        "",
    ]
    assert embedding.fingerprints(pa.array(texts)).to_pylist() == [
        reference_fingerprint(embedding, text) for text in texts
    ]


def test_similarity_decreases_with_edit_distance(space):
    rng, spark = random.Random(1), space.spark
    mutations = {
        "same": lambda text: text,
        "typo": lambda text: text[:40] + text[41:],
        "tail": lambda text: text[: 2 * len(text) // 3] + generate_prose(rng, 100),
        "other": lambda text: generate_prose(rng, 300),
    }
    texts = [generate_prose(rng, 300) for _ in range(30)]
    rows = [
        (name, text, mutate(text))
        for name, mutate in mutations.items()
        for text in texts
    ] + [("same", None, "")]
    similarity = fingerprint_similarity(
        spark, fingerprint(spark, "one"), fingerprint(spark, "other")
    )
    pairs_df = space.frame("change string, one string, other string", *rows)
    means = dict(pairs_df.groupBy("change").agg(F.avg(similarity)).collect())
    assert (
        means["same"]
        == 1
        > means["typo"]
        > 0.9
        > 0.75
        > means["tail"]
        > 0.6
        > 0.25
        > means["other"]
    )


def test_similarity_is_null_for_null_fingerprint(space):
    pairs_df = space.frame("a string, b string", ("00ff", None), ("00ff", "01ff"))
    assert [
        similarity
        for (similarity,) in pairs_df.select(
            fingerprint_similarity(space.spark, "a", "b")
        ).collect()
    ] == [None, 0.5]


def test_edit_distance_matches_spark_levenshtein(space):
    rng = random.Random(5)
    pairs = [
        *zip(random_strings(5, 400), random_strings(6, 400), strict=True),
        ("", ""),
        ("ab" * 300, "ba" * 310),
    ]
    pairs += [
        (text := generate_prose(rng, 80), apply_word_edits(rng, text, num_edits))
        for num_edits in range(20)
    ]
    pairs += [
        tuple("".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(2))
        for _ in range(400)
    ]
    rows = (
        space.frame("a string, b string", *pairs)
        .selectExpr("a", "b", "levenshtein(a, b)")
        .collect()
    )
    for a, b, distance in rows:
        assert [
            within_edit_distance(a, b, distance + offset) for offset in (-1, 0, 1, 30)
        ] == [False, True, True, True]
    left_texts, right_texts, _ = map(pa.array, zip(*rows, strict=True))
    for percent in (0, 5, 50, 80):
        expected = [
            100 * distance <= percent * max(len(a), len(b)) for a, b, distance in rows
        ]
        assert (
            within_edit_percent(left_texts, right_texts, percent).to_pylist()
            == expected
        )


def test_edit_distance_is_exact_for_million_character_texts():
    text = generate_prose(random.Random(6), 200_000)
    edited = "#".join(text[start : start + 5000] for start in range(0, len(text), 5000))
    num_insertions = edited.count("#")
    assert within_edit_distance(text + "x", edited + "y", num_insertions + 1)
    assert not within_edit_distance(text + "x", edited + "y", num_insertions)


def test_clusters_near_duplicates_and_rejects_false_positive_band_matches(space):
    rng = random.Random(2)
    originals = [generate_prose(rng, 250) for _ in range(40)]
    partial_copies = [
        text[: len(text) * 85 // 100] + generate_prose(rng, 38) for text in originals
    ]
    docs = numbered(
        space,
        [
            *originals,
            *(apply_word_edits(rng, text, 1) for text in originals),
            *partial_copies,
            None,
            "",
            originals[0],
        ],
    )
    component_ids = collect_in_id_order(edit_components(docs), "component_id")
    assert component_ids[:40] + component_ids[80:] == [
        *range(40),
        *range(80, 120),
        120,
        120,
        0,
    ]
    assert (
        mean(
            component_id == doc_id
            for doc_id, component_id in enumerate(component_ids[40:80])
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    ("percent", "lengths"),
    [
        (5, [20, 60, 128, 1024, 5000, 8192, 20_000, 100_000]),
        (15, [300, 3000]),
        (30, [100]),
    ],
)
def test_clusters_near_duplicates_with_scattered_edits_at_any_length(
    space, percent, lengths
):
    # The texts and typos are synthetic.
    rng = random.Random(3)
    originals = [
        generate_prose(rng, length)[:length] for length in lengths for _ in range(2)
    ] + ["to and fro " * 300]
    randomly_edited = [
        add_typos(rng, text, rng.sample(range(len(text)), len(text) * percent // 100))
        for text in originals[::2]
    ]
    evenly_edited = [
        add_typos(
            rng,
            text,
            np.linspace(0, len(text) - 1, len(text) * percent // 100, dtype=int),
        )
        for text in originals[1::2]
    ]
    component_ids = collect_in_id_order(
        edit_components(
            numbered(space, originals + randomly_edited + evenly_edited), percent
        ),
        "component_id",
    )
    original_ids = list(range(len(originals)))
    assert component_ids == original_ids + original_ids[::2] + original_ids[1::2]


def test_does_not_materialize_candidate_pairs_for_similar_non_duplicates(
    space, monkeypatch
):
    # Synthetic form letters, each with a unique field. Only the last document is a near-duplicate of another.
    rng = random.Random(7)
    row_counts = []
    materialize = runtime.materialize
    template = generate_prose(rng, 200)[:460]
    letters = [
        template + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=40))
        for _ in range(600)
    ]

    def materialize_and_count(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(runtime, "materialize", materialize_and_count)
    component_ids = collect_in_id_order(
        edit_components(numbered(space, [*letters, letters[300][:-9]])), "component_id"
    )
    assert component_ids == [*range(600), 300]
    assert max(row_counts) < 20 * len(letters)
