import random

import numpy as np
import pyarrow as pa
import pytest

from instep.llm.edit_sweeps import (
    encode_symbols,
    edit_distance_lower_bound,
    verify_banded_edit_distance,
)
from instep.llm.words import code_points
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_word_edits,
    generate_prose,
    random_strings,
)


@pytest.fixture(scope="module")
def measured(spark):
    """Return encoded synthetic texts, alphabet size, left and right pair indices, and Spark's Levenshtein distances."""
    rng = random.Random(8)
    pairs = [
        *zip(random_strings(8, 200), random_strings(9, 200), strict=True),
        ("", ""),
        ("ab" * 300, "ba" * 310),
    ]
    pairs += [
        (left, right) for left in EDGE_CASE_TEXTS[1:] for right in EDGE_CASE_TEXTS[1:]
    ]
    pairs += [
        (text := generate_prose(rng, 150), apply_word_edits(rng, text, num_edits))
        for num_edits in range(0, 120, 3)
    ]
    pairs += [
        (text := generate_prose(rng, 150), text[shift:] + text[:shift])
        for shift in (1, 63, 64, 65, -64, 200, -200)
    ]
    pairs += [
        tuple("".join(rng.choices("ab", k=rng.randrange(300))) for _ in range(2))
        for _ in range(100)
    ]
    rows = (
        spark.createDataFrame(pairs, "a string, b string")
        .selectExpr("a", "b", "levenshtein(a, b)")
        .collect()
    )
    left_texts, right_texts, distances = zip(*rows, strict=True)
    indices = np.arange(len(rows))
    return (
        *encode_symbols(code_points(pa.array(left_texts + right_texts))),
        indices,
        indices + len(rows),
        np.array(distances),
    )


@pytest.mark.parametrize("batches", [1, 150])
@pytest.mark.parametrize("extra", [-1, 0, 70])
def test_banded_edit_distance_is_exact_at_threshold(measured, batches, extra):
    texts, alphabet_size, left_idx, right_idx, distances = measured
    candidates = np.flatnonzero(
        abs(texts.lengths[left_idx] - texts.lengths[right_idx]) <= distances + extra
    )
    for batch in np.array_split(candidates, batches):
        assert set(
            verify_banded_edit_distance(
                texts,
                alphabet_size,
                left_idx[batch],
                right_idx[batch],
                distances[batch] + extra,
            )
        ) == {extra >= 0}


@pytest.mark.parametrize("width", [1, 3, 8])
def test_ngram_lower_bound_never_exceeds_edit_distance(measured, width):
    texts, _, left_idx, right_idx, distances = measured
    bounds = edit_distance_lower_bound(texts, left_idx, right_idx, width)
    assert (bounds <= distances).all()
    assert bounds.max() > 20
