import math

import numpy as np
import pytest

from instep.llm.neighbours import InvertedFiles, PermutationIndex, Pivots
from tests.support import collect_sorted

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def uniform(dice):
    vectors = dice.normal(size=(3000, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def of_many_lengths(dice):
    return uniform(dice) * dice.lognormal(0, 1, (3000, 1))


def clustered_off_centre(dice):
    return (
        1
        + dice.normal(size=(12, 32))[dice.integers(12, size=3000)]
        + 0.3 * dice.normal(size=(3000, 32))
    )


def a_third_copies(dice):
    vectors = uniform(dice)
    vectors[::3] = vectors[0]
    return vectors


def a_third_near_copies(dice):
    return a_third_copies(dice) + 0.002 * dice.normal(size=(3000, 64))


def test_near_duplicate_cluster_gets_one_pivot():
    vectors = a_third_near_copies(np.random.default_rng(3))
    directions = Pivots.among(vectors, count=1000, depth=64).directions
    assert (len(directions), sum(directions @ vectors[0] > 0.99)) == (1000, 1)


@pytest.mark.parametrize(
    "make",
    [
        uniform,
        of_many_lengths,
        clustered_off_centre,
        a_third_copies,
        a_third_near_copies,
    ],
)
def test_search_recall_is_at_least_90_percent(space, make):
    vectors = make(np.random.default_rng(1))
    df = space.frame(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    results = collect_sorted(
        PermutationIndex.build(df, shard_rows=1024).search(
            df.filter("vec_id % 20 = 0"), k=20
        )
    )
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in range(0, 3000, 20)
        for neighbour_id in [
            vec_id
            for vec_id in np.argsort(
                -(vectors * vectors[query_id]).sum(1), kind="stable"
            )
            if vec_id != query_id
        ][:20]
    }
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in range(0, 3000, 20) for rank in range(1, 21)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in results] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in results], rel=1e-12
    )
    assert len(ground_truth & {(row[0], row[2]) for row in results}) >= 0.9 * len(
        ground_truth
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    space,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-3.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, -1.0]),
    ]
    df = space.frame(
        VECTORS_SCHEMA, *valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)
    )
    result_df = PermutationIndex.build(df, shard_rows=2).search(
        df.filter("vec_id NOT IN (2, 3, 4)"), k=20
    )
    assert collect_sorted(result_df) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -3.0),
    ]


@pytest.mark.parametrize("size", [0, 1])
def test_search_returns_no_rows_when_index_has_no_other_vectors(space, size):
    df = space.frame(
        f"{VECTORS_SCHEMA}, id int, vector string, shard int", (1, [1.0], 5, "own", 9)
    )
    assert PermutationIndex.build(df.limit(size)).search(df, k=3).count() == 0


def test_inverted_files_compute_spearman_footrule_of_truncated_permutations():
    rng = np.random.default_rng(2)
    pivots = Pivots(uniform(rng)[:30], depth=6)
    permutations = pivots.nearest(uniform(rng)[:50])
    ranks = np.array(
        [
            [[*permutation, pivot].index(pivot) for pivot in range(30)]
            for permutation in permutations.tolist()
        ]
    )
    assert (
        InvertedFiles.of(pivots, permutations).footrules(permutations[7]).tolist()
        == abs(ranks - ranks[7]).sum(1).tolist()
    )
