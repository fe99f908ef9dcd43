import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from instep.llm.arrays import Ragged, count_values_per_row, window_hashes
from instep.llm.runtime import make_batched_udf, iter_batch_slices
from instep.llm.words import WordCache, Words


def make_ragged(*rows):
    return Ragged.of_lengths(
        np.array([value for row in rows for value in row], np.int64),
        list(map(len, rows)),
    )


def test_window_hashes_match_iff_windows_are_equal():
    rows = [
        [],
        [1],
        [1, 2],
        [1, 2, 3],
        [],
        [1, 2, 3, 1, 2, 3],
        [1],
        [2, 1],
        [1, 2],
        [0],
        [0, 0],
    ]
    windows = [
        [tuple(row[start : start + 3]) for start in range(max(len(row) - 2, bool(row)))]
        for row in rows
    ]
    hashes = window_hashes(make_ragged(*rows), 3)
    assert hashes.lengths.tolist() == list(map(len, windows))
    pairs = set(zip(sum(windows, []), hashes.values.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values))


def test_values_are_counted_per_row():
    values, counts = count_values_per_row(make_ragged([], [5, 3, 5], [5], []))
    assert ([row.tolist() for row in values], counts.tolist()) == (
        [[], [3, 5], [5], []],
        [1, 2, 1],
    )


def test_batches_are_size_limited_but_never_split_a_text():
    texts = pa.array(["aa", "bb", "c" * 9, "", "dddd", "e"])
    assert [texts[batch].to_pylist() for batch in iter_batch_slices(texts, 4)] == [
        ["aa", "bb"],
        ["c" * 9],
        ["", "dddd"],
        ["e"],
    ]


def test_word_splitting_handles_sliced_arrays():
    words = Words.between_spaces(pa.array(["left out", " a  b\n", "", "b c a"])[1:])
    assert [words.distinct.take(codes).to_pylist() for codes in words.codes] == [
        ["a", "b"],
        [],
        ["b c", "a"],
    ]


def test_word_cache_returns_correct_results_after_eviction():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or pc.utf8_upper(words),
        max_bytes=35,
    )
    for words in ("ab", "ba", "bcde", "ea"):
        assert cache(pa.array(list(words))).to_pylist() == list(words.upper())
    assert cache_misses == list("abcdee")


def test_batched_udf_keeps_rows_aligned_when_columns_are_batched_differently(spark):
    df = spark.range(300).selectExpr(
        "repeat('a', int(id % 7)) AS a", "repeat('b', int(id % 31)) AS b"
    )
    length_udf = make_batched_udf(spark, pc.utf8_length, "int", max_bytes=40)
    rows = df.select("a", "b", length_udf("a"), length_udf("b")).collect()
    assert [(len(a), len(b)) for a, b, *_ in rows] == [row[2:] for row in rows]
