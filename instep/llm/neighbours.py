"""Approximate maximum inner product search using a permutation index.

Each vector is represented by its nearest pivots in order and added to each pivot's posting list with that pivot's rank.
A query scans its nearest pivots' posting lists to get its footrule distance to every vector, and only the closest
are scored exactly (Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files", 2008).

The index is hash-partitioned by key into shards, each with its own inverted files. This avoids skew from a hot pivot
or a heavily duplicated vector, and a task only holds one shard and one block of queries at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.functions.columns import column
from instep.llm.arrays import Ragged
from instep.llm.runtime import ship_package, materialize_and_release_shuffles
from instep.operators.frames import get_first_per_key

_SHARD_SCHEMA = "shard long, ids binary, vectors binary, list_lengths binary, posted_rows binary, posted_weights binary"
_QUERY_BLOCK_SCHEMA = (
    "block long, query_ids binary, queries binary, query_pivots binary"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_BATCH_ROWS = 512


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivot ``directions``, of which the nearest ``depth`` form a vector's permutation.

    Pivot weights run from ``depth`` at the first rank down to 0 past the last. The footrule distance between two
    permutations is ``depth * (depth + 1)`` minus twice their overlap, the sum of each pivot's minimum weight.
    """

    directions: np.ndarray
    depth: int

    @classmethod
    def among(cls, vectors: np.ndarray, count: int, depth: int) -> "Pivots":
        """Select up to ``count`` pivots by farthest-first traversal on angular distance (Gonzalez, 1985).

        Random sampling would draw so many pivots from a large cluster of near-duplicates that they would fill the
        entire permutation of any nearby vector, leaving no other information about that vector.
        """
        directions = _normalize_vectors(vectors)
        max_similarity = np.full(len(vectors), -np.inf)
        selected = []
        for _ in range(min(count, len(vectors))):
            selected.append(max_similarity.argmin())
            np.maximum(
                max_similarity,
                directions @ directions[selected[-1]],
                out=max_similarity,
            )
            max_similarity[selected[-1]] = np.inf
        return cls(directions[sorted(selected)], min(depth, len(selected)))

    @property
    def weights(self) -> np.ndarray:
        """The weight of each rank in a permutation."""
        return np.arange(self.depth, 0, -1, dtype="<i2")

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's nearest pivots by angular distance, nearest first."""
        permutations = []
        for start in range(0, len(vectors), _BATCH_ROWS):
            distances = (
                _normalize_vectors(vectors[start : start + _BATCH_ROWS])
                @ -self.directions.T
            )
            indices = np.argpartition(distances, self.depth - 1)[:, : self.depth]
            permutations.append(
                np.take_along_axis(
                    indices, np.take_along_axis(distances, indices, 1).argsort(), 1
                )
            )
        return np.concatenate(permutations).astype("<i4")

    def cosines(self) -> np.ndarray:
        """Return a strictly decreasing cosine estimate for each footrule distance, calibrated on the pivots."""
        permutations = self.nearest(self.directions)
        inverted_files = InvertedFiles.of(self, permutations)
        probes = slice(64)
        distances = np.sort(
            np.concatenate(
                [inverted_files.footrules(perm) for perm in permutations[probes]]
            )
        )
        cosines = -np.sort(-(self.directions[probes] @ self.directions.T).ravel())
        unique_distances, inverse, counts = np.unique(
            distances, return_inverse=True, return_counts=True
        )
        grid = np.arange(self.depth * (self.depth + 1) + 1)
        return np.interp(
            grid, unique_distances, np.bincount(inverse, cosines) / counts
        ) - 1e-3 * grid / len(grid)


class InvertedFiles:
    """Posting lists that map each pivot to the rows whose permutation contains it, with its weight in each."""

    def __init__(
        self, pivots: Pivots, lengths: np.ndarray, rows: np.ndarray, weights: np.ndarray
    ) -> None:
        self.stored = (lengths, rows, weights)
        self._pivots = pivots
        self._size = len(rows) // pivots.depth
        self._rows = list(Ragged.of_lengths(rows.astype(np.intp), lengths))
        self._weights = list(Ragged.of_lengths(weights, lengths))

    @classmethod
    def of(cls, pivots: Pivots, permutations: np.ndarray) -> "InvertedFiles":
        """Build the posting lists from each vector's pivot permutation."""
        rows, ranks = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), pivots.depth
        )
        lengths = np.bincount(permutations.ravel(), minlength=len(pivots.directions))
        return cls(
            pivots, lengths.astype("<i4"), rows.astype("<i4"), pivots.weights[ranks]
        )

    def footrules(self, permutation: np.ndarray) -> np.ndarray:
        """Compute the Spearman footrule distance from ``permutation`` to every row's permutation."""
        pivots = permutation.tolist()
        depth = self._pivots.depth
        query_weights = np.repeat(self._pivots.weights, self.stored[0][permutation])
        min_weights = np.minimum(
            query_weights, np.concatenate([self._weights[pivot] for pivot in pivots])
        )
        overlap = np.bincount(
            np.concatenate([self._rows[pivot] for pivot in pivots]),
            min_weights,
            self._size,
        )
        return depth * (depth + 1) - 2 * overlap.astype(np.intp)


@dataclass(frozen=True)
class PermutationIndex:
    """An index of ``size`` vectors of the same ``dimension``, materialized as ``shards``."""

    shards: DataFrame
    pivots: Pivots
    size: int
    dimension: int
    shard_rows: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        max_pivots: int = 2048,
        depth: int = 128,
        shard_rows: int = 8192,
        max_sample: int = 8192,
    ) -> "PermutationIndex":
        """Build the index, selecting pivots from the ``max_sample`` distinct vectors with the smallest hashes.

        Drops null keys and vectors that are null, all zero, contain a null or non-finite value, or do not have the
        most common dimension. Rows are deduplicated by key, keeping the vector that sorts first. Other columns are
        ignored, and empty input produces an index that returns no results.
        """
        ship_package(rows.sparkSession)
        valid_df = materialize_and_release_shuffles(
            _select_valid_vectors(rows, key, vector)
        )
        dimension_counts_df = valid_df.groupBy(F.size("vector").alias("length")).count()
        dimension, size = dimension_counts_df.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_df = valid_df.filter(F.size("vector") == dimension)
        sample = (
            valid_df.select("vector")
            .distinct()
            .orderBy(F.xxhash64("vector"))
            .limit(max_sample)
            .toArrow()
        )
        pivots = Pivots.among(_to_matrix(sample, dimension), max_pivots, depth)
        pivots_bc = rows.sparkSession.sparkContext.broadcast(pivots)

        def build_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("id")
            vectors = _to_matrix(shard, dimension)
            inverted_files = InvertedFiles.of(
                pivots_bc.value, pivots_bc.value.nearest(vectors)
            )
            return _pack_single_row(
                _SHARD_SCHEMA,
                shard["shard"][0].as_py(),
                shard["id"].to_numpy(),
                vectors,
                *inverted_files.stored
            )

        shards_df = (
            valid_df.withColumn("shard", _hash_partition_id(size, shard_rows))
            .groupBy("shard")
            .applyInArrow(build_shard, _SHARD_SCHEMA)
        )
        return cls(
            materialize_and_release_shuffles(shards_df),
            pivots,
            size,
            dimension,
            shard_rows,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        key: str = "vec_id",
        vector: str = "embedding",
        rerank_share: float = 0.1,
        rerank_per_result: int = 16,
        skip_own_key: bool = True,
    ) -> DataFrame:
        """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact inner product ``score``.

        Candidates are ranked by their norm times the cosine estimated from their footrule distance. The top
        ``rerank_share`` of the index, and at least ``rerank_per_result * k`` vectors, are reranked; a share of 1 gives
        an exact search. Ties go to the smaller key. Queries are filtered and deduplicated like indexed vectors.
        """
        spark = queries.sparkSession
        dimension = self.dimension
        valid_df = materialize_and_release_shuffles(
            _select_valid_vectors(queries, key, vector)
            .filter(F.size("vector") == dimension)
            .filter(F.lit(self.size > 0))
        )
        n_queries = valid_df.count()
        search_state_bc = spark.sparkContext.broadcast(
            (self.pivots, self.pivots.cosines() if self.size else None)
        )

        def build_query_block(block: pa.Table) -> pa.Table:
            vectors = _to_matrix(block, dimension)
            permutations = search_state_bc.value[0].nearest(vectors)
            return _pack_single_row(
                _QUERY_BLOCK_SCHEMA,
                block["block"][0].as_py(),
                block["id"].to_numpy(),
                vectors,
                permutations,
            )

        blocks = valid_df.withColumn(
            "block", _hash_partition_id(n_queries, self.shard_rows)
        ).groupBy("block")
        n_blocks = _num_partitions(n_queries, self.shard_rows)
        n_shards = _num_partitions(self.size, self.shard_rows)
        shard_id = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        replicated_blocks_df = blocks.applyInArrow(
            build_query_block, _QUERY_BLOCK_SCHEMA
        ).withColumn("shard", shard_id)
        replicated_shards_df = self.shards.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        share = min(
            1.0, max(rerank_share, max(1, rerank_per_result) * k / max(1, self.size))
        )
        pairs_df = replicated_shards_df.join(
            replicated_blocks_df.hint("merge"), ["shard", "block"]
        )
        results_df = pairs_df.mapInArrow(
            partial(_search_shards, search_state_bc, k, share, skip_own_key),
            _RESULT_SCHEMA,
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return results_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def _search_shards(
    shared: Broadcast,
    k: int,
    share: float,
    skip_own_key: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each (shard, query block) pair, yield every query's top ``k`` results within that shard."""
    pivots, cosines = shared.value
    for pair in (batch.slice(row, 1) for batch in batches for row in range(len(batch))):
        unpack = partial(_unpack_array, pair)
        ids = unpack("ids", "<i8")
        query_ids = unpack("query_ids", "<i8")
        vectors = unpack("vectors", "<f8").reshape(len(ids), -1)
        queries = unpack("queries", "<f8").reshape(len(query_ids), -1)
        permutations = unpack("query_pivots", "<i4").reshape(len(query_ids), -1)
        postings = (
            unpack("list_lengths", "<i4"),
            unpack("posted_rows", "<i4"),
            unpack("posted_weights", "<i2"),
        )
        inverted_files = InvertedFiles(pivots, *postings)
        norms = np.einsum("ij,ij->i", vectors, _normalize_vectors(vectors))
        cutoff_index = max(0, len(ids) - math.ceil(share * len(ids)) - 1)
        top_ids, top_scores = [], []
        for query_id, query, permutation in zip(
            query_ids, queries, permutations, strict=True
        ):
            approx_scores = norms * cosines[inverted_files.footrules(permutation)]
            candidates = np.flatnonzero(
                approx_scores >= np.partition(approx_scores, cutoff_index)[cutoff_index]
            )
            candidates = (
                candidates[ids[candidates] != query_id] if skip_own_key else candidates
            )
            # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
            exact_scores = np.einsum("ij,j->i", vectors[candidates], query)
            top_indices = np.argsort(-exact_scores, kind="stable")[:k]
            top_ids.append(ids[candidates[top_indices]])
            top_scores.append(exact_scores[top_indices])
        result_query_ids = np.repeat(query_ids, list(map(len, top_ids)))
        yield pa.record_batch(
            {
                "query_id": result_query_ids,
                "vec_id": np.concatenate(top_ids),
                "score": np.concatenate(top_scores),
            }
        )


def _select_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    typed_df = rows.select(
        column(key).cast("long").alias("id"),
        column(vector).cast("array<double>").alias("vector"),
    )
    # Spark sorts NaN above infinity, so the upper bound also rejects NaN.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    valid_df = typed_df.dropna().filter(
        (max_abs > 0) & (max_abs < math.inf) & ~F.exists("vector", F.isnull)
    )
    return get_first_per_key(valid_df, ["id"], ["vector"])


def _num_partitions(n_rows: int, rows_per_partition: int) -> int:
    return max(1, math.ceil(n_rows / rows_per_partition))


def _hash_partition_id(n_rows: int, rows_per_partition: int) -> Column:
    return F.pmod(F.xxhash64("id"), _num_partitions(n_rows, rows_per_partition))


def _to_matrix(rows: pa.Table, dimension: int) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimension)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _unpack_array(row: pa.RecordBatch, name: str, dtype: str) -> np.ndarray:
    return Ragged.of_bytes(row[name], dtype).values


def _pack_single_row(ddl: str, partition_id: int, *arrays: np.ndarray) -> pa.Table:
    column_names = [field.split()[0] for field in ddl.split(",")]
    return pa.table(
        [[partition_id], *([array.tobytes()] for array in arrays)], column_names
    )
