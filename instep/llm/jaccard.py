"""Exact Jaccard self-join on document word shingles, using grouped prefix filtering.

With shingles sorted by ascending document frequency, two sets that meet the similarity threshold must share a shingle
in their prefixes. Documents with the same prefix and size form a group. Group pairs are pruned by size and positional
filters, then expanded and verified (Bouros et al., "Spatio-Textual Similarity Joins", 2012).

Most documents have only unique shingles in their prefix and therefore no candidates. A prefilter finds them by sampling
a fixed range of the hash space, so their shingle sets are never materialized. It only prunes documents that cannot
match and introduces no false negatives. Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.errors import ConfigurationError
from instep.functions.columns import column, quote_identifier
from instep.llm.arrays import Ragged, run_start_mask, window_hashes
from instep.llm.linking import GroupedJoin, assign_groups, with_components
from instep.llm.runtime import (
    broadcast_if_small,
    make_batched_udf,
    estimate_num_partitions,
    iter_batch_slices,
    ship_package,
    materialize_and_release_shuffles,
    unique_column_name,
    sanitize_text_column,
)
from instep.llm.words import Words
from instep.operators.frames import get_first_per_key, has_rows
from instep.sources.storage import IterationCheckpointer

# Bytes of stored text per bucket. Each bucket's shingles are counted in one task.
_BYTES_PER_BUCKET = 16 << 20

# Sentinel holder ID for a shingle already known to occur in multiple sets.
_MULTIPLE_HOLDERS = 0

# Shingle stats contain one row per document, plus one row per shingle bucket for each batch slice.
_SHINGLE_STATS_SCHEMA = "id long, digest binary, holder long, n_shingles long, alone long, bucket int, marks binary, holders binary"
_SHINGLE_STATS_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text shorter than ``width`` words is one shingle.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ConfigurationError(
                "Shingles need at least one word, and a similarity from 1 to 100 percent"
            )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        shingles = window_hashes(
            Ragged(words.hashes()[words.codes.values], words.codes.offsets), self.width
        )
        for row in shingles:
            row.sort()
        is_first = run_start_mask(shingles.values)
        is_first[shingles.offsets[:-1][shingles.lengths > 0]] = True
        return shingles.where(is_first)

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return ``sets`` as Arrow lists of signed 64-bit integers."""
        shingle_sets = self.sets(texts)
        return Ragged(
            shingle_sets.values.view(np.int64), shingle_sets.offsets
        ).as_lists()

    def reached(self, overlap: str, left_size: str, right_size: str) -> str:
        """Build a SQL predicate that checks whether two sets with this overlap meet the similarity threshold."""
        return f"{100 + self.percent}L * {overlap} >= {self.percent}L * ({left_size} + {right_size})"


class JaccardJoin:
    """Similarity self-join on full texts of any length. The constructor reads the input eagerly.

    Null texts and texts without words have empty shingle sets and never match; neither do rows with null keys.
    The threshold is inclusive. Keys must be integers. Duplicate rows count as additional copies, and different texts
    that share a key may be connected through it. Other columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        key: str = "doc_id",
        text: str = "text",
    ) -> None:
        ship_package(docs.sparkSession)
        self._key, self._similarity = key, similarity
        texts = docs.select(
            column(key).cast("long").alias("id"),
            sanitize_text_column(text).alias("text"),
        )
        self._docs = self._screened(
            texts, estimate_num_partitions(docs, _BYTES_PER_BUCKET)
        )
        # Collapse documents with identical shingle sets into a single node.
        by_digest = self._docs.filter("n_shingles > 0 AND id IS NOT NULL").groupBy(
            "digest"
        )
        nodes = by_digest.agg(
            F.expr("min(id) node"),
            F.expr("bool_and(may_link) may_link"),
            F.expr("count(*) copies"),
        )
        self._nodes = materialize_and_release_shuffles(
            nodes.filter("may_link OR copies > 1")
        )
        self._join = self._prefix_join(texts)

    def components(self) -> DataFrame:
        """Return each row's key, ``n_shingles`` and ``component_id``, the minimum key in its connected component."""
        labels = materialize_and_release_shuffles(
            with_components(self._nodes.select("digest", "node"), self._join.leaders())
        )
        return self._labelled(labels, "component_id")

    def classes(self) -> DataFrame:
        """Return each row's key, ``n_shingles`` and ``class_id``, the minimum key with an identical shingle set."""
        return self._labelled(
            self._nodes.selectExpr("digest", "node AS class_id"), "class_id"
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of ``classes``, with ``class_id`` less than ``other_class_id``."""
        return self._join.links().toDF("class_id", "other_class_id")

    def _labelled(self, labels: DataFrame, label_col: str) -> DataFrame:
        label = F.when(F.col("id").isNotNull(), F.coalesce(label_col, "id")).alias(
            label_col
        )
        return self._docs.join(labels, "digest", "left").select(
            F.col("id").alias(self._key), "n_shingles", label
        )

    def _screened(self, texts: DataFrame, buckets: int) -> DataFrame:
        """Compute each document's digest, size and ``may_link``, which is false if too many shingles are unique."""
        checkpointer = IterationCheckpointer()
        stats = checkpointer.save(
            texts.mapInArrow(
                partial(_compute_shingle_stats, self._similarity, buckets),
                _SHINGLE_STATS_SCHEMA,
            )
        )
        fingerprints = stats.filter("bucket IS NOT NULL").select(
            "bucket", "marks", "holders"
        )
        matched_holders = fingerprints.repartitionById(buckets, "bucket").mapInArrow(
            partial(_find_shared_shingles, buckets), "bucket int, holders binary"
        )
        match_counts = matched_holders.repartitionById(buckets, "bucket").mapInArrow(
            _counted, "holder long, met long"
        )
        docs = stats.filter("bucket IS NULL").join(
            materialize_and_release_shuffles(match_counts), "holder", "left"
        )
        max_overlap = "n_shingles - alone + zeroifnull(met)"
        may_link = f"100 * ({max_overlap}) >= {self._similarity.percent} * n_shingles AS may_link"
        return checkpointer.save(
            docs.selectExpr("id", "digest", "n_shingles", may_link)
        )

    def _prefix_join(self, texts: DataFrame) -> GroupedJoin:
        similarity = self._similarity
        candidate_ids = broadcast_if_small(
            materialize_and_release_shuffles(
                self._nodes.filter("may_link").selectExpr("node AS id")
            )
        )
        shingles_udf = make_batched_udf(
            texts.sparkSession, similarity.shingles, "array<long>"
        )
        candidate_texts = texts.join(candidate_ids, "id", "left_semi").distinct()
        shingle_sets = materialize_and_release_shuffles(
            candidate_texts.select(
                F.col("id").alias("node"), shingles_udf("text").alias("content")
            )
        )

        postings = shingle_sets.selectExpr(
            "node", "size(content) AS size", "content"
        ).selectExpr("node", "size", "explode(content) AS token")
        token_counts = materialize_and_release_shuffles(
            postings.groupBy("token").count().filter("count > 1")
        )
        tokens_by_frequency = F.expr(
            "sort_array(collect_list(struct(count, token))).token AS shared"
        )
        sorted_sets = (
            postings.join(token_counts, "token")
            .repartition("node")
            .groupBy("node", "size")
            .agg(tokens_by_frequency)
        )
        # Shingles unique to a set sort first in its prefix. Only their count is needed.
        shared_prefix_length = (
            f"size(shared) - (size * {similarity.percent}L + 99) DIV 100 + 1"
        )
        prefixes = sorted_sets.filter(f"{shared_prefix_length} > 0").selectExpr(
            "node",
            "size",
            "size - size(shared) AS skipped",
            f"slice(shared, 1, int({shared_prefix_length})) AS tokens",
        )
        return GroupedJoin(
            filed=assign_groups(prefixes),
            contents=shingle_sets,
            may_link=similarity.reached(
                "least(a.size - a.position, b.size - b.position)", "a.size", "b.size"
            ),
            is_link=F.expr(
                similarity.reached("size(array_intersect(a, b))", "size(a)", "size(b)")
            ),
        )


def deduplicate_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove near-duplicates, keeping one unchanged row with the minimum key per ``JaccardJoin`` component.

    Rows that cannot match because they have no words or a null key are always kept.
    """
    id_col = unique_column_name(docs, "id")
    components = (
        JaccardJoin(docs, similarity, key, text)
        .components()
        .toDF(id_col, "n_shingles", "component_id")
    )
    duplicate_flags = components.filter("n_shingles > 0").dropna().groupBy(id_col)
    duplicate_flags = duplicate_flags.agg(
        F.expr(f"min(component_id) < {id_col} AS follows"),
        F.expr("count(*) > 1 AS repeats"),
    )
    flagged_keys = materialize_and_release_shuffles(
        duplicate_flags.filter("follows OR repeats")
    )
    join_condition = column(key) == F.col(id_col)
    unflagged_docs = docs.join(
        broadcast_if_small(flagged_keys), join_condition, "left_anti"
    )
    repeated_keys = flagged_keys.filter("NOT follows")
    if not has_rows(repeated_keys):
        return unflagged_docs
    return unflagged_docs.union(
        get_first_per_key(
            docs.join(repeated_keys, join_condition, "left_semi"),
            [key],
            [quote_identifier(text)],
        )
    )


def _compute_shingle_stats(
    similarity: SimilarityConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-document stats and bucketed fingerprints of sampled shingles, deduplicated within each batch slice."""
    # Sample 1.5 times the prefix length, which is enough to prune most documents.
    sample_threshold = np.uint64(
        min(2**64 - 1, 2**64 * 3 * (100 - similarity.percent) // 200)
    )
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            shingle_sets = similarity.sets(batch["text"][batch_slice])
            digests = pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
            holder_ids = Ragged.of_bytes(digests, "<i8").values[::2].copy()
            _, first_indices, inverse = np.unique(
                holder_ids, return_index=True, return_inverse=True
            )
            is_first = np.repeat(
                first_indices[inverse] == np.arange(len(shingle_sets)),
                shingle_sets.lengths,
            )
            sample = shingle_sets.where(
                (shingle_sets.values < sample_threshold) & is_first
            )

            order = np.argsort(sample.values)
            shingles = sample.values[order]
            doc_indices = sample.owners[order]
            run_starts = np.flatnonzero(run_start_mask(shingles))
            shingles = shingles[run_starts]
            doc_indices = doc_indices[run_starts]
            is_unique = np.diff(run_starts, append=len(order)) == 1
            unique_counts = np.bincount(
                doc_indices[is_unique], minlength=len(shingle_sets)
            )[first_indices[inverse]]
            yield _build_shingle_stats_batch(
                id=batch["id"][batch_slice],
                digest=digests,
                holder=holder_ids,
                n_shingles=shingle_sets.lengths,
                alone=unique_counts,
            )
            # Sort by document within each bucket so the holder IDs compress well.
            bucket_ids = ((shingles >> 32) % buckets).astype(np.int64)
            order = np.argsort(bucket_ids * len(shingle_sets) + doc_indices)
            nonempty_buckets, lengths = np.unique(bucket_ids, return_counts=True)
            yield _build_shingle_stats_batch(
                bucket=nonempty_buckets,
                marks=Ragged.of_lengths(
                    shingles[order].astype("<u4"), lengths
                ).as_binaries(),
                holders=Ragged.of_lengths(
                    np.where(is_unique, holder_ids[doc_indices], _MULTIPLE_HOLDERS)[
                        order
                    ],
                    lengths,
                ).as_binaries(),
            )


def _build_shingle_stats_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    schema = pa.schema(
        [
            (name, _SHINGLE_STATS_TYPES[type_name])
            for name, type_name in map(str.split, _SHINGLE_STATS_SCHEMA.split(","))
        ]
    )
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in schema.names}
    ).cast(schema)


def _find_shared_shingles(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find one bucket's fingerprints with multiple holders and yield the holder IDs, rebucketed for counting.

    Hash collisions and sets that occur in multiple batch slices can only cause overcounting, which is safe.
    """
    if batches := list(batches):
        fingerprints = _unpack_binary_column(batches, "marks", "<u4")
        holder_ids = _unpack_binary_column(batches, "holders", "<i8")
        order = np.argsort(fingerprints)
        runs = Ragged(
            holder_ids[order],
            np.append(np.flatnonzero(run_start_mask(fingerprints[order])), len(order)),
        )
        is_shared = (
            runs.sum(
                runs.values != np.repeat(runs.values[runs.offsets[:-1]], runs.lengths)
            )
            > 0
        )
        matched_ids = runs.values[np.repeat(is_shared, runs.lengths)]
        nonempty_buckets, lengths = np.unique(matched_ids % buckets, return_counts=True)
        packed_ids = Ragged.of_lengths(
            matched_ids[np.lexsort([matched_ids, matched_ids % buckets])], lengths
        ).as_binaries()
        yield pa.record_batch(
            {"bucket": nonempty_buckets.astype(np.int32), "holders": packed_ids}
        )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield pa.record_batch(
            [
                *np.unique(
                    _unpack_binary_column(batches, "holders", "<i8"), return_counts=True
                )
            ],
            ["holder", "met"],
        )


def _unpack_binary_column(
    batches: list[pa.RecordBatch], name: str, dtype: str
) -> np.ndarray:
    return np.concatenate(
        [Ragged.of_bytes(batch[name], dtype).values for batch in batches]
    )
