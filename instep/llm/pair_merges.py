"""Apply byte-pair encoding (BPE) merges in O(n log n) time for n bytes.

A segment tree over the byte positions stores the rank of merging each active token with the next. Nodes are encoded
as ``rank * width + position``, so the root is the leftmost pair with the lowest rank. A merge updates three leaves:
the removed token, the merged token and its active left neighbour.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from instep.llm.arrays import Ragged

# Strings shorter than _MAX_SHARED_WIDTH are merged in vectorized batches of about _LEAF_BATCH_SIZE leaves.
_MAX_SHARED_WIDTH = 64
_LEAF_BATCH_SIZE = 1 << 16


class RankForest:
    """A batch of segment trees with the same power-of-two width, stored level by level from the leaves up."""

    def __init__(self, ranks: np.ndarray, width: int) -> None:
        self._width = width
        self._levels = [ranks * width + (np.arange(len(ranks)) & width - 1)]
        for _ in range(width.bit_length() - 1):
            self._levels.append(
                np.minimum(self._levels[-1][::2], self._levels[-1][1::2])
            )
        self._least = np.minimum
        if len(ranks) == width > _MAX_SHARED_WIDTH:
            # Wide trees are not batched and only get scalar updates, which are much faster in plain Python.
            self._levels = list(map(memoryview, self._levels))
            self._least = min
        self._roots = self._levels.pop()

    def least(self, trees):
        """Return the minimum rank in each given tree and the leftmost leaf with that rank."""
        rank, position = divmod(self._roots[trees], self._width)
        return rank, trees * self._width + position

    def update(self, leaves, ranks) -> None:
        """Set leaf ranks and propagate them to the roots. Accepts at most one leaf per tree."""
        nodes = leaves
        values = ranks * self._width + (leaves & self._width - 1)
        for level in self._levels:
            level[nodes] = values
            nodes, values = nodes >> 1, self._least(values, level[nodes ^ 1])
        self._roots[nodes] = values


class PairMerger:
    """Merges adjacent tokens while their concatenation is in the vocabulary. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._none = max(ranks.values()) + 1
        self._tokens = pa.array(ranks, pa.large_binary())
        self._ids = np.array(list(ranks.values()), "<u4")
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._joins = {
            ranks[token[:split_index]] * (self._none + 1)
            + ranks[token[split_index:]]: rank
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        }
        self._pairs, self._pair_ranks = pd.Index(self._joins, np.int64), np.array(
            [*self._joins.values(), self._none]
        )

    def merge_all(self, strings: pa.Array) -> pa.Array:
        """Encode each string as little-endian 32-bit token ids. Strings already in the vocabulary skip merging."""
        strings = strings.cast(pa.large_binary())
        vocab_indices = pc.index_in(strings, self._tokens).fill_null(-1).to_numpy()
        row_batches = [np.flatnonzero(vocab_indices >= 0)]
        merged = [
            Ragged(
                self._ids[vocab_indices[row_batches[0]]],
                np.arange(len(row_batches[0]) + 1),
            )
        ]
        # A sentinel leaf at the end of each tree acts as the missing neighbour of both the first and last tokens.
        widths = np.where(
            vocab_indices < 0,
            2 ** np.frexp(pc.binary_length(strings).to_numpy())[1].astype(np.int64),
            0,
        )
        for width in np.unique(widths[widths > 0]).tolist():
            bucket_rows = np.flatnonzero(widths == width)
            is_batched = width <= _MAX_SHARED_WIDTH
            batch_size, merge = (
                (_LEAF_BATCH_SIZE // width, self._merge_in_step)
                if is_batched
                else (1, self._merge_alone)
            )
            for start in range(0, len(bucket_rows), batch_size):
                row_batches.append(bucket_rows[start : start + batch_size])
                batch = Ragged.of_bytes(strings.take(row_batches[-1]))
                ids = np.full((len(batch), width), self._none)
                ids[np.arange(width) < batch.lengths[:, None]] = self._byte_ids[
                    batch.values
                ]
                leaves = np.arange(ids.size).reshape(ids.shape)
                ids = ids.ravel()
                prev_leaf = np.roll(leaves, 1, 1).ravel()
                next_leaf = np.roll(leaves, -1, 1).ravel()
                merge(
                    RankForest(self._joined(ids, ids[next_leaf]), width),
                    np.arange(len(batch)),
                    ids,
                    prev_leaf,
                    next_leaf,
                )
                merged.append(
                    Ragged(ids.astype("<u4"), np.arange(len(batch) + 1) * width).where(
                        ids != self._none
                    )
                )
        return pa.concat_arrays([chunk.as_binaries() for chunk in merged]).take(
            np.argsort(np.concatenate(row_batches))
        )

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(left * (self._none + 1) + right)
        ]

    def _merge_in_step(
        self, forest: RankForest, trees: np.ndarray, *linked_list: np.ndarray
    ) -> None:
        while len(trees):
            ranks, leaves = forest.least(trees)
            can_merge = ranks < self._none
            trees = trees[can_merge]
            self._merge_at(
                forest, leaves[can_merge], ranks[can_merge], linked_list, self._joined
            )

    def _merge_alone(
        self, forest: RankForest, trees: np.ndarray, *linked_list: np.ndarray
    ) -> None:
        def get_pair_rank(left: int, right: int) -> int:
            return self._joins.get(left * (self._none + 1) + right, self._none)

        tree = trees.item()
        linked_list = list(map(memoryview, linked_list))
        rank, leaf = forest.least(tree)
        while rank < self._none:
            self._merge_at(forest, leaf, rank, linked_list, get_pair_rank)
            rank, leaf = forest.least(tree)

    def _merge_at(
        self, forest: RankForest, leaves, ranks, linked_list, get_pair_rank
    ) -> None:
        """Merge the token at each of ``leaves`` (a scalar or an array) with the next active token."""
        ids, prev_leaf, next_leaf = linked_list
        left = prev_leaf[leaves]
        removed = next_leaf[leaves]
        right = next_leaf[removed]
        ids[leaves], ids[removed], next_leaf[leaves], prev_leaf[right] = (
            ranks,
            self._none,
            right,
            leaves,
        )
        forest.update(removed, self._none)
        forest.update(leaves, get_pair_rank(ranks, ids[right]))
        forest.update(left, get_pair_rank(ids[left], ranks))
