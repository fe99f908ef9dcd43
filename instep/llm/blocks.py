"""Connected components of texts with many shared tokens, computed by comparing blocks instead of individual pairs."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from instep.llm.runtime import (
    broadcast_if_small,
    estimate_num_partitions,
    ship_package,
    materialize_and_release_shuffles,
)
from instep.operators.frames import has_rows
from instep.operators.graphs import find_connected_components

# Approximate limits on the number of texts and the number of characters per block.
BLOCK_TEXTS, BLOCK_CHARACTERS = 512, 4 << 20

Verifier = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BlockJoin:
    """A blocked self-join whose candidate pairs are nodes of similar size that share a token.

    Nodes are partitioned into bounded blocks, and each text is shuffled once per block in which it has a candidate.
    Pairs are generated only inside the task that verifies them, once each regardless of how many tokens they share.

    Attributes:
        filed: Each ``node`` with its ``size``, its shared ``tokens``, and their summed frequency (``holders``).
        contents: Each ``node`` with its ``content``.
        max_percent: Maximum size difference between linked nodes, as a percentage of the larger size.
        are_linked: Takes the contents and two arrays of indices into them, and returns whether each pair is linked.
    """

    filed: DataFrame
    contents: DataFrame
    max_percent: int
    are_linked: Verifier

    @classmethod
    def of(
        cls,
        postings: DataFrame,
        contents: DataFrame,
        max_percent: int,
        are_linked: Verifier,
    ) -> "BlockJoin":
        """Build from (``node``, ``size``, ``token``) rows, keeping only shared tokens and their nodes' contents."""
        shared_tokens = materialize_and_release_shuffles(
            postings.groupBy("token").count().filter("count > 1")
        )
        by_node = postings.join(shared_tokens, "token").groupBy("node", "size")
        node_tokens = materialize_and_release_shuffles(
            by_node.agg(
                F.collect_list("token").alias("tokens"), F.sum("count").alias("holders")
            )
        )
        candidate_nodes = broadcast_if_small(
            materialize_and_release_shuffles(node_tokens.select("node"))
        )
        return cls(
            node_tokens,
            materialize_and_release_shuffles(
                contents.join(candidate_nodes, "node", "left_semi").distinct()
            ),
            max_percent,
            are_linked,
        )

    def leaders(self) -> DataFrame:
        """Return each ``node`` with its ``leader``, the smallest node in its component. Leaders have no row.

        The first pass compares each node with its hub, the central node for most of its tokens, which connects most of
        a large cluster in linear time. The second compares all candidates still unconnected, so no link is missed.
        """
        initial_components = find_connected_components(
            self._links(self._filed_with_hubs())
        )
        remaining_edges = self._links(self._contested(initial_components))
        return (
            find_connected_components(initial_components.union(remaining_edges))
            if has_rows(remaining_edges)
            else initial_components
        )

    def _reaches(self, shorter: str, longer: str) -> str:
        return f"100L * {shorter} >= {100 - self.max_percent}L * {longer}"

    def _filed_with_hubs(self) -> DataFrame:
        """Return the nodes with synthetic tokens, each shared only by one node and its hub."""
        postings = self.filed.select(
            "node", "size", "holders", F.explode("tokens").alias("token")
        )
        max_holders = materialize_and_release_shuffles(
            postings.groupBy("token").agg(F.max("holders").alias("holders"))
        )
        hub_candidates = postings.join(max_holders, ["token", "holders"])
        hubs = materialize_and_release_shuffles(
            hub_candidates.groupBy("token").agg(
                F.min(F.struct("node", "size")).alias("hub")
            )
        )
        hub_condition = f"node != hub.node AND {self._reaches('size', 'hub.size')} AND {self._reaches('hub.size', 'size')}"
        hub_counts = (
            postings.join(hubs, "token")
            .filter(hub_condition)
            .groupBy("node", "size", "hub")
            .count()
        )
        pairs = hub_counts.groupBy("node", "size").agg(
            F.expr("max(struct(count, hub)).hub AS hub")
        )
        endpoints = pairs.selectExpr(
            "inline(array(struct(node, size), hub))",
            "xxhash64(node, hub.node) AS token",
        )
        return _collect_node_tokens(endpoints.withColumn("leader", F.col("node")))

    def _contested(self, leaders: DataFrame) -> DataFrame:
        """Return the nodes with only the tokens that occur in more than one component."""
        labeled_nodes = self.filed.join(leaders, "node", "left").withColumn(
            "leader", F.coalesce("leader", "node")
        )
        postings = labeled_nodes.select(
            "node", "size", "leader", F.explode("tokens").alias("token")
        )
        tokens = postings.groupBy("token").agg(
            (F.min("leader") != F.max("leader")).alias("is_contested")
        )
        return _collect_node_tokens(
            postings.join(
                materialize_and_release_shuffles(
                    tokens.filter("is_contested").select("token")
                ),
                "token",
            )
        )

    def _links(self, members: DataFrame) -> DataFrame:
        """Return the leader pairs connected by a verified link between members that share a token."""
        spark = members.sparkSession
        are_linked = self.are_linked
        edges = members.selectExpr("leader AS node", "leader AS other")
        if not has_rows(members):
            return edges

        def verify_block_pair(rows: pa.Table) -> pa.Table:
            return _find_linked_leaders(rows, are_linked)

        ship_package(spark)
        blocked_nodes = materialize_and_release_shuffles(_assign_blocks(members))
        replicated = blocked_nodes.join(
            self._partners(blocked_nodes), ["node", "size"]
        ).join(self.contents, "node")
        replicated = replicated.select(
            "leader",
            "size",
            "tokens",
            "content",
            "block",
            F.explode("partners").alias("partner"),
        )
        replicated = replicated.withColumns(
            {
                "one": F.least("block", "partner"),
                "another": F.greatest("block", "partner"),
            }
        )
        # Small partitions can still be CPU-heavy here, so adaptive query execution must not coalesce them.
        num_partitions = max(
            estimate_num_partitions(self.contents, BLOCK_CHARACTERS),
            4 * spark.sparkContext.defaultParallelism,
        )
        block_pairs = replicated.repartition(num_partitions, "one", "another").groupBy(
            "one", "another"
        )
        return materialize_and_release_shuffles(
            block_pairs.applyInArrow(verify_block_pair, edges.schema)
        )

    def _partners(self, blocked_nodes: DataFrame) -> DataFrame:
        """For each node, find the blocks where a similarly sized node of another component may share a token."""
        postings = blocked_nodes.select(
            "node", "size", "leader", "block", F.explode("tokens").alias("token")
        )
        bounds = (
            "min(leader) lowest",
            "max(leader) highest",
            "min(size) shortest",
            "max(size) longest",
        )
        block_stats = materialize_and_release_shuffles(
            postings.groupBy("token", F.col("block").alias("partner")).agg(
                *map(F.expr, bounds)
            )
        )
        candidates = postings.join(block_stats, "token").filter(
            "leader != lowest OR leader != highest"
        )
        candidates = candidates.filter(
            f"{self._reaches('size', 'shortest')} AND {self._reaches('longest', 'size')}"
        )
        return candidates.groupBy("node", "size").agg(
            F.collect_set("partner").alias("partners")
        )


def _collect_node_tokens(postings: DataFrame) -> DataFrame:
    return materialize_and_release_shuffles(
        postings.groupBy("node", "size", "leader").agg(
            F.collect_list("token").alias("tokens")
        )
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign a ``block`` by size rank. Large components get dedicated blocks, which need no mutual comparison."""
    large_components = (
        members.groupBy("leader").count().filter(F.col("count") > BLOCK_TEXTS // 2)
    )
    members = members.join(
        large_components.selectExpr("leader", "leader AS family"), "leader", "left"
    )
    members = members.withColumn(
        "shelf", F.expr("xxhash64(floor(log2(size + 1)), family)")
    ).drop("family")
    weight = F.sum(F.greatest("size", F.lit(BLOCK_CHARACTERS // BLOCK_TEXTS))).alias(
        "weight"
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("shelf").orderBy("size")
    ) - F.col("weight")
    size_weights = (
        members.groupBy("shelf", "size")
        .agg(weight)
        .withColumn("before", preceding_weight)
    )
    block = F.expr(
        f"xxhash64(shelf, (before + pmod(xxhash64(node), weight)) DIV {BLOCK_CHARACTERS})"
    )
    return members.join(size_weights, ["shelf", "size"]).select(
        "node", "size", "leader", "tokens", block.alias("block")
    )


def _find_linked_leaders(rows: pa.Table, are_linked: Verifier) -> pa.Table:
    """Verify the candidates between two blocks, or within one, and return the distinct linked leader pairs."""
    tokens = rows["tokens"].combine_chunks()
    leaders = rows["leader"].combine_chunks().dictionary_encode()
    blocks = rows["block"].to_numpy()
    components = leaders.indices.to_numpy()
    left, right = sorted(
        (
            np.flatnonzero(blocks == rows[side][0].as_py())
            for side in ("one", "another")
        ),
        key=len,
    )
    candidates = _token_overlap_matrix(tokens.take(left), tokens.take(right)) & (
        components[left, None] != components[right]
    )
    left_idx, right_idx = np.nonzero(
        np.triu(candidates) if rows["one"][0] == rows["another"][0] else candidates
    )
    pairs = np.stack([left[left_idx], right[right_idx]])
    edges = components[pairs[:, are_linked(rows["content"].combine_chunks(), *pairs)]]
    return pa.table(
        [leaders.dictionary.take(endpoints) for endpoints in np.unique(edges, axis=1)],
        ["node", "other"],
    )


def _token_overlap_matrix(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return whether each list in ``left`` shares a token with each in ``right``. Left lists must be non-empty."""
    right_tokens = right.flatten().dictionary_encode()
    right_rows = right.value_parent_indices().to_numpy()
    # One bitset per token, marking the right lists that contain it. The last row is for tokens absent from the right.
    bitsets = np.zeros(
        (len(right_tokens.dictionary) + 1, 8 * (len(right) // 64 + 1)), np.uint8
    )
    np.bitwise_or.at(
        bitsets,
        (right_tokens.indices.to_numpy(), right_rows // 8),
        (1 << right_rows % 8).astype(np.uint8),
    )
    token_idx = (
        pc.index_in(left.flatten(), right_tokens.dictionary).fill_null(-1).to_numpy()
    )
    overlap = np.bitwise_or.reduceat(
        bitsets.view(np.uint64)[token_idx], left.offsets.to_numpy()[:-1]
    )
    return np.unpackbits(
        overlap.view(np.uint8), axis=1, count=len(right), bitorder="little"
    ).view(bool)
