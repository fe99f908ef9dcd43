"""Generate candidate document pairs from an inverted token index, verify them and compute connected components."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.llm.runtime import materialize_and_release_shuffles
from instep.operators.frames import has_rows
from instep.operators.graphs import find_connected_components

_INDEX_COLUMNS = ("group", "size", "skipped", "tokens")


@dataclass(frozen=True)
class GroupedJoin:
    """A self-join that prunes group pairs before expanding them into node pairs for verification.

    DataFrames are materialized before joins on potentially skewed keys so that AQE can split the skewed partitions.

    Attributes:
        filed: Each ``node`` with its ``size``, its index ``tokens``, the number of tokens ``skipped`` before those,
            and a ``group`` ID shared by nodes with the same values for all three. See ``assign_groups``.
        contents: Each ``node`` with its ``content``.
        may_link: SQL predicate on two groups ``a`` and ``b``, each with its ``size`` and the ``position`` of a shared
            token. It must hold for at least one shared token of every matching node pair.
        is_link: Predicate that checks whether two nodes with contents ``a`` and ``b`` match.
    """

    filed: DataFrame
    contents: DataFrame
    may_link: str
    is_link: Column

    def links(self) -> DataFrame:
        """Return all matching pairs with ``node`` < ``other``. Unlike ``leaders``, the output size may be quadratic."""
        postings = _build_postings(self.filed.select(*_INDEX_COLUMNS).distinct())
        candidates = (
            _build_join_side(postings, "a")
            .join(_build_join_side(postings, "b"), "token")
            .filter(self.may_link)
        )
        group_pairs = candidates.filter("a.group <= b.group").selectExpr(
            "a.group AS one", "b.group AS another"
        )
        return self._verified(
            _expand_group_pairs(group_pairs, self.filed.select("group", "node"))
        )

    def leaders(self) -> DataFrame:
        """Map each ``node`` to its ``leader``, the minimum node in its component. Leaders themselves are omitted.

        The first pass compares every node with the hub (most central node) of each of its tokens, which connects most
        of a large cluster at linear cost. The second pass compares all candidate pairs that are still unconnected, so
        the components are exactly those of ``links``.
        """
        initial_components = find_connected_components(
            materialize_and_release_shuffles(self._verified(self._pairs_with_hubs()))
        )
        labelled_nodes = self.filed.join(initial_components, "node", "left").withColumn(
            "leader", F.coalesce("leader", "node")
        )
        labelled_nodes = materialize_and_release_shuffles(
            labelled_nodes.withColumn("group", F.struct("group", "leader"))
        )
        remaining_edges = materialize_and_release_shuffles(
            self._verified(
                _expand_group_pairs(
                    self._unconnected_groups(labelled_nodes),
                    labelled_nodes.select("group", "node"),
                )
            )
        )
        return (
            find_connected_components(initial_components.union(remaining_edges))
            if has_rows(remaining_edges)
            else initial_components
        )

    def _pairs_with_hubs(self) -> DataFrame:
        postings = _build_postings(
            materialize_and_release_shuffles(
                self.filed.groupBy(*_INDEX_COLUMNS).agg(F.min("node").alias("first"))
            )
        )
        hubs = materialize_and_release_shuffles(
            postings.groupBy("token").agg(
                F.min(F.struct("position", "first", "size")).alias("b")
            )
        )
        candidates = (
            _build_join_side(postings, "a")
            .join(hubs, "token")
            .filter(self.may_link)
            .selectExpr("a.group", "b.first AS other")
        )
        return self.filed.select("group", "node").join(
            materialize_and_release_shuffles(candidates.distinct()), "group"
        )

    def _unconnected_groups(self, labelled_nodes: DataFrame) -> DataFrame:
        """Return candidate group pairs across components, avoiding a self-join of each token's largest component."""
        postings = _build_postings(labelled_nodes.select(*_INDEX_COLUMNS).distinct())
        component_counts = postings.groupBy("token", "group.leader").count()
        largest_component = F.expr(
            "IF(count(*) > 1, max(struct(count, leader)).leader, NULL) AS major"
        )
        shared_postings = materialize_and_release_shuffles(
            postings.join(
                materialize_and_release_shuffles(
                    component_counts.groupBy("token").agg(largest_component).dropna()
                ),
                "token",
            )
        )
        minority_postings = shared_postings.filter("group.leader != major")
        pairs = (
            _build_join_side(shared_postings, "a")
            .join(_build_join_side(minority_postings, "b"), "token")
            .filter(self.may_link)
        )
        cross_component_pairs = pairs.filter(
            "a.group.leader = a.major OR a.group.leader < b.group.leader"
        )
        return cross_component_pairs.selectExpr("a.group AS one", "b.group AS another")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        ordered_pairs = pairs.filter("node != other").selectExpr(
            "least(node, other) node", "greatest(node, other) other"
        )
        candidates = materialize_and_release_shuffles(ordered_pairs.distinct())
        if not has_rows(candidates):
            return candidates
        contents = self.contents.select("node", "content")
        pairs_with_content = candidates.join(contents.toDF("node", "a"), "node").join(
            contents.toDF("other", "b"), "other"
        )
        return pairs_with_content.filter(self.is_link).select("node", "other")


def assign_groups(nodes: DataFrame) -> DataFrame:
    """Assign each node a ``group`` by hashing its ``size``, ``skipped`` and ``tokens``, and materialize the result."""
    return materialize_and_release_shuffles(
        nodes.select(
            "node", F.xxhash64(*_INDEX_COLUMNS[1:]).alias("group"), *_INDEX_COLUMNS[1:]
        )
    )


def with_components(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace the ``node`` column with each node's ``component_id``."""
    joined = members.join(leaders, "node", "left")
    return joined.withColumn("component_id", F.coalesce("leader", "node")).drop(
        "leader", "node"
    )


def _build_postings(groups: DataFrame) -> DataFrame:
    exploded = groups.select(
        "*", F.posexplode("tokens").alias("position", "token")
    ).drop("tokens")
    return exploded.withColumn("position", F.col("position") + F.col("skipped")).drop(
        "skipped"
    )


def _build_join_side(postings: DataFrame, alias: str) -> DataFrame:
    return postings.select(
        "token", F.struct(postings.drop("token").columns).alias(alias)
    )


def _expand_group_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    distinct_pairs = materialize_and_release_shuffles(pairs.distinct())
    return distinct_pairs.join(members.toDF("one", "node"), "one").join(
        members.toDF("another", "other"), "another"
    )
