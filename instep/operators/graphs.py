"""Graph algorithms for hierarchies, dependencies and connected components of any depth.

Each algorithm runs iterative joins. Its state has one row per node or edge, never the transitive closure, and is
checkpointed to shared storage after every iteration. Loops run until convergence, with no iteration limit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.operators.frames import has_rows
from instep.operators.joins import lookup
from instep.sources.storage import IterationCheckpointer, materialize

_STEPS_PER_PASS = 4


def trace_ancestry(nodes_df: DataFrame, separator: str | None = None) -> DataFrame:
    """Trace each node to its root, given a DataFrame with the columns ``node`` (unique) and ``parent``.

    Returns ``node``, its root as ``top``, its ``depth`` below the root, and ``missing_parent`` if the root
    references a parent that is not a node. If a separator is given, also returns the ``path`` from the root.
    All derived columns are null for nodes in or below a cycle. Each iteration joins a node's path to that of the
    ancestor it has reached (pointer jumping), so the number of iterations is logarithmic in the maximum depth.
    """
    checkpointer = IterationCheckpointer()
    initial_cols = {
        "top": F.col("node"),
        "depth": F.lit(0),
        "missing_parent": F.when(F.lit(False), F.col("parent")),
    }
    updated_cols = {
        "parent": F.col("above.parent"),
        "top": F.coalesce("above.top", "top"),
        "depth": F.col("depth") + F.coalesce(F.col("above.depth") + 1, F.lit(0)),
        "missing_parent": F.when(F.col("above").isNull(), F.col("parent")).otherwise(
            F.col("above.missing_parent")
        ),
    }
    if separator is not None:
        initial_cols["path"] = F.col("node").cast("string")
        updated_cols["path"] = F.concat_ws(separator, "above.path", "path")

    paths_df = checkpointer.save(
        nodes_df.select("node", "parent").withColumns(initial_cols)
    )
    prev_active_count = None
    while True:
        active_df = paths_df.filter("parent IS NOT NULL")
        active_count = active_df.count()
        # Every iteration resolves at least one acyclic path, so an unchanged count means only cyclic paths remain.
        if active_count in (0, prev_active_count):
            break
        ancestors_df = paths_df.select(
            F.col("node").alias("parent"),
            F.struct("parent", *initial_cols).alias("above"),
        )
        extended_df = lookup(active_df, ancestors_df, ["parent"], ["node"]).withColumns(
            updated_cols
        )
        paths_df = checkpointer.save(
            paths_df.filter("parent IS NULL").unionByName(extended_df.drop("above"))
        )
        prev_active_count = active_count
    return paths_df.select(
        "node",
        *[
            F.when(F.col("parent").isNull(), F.col(name)).alias(name)
            for name in initial_cols
        ],
    )


def compute_subtree_sums(nodes_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum non-null measures over each ``node`` and all its descendants, as defined by ``parent``.

    After iteration k, a node holds the sums of all nodes fewer than 2^k levels below it, and propagates them to
    the ancestor exactly 2^k levels above. Nodes in a cycle are mutually reachable, so they share one subtree.
    """
    checkpointer = IterationCheckpointer()
    base_df = materialize(nodes_df.select("node", "parent", *measures))
    dtypes = dict(base_df.dtypes)
    # ``least`` is the minimum node on a path so far. Once a cycle is fully traversed, it serves as the cycle ID.
    state_df = base_df.withColumn("least", F.col("node"))
    sums = [F.sum(name).cast(dtypes[name]).alias(name) for name in measures]
    updated_sums = {
        name: (F.col(name) + F.zeroifnull(f"below.{name}")).cast(dtypes[name])
        for name in measures
    }
    prev_reached_count = None
    while True:
        active_df = state_df.filter("parent IS NOT NULL")
        ancestors_df = state_df.select(
            F.col("node").alias("parent"),
            F.col("parent").alias("next"),
            F.col("least").alias("loop"),
        )
        descendant_sums_df = active_df.groupBy(F.col("parent").alias("node")).agg(
            F.struct(sums).alias("below")
        )
        state_df = checkpointer.save(
            lookup(state_df.drop("loop"), ancestors_df, ["parent"], ["node"])
            .join(descendant_sums_df, "node", "left")
            .select(
                "node",
                F.col("next").alias("parent"),
                F.least("least", "loop").alias("least"),
                "loop",
                F.col("below").isNotNull().alias("reached"),
                (F.col("loop") < F.col("least")).alias("lowered"),
                *[value.alias(name) for name, value in updated_sums.items()],
            )
        )
        reached_count, lowered_count = state_df.selectExpr(
            "count_if(reached)", "count_if(reached AND lowered)"
        ).first()
        # Fewer nodes are reached as the jump distance grows, until only nodes in cycles remain.
        if not lowered_count and reached_count in (0, prev_reached_count):
            break
        prev_reached_count = reached_count

    if not reached_count:
        return state_df.select("node", *measures)
    cycle_sums_df = (
        base_df.join(state_df.select("node", "loop").dropna(), "node")
        .groupBy("loop")
        .agg(*sums)
    )
    cycle_nodes_df = lookup(
        state_df.filter("reached").select("node", "loop"),
        cycle_sums_df,
        ["loop"],
        ["node"],
    )
    return (
        state_df.filter("NOT reached")
        .select("node", *measures)
        .unionByName(cycle_nodes_df.drop("loop"))
    )


def compute_dependency_levels(dependencies_df: DataFrame) -> DataFrame:
    """Compute topological levels, parents first, for a DataFrame with the columns ``node`` and ``parent``.

    Duplicate edges, self-loops and edges to a parent that is not a node are ignored. Returns
    ``node``, its number of ``parents`` and its ``level``: the length of its longest chain of ancestors,
    which is null in or downstream of a cycle.
    """
    nodes_df = dependencies_df.select("node").distinct()
    declared_edges_df = dependencies_df.filter("node != parent").distinct()
    edges_df = lookup(
        declared_edges_df, nodes_df.toDF("parent"), ["parent"], ["node"], "left_semi"
    ).withColumn("rise", F.lit(1))
    # A zero-weight self-loop carries each node's level from one step to the next.
    edges_df = materialize(
        edges_df.unionByName(
            nodes_df.withColumns({"parent": F.col("node"), "rise": F.lit(0)})
        )
    )
    checkpointer = IterationCheckpointer()

    levels_df = edges_df.groupBy("node").agg(F.max("rise").alias("level"))
    steps = 1
    while True:
        for _ in range(_STEPS_PER_PASS):
            parent_levels_df = levels_df.select(F.col("node").alias("parent"), "level")
            levels_df = (
                lookup(edges_df, parent_levels_df, ["parent"], ["node"], "inner")
                .groupBy("node")
                .agg(
                    F.max(F.col("level") + F.col("rise")).alias("level"),
                    F.sum("rise").cast("int").alias("parents"),
                )
            )
        levels_df = checkpointer.save(levels_df)
        steps = steps + _STEPS_PER_PASS
        # Valid levels are contiguous, so any level still increasing beyond a gap is caused by a cycle.
        if not all(
            levels_df.selectExpr(
                f"count_if(level = {steps - 1})", f"count_if(level = {steps})"
            ).first()
        ):
            return levels_df.select(
                "node",
                "parents",
                F.when(F.col("level") < steps, F.col("level")).alias("level"),
            )


def find_components_by_token(node_tokens_df: DataFrame) -> DataFrame:
    """Find connected components linked by shared tokens, given the columns ``node`` and ``token``.

    Returns each ``node`` and its ``leader``, the minimum node in its component; leaders themselves are omitted.
    Nodes that share a token are linked to that token's minimum node rather than pairwise.
    """
    checkpointer = IterationCheckpointer()
    node_tokens_df = checkpointer.save(node_tokens_df.select("node", "token").dropna())
    tokens_df = node_tokens_df.groupBy("token").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared_df = tokens_df.filter("leader < last")
    return find_connected_components(
        lookup(node_tokens_df, shared_df, ["token"], ["node"], "inner").select(
            "node", "leader"
        ),
        checkpointer,
    )


def find_connected_components(
    pairs_df: DataFrame, checkpointer: IterationCheckpointer | None = None
) -> DataFrame:
    """Find connected components in a two-column edge list, with the same output as ``find_components_by_token``.

    Uses large-star/small-star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    checkpointer = checkpointer or IterationCheckpointer()
    endpoints_df = pairs_df.toDF("a", "b").filter("a != b")
    edges_df = checkpointer.save(
        endpoints_df.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS leader"
        ).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpointer.save(_large_star(edges_df))
        edges_df = checkpointer.save(_small_star(edges_df))
    return edges_df


def _get_min_leaders(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("leader").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its leader's minimum leader, if there is one."""
    joined_df = lookup(
        edges_df,
        _get_min_leaders(edges_df).withColumnRenamed("node", "leader"),
        ["leader"],
        ["node"],
    )
    return joined_df.select("node", F.coalesce("least", "leader").alias("leader"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other leaders to its minimum leader."""
    joined_df = lookup(
        edges_df, _get_min_leaders(edges_df), ["node"], ["leader"], "inner"
    )
    source_node = F.when(F.col("leader") == F.col("least"), F.col("node")).otherwise(
        F.col("leader")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("leader")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a leader appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, leader, false) AS (node, follows)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("bool_or(follows) AND count(*) > 1 AS tangled")
    )
    return not has_rows(nodes_df.filter("tangled"))
