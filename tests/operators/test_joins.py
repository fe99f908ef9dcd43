import pytest
from pyspark.sql import functions as F

from instep.operators import joins, skew
from instep.operators.joins import key_filter, lookup
from instep.operators.skew import HotKeys
from tests.support import NO_BROADCASTS, configured, get_query_plan, collect_sorted


@pytest.fixture
def children(space):
    parent_ids = [1] * 20 + [2] * 9 + [None] * 9 + [8] * 9 + [3, 4, 9]
    return space.frame("id int, parent int", *enumerate(parent_ids))


@pytest.fixture
def parents(space):
    return space.frame(
        "parent int, name string",
        (1, "a"),
        (2, "b"),
        (2, "twin"),
        (3, None),
        (None, "null"),
        (7, "x"),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(children, parents, how, as_if_large):
    salted_df = lookup(children, parents, ["parent"], ["id"], how)
    assert joins.SALT in get_query_plan(salted_df)
    assert collect_sorted(salted_df) == collect_sorted(
        children.join(parents, ["parent"], how)
    )


def test_join_result_is_independent_of_hot_key_selection(
    children, parents, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    expected = collect_sorted(children.join(parents, ["parent"], "left"))
    for skew_sample_df in (children, children.withColumn("parent", F.lit(3))):
        assert (
            collect_sorted(
                lookup(children, parents, ["parent"], ["id"], like=skew_sample_df)
            )
            == expected
        )
    bigint_parents_df = parents.withColumn("parent", F.col("parent").cast("long"))
    assert (
        collect_sorted(lookup(children, bigint_parents_df, ["parent"], ["id"]))
        == expected
    )
    assert joins.SALT in get_query_plan(
        lookup(children, bigint_parents_df, ["parent"], ["id"])
    )


def test_small_lookup_table_is_broadcast_without_salting(
    children, parents, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    plan = get_query_plan(lookup(children, parents, ["parent"], ["id"]))
    assert "BroadcastHashJoin" in plan
    assert joins.SALT not in plan


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(1_500_000).selectExpr(
        "id", "IF(id < 500000, 0, id DIV 50) AS parent"
    )
    fixed_partitions_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    with configured(spark, NO_BROADCASTS | fixed_partitions_conf):
        assert [
            len(keys) for keys in HotKeys.of(skewed_df, ["parent"]).by_lanes.values()
        ] == [1]
        joined_df = lookup(
            skewed_df, spark.range(30_000).toDF("parent"), ["parent"], ["id"], "inner"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 1_500_000
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 16


def test_hot_key_threshold_scales_with_total_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    with configured(spark, NO_BROADCASTS):
        small_df, large_df = (
            spark.range(size).selectExpr("IF(id < 50, 0, id) AS parent")
            for size in (100, 10_000)
        )
        assert HotKeys.of(small_df, ["parent"])
        assert not HotKeys.of(large_df, ["parent"])


def test_case_insensitive_keys_are_not_salted_or_prefiltered(space, as_if_large):
    collated_columns = {"name": F.collate("name", "UTF8_LCASE")}
    children_df = space.frame(
        "id int, name string", *[(key, "a") for key in range(9)]
    ).withColumns(collated_columns)
    parents_df = space.frame("name string", ("A",)).withColumns(collated_columns)
    assert (
        lookup(children_df, parents_df, ["name"], ["id"], "inner").count()
        == key_filter(parents_df, ["name"])(children_df).count()
        == 9
    )


def test_key_filter_keeps_all_matches_and_pushes_down_range_predicate(space):
    large_df = space.land(*[(key,) for key in range(10)], columns="id bigint").read()
    filtered_df = key_filter(space.frame("id bigint", (3,), (5,), (None,)), ["id"])(
        large_df
    )
    assert "GreaterThanOrEqual(id,3), LessThanOrEqual(id,5)" in get_query_plan(
        filtered_df
    )
    assert collect_sorted(filtered_df) == [(3,), (5,)]


def test_key_filter_uses_only_range_predicate_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    filtered_df = key_filter(spark.range(2, 7, 2), ["id"])(spark.range(9))
    assert "Broadcast" not in get_query_plan(filtered_df)
    assert collect_sorted(filtered_df) == collect_sorted(spark.range(2, 7))


def test_key_filter_is_noop_when_key_types_differ(space):
    large_df = space.frame("id string", ("03",), ("4",))
    assert key_filter(space.frame("id bigint", (3,)), ["id"])(large_df) is large_df
