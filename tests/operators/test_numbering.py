from instep.operators.numbering import with_sequential_id, fill_surrogate_keys
from tests.support import configured, collect_sorted


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr("id", "IF(id < 100, id + 1, NULL) AS number")
    first_run, second_run = (
        collect_sorted(
            fill_surrogate_keys(df.repartition(num_partitions), "number", ["id"], 100)
        )
        for num_partitions in (2, 7)
    )
    surrogate_keys = [key for _, key in first_run]
    assert first_run == second_run
    assert surrogate_keys[:100] == list(range(1, 101))
    assert len(set(surrogate_keys)) == 500
    assert min(surrogate_keys[100:]) > 100


def test_sequential_ids_are_contiguous_across_partitions(spark):
    df = spark.range(1000).selectExpr("id * 7 % 1000 AS place")
    with configured(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 9}
    ):
        assert collect_sorted(with_sequential_id(df, "number", ["place"])) == [
            (position, position + 1) for position in range(1000)
        ]
