import pytest

from instep.operators.diff import (
    find_drifted_keys,
    compute_net_changes,
    compare_range_checksums,
    find_row_drift,
    diff_snapshots,
)
from tests.support import (
    FEED_SCHEMA,
    hour,
    live,
    get_query_plan,
    random_feed,
    collect_sorted,
)

ID, COLUMNS = ["id"], "id int, a string, b string"


@pytest.fixture
def old(space):
    return space.frame(
        COLUMNS,
        (-1, "same", None),
        (10, "x", None),
        (20, "gone", None),
        (40, None, None),
    )


@pytest.fixture
def new(space):
    return space.frame(
        COLUMNS, (-1, "same", None), (10, None, "x"), (30, "new", None), (40, "", None)
    )


def test_snapshot_diff_emits_images_only_for_changed_keys(old, new):
    assert collect_sorted(diff_snapshots(old, new, ID), "id", "_change_type", "a") == [
        (10, "update_postimage", None),
        (10, "update_preimage", "x"),
        (20, "delete", "gone"),
        (30, "insert", "new"),
        (40, "update_postimage", ""),
        (40, "update_preimage", None),
    ]


def test_added_column_changes_only_rows_with_non_null_values(new):
    assert collect_sorted(diff_snapshots(new.drop("b"), new, ID), "id", "b") == [
        (10, None),
        (10, "x"),
    ]


def test_row_drift_lists_changed_columns(old, new):
    expected = [
        (10, "changed", "b,a"),
        (20, "orphan", None),
        (30, "missing", None),
        (40, "changed", "a"),
    ]
    assert collect_sorted(find_row_drift(new, old, ID, ["b", "a"])) == expected


def test_hash_comparison_finds_same_keys_as_row_drift(old, new):
    assert collect_sorted(
        find_drifted_keys(new, old, ID, ["a", "b"])
    ) == collect_sorted(find_row_drift(new, old, ID, ["a", "b"]), "id")


def test_detects_changes_in_array_and_map_columns(old, new):
    nested_exprs = {"pair": "array(a, b)", "named": "map('a', a, 'b', b)"}
    for name, expr in nested_exprs.items():
        before_df, after_df = (
            df.selectExpr("id", f"{expr} AS {name}") for df in (old, new)
        )
        assert collect_sorted(find_drifted_keys(after_df, before_df, ID, [name])) == [
            (10,),
            (20,),
            (30,),
            (40,),
        ]
        assert collect_sorted(
            diff_snapshots(before_df, after_df, ID).select("id").distinct()
        ) == [(10,), (20,), (30,), (40,)]


def test_checksums_detect_value_moved_between_columns(old, new):
    expected = [
        (-1, 1, 1, True),
        (8, 1, 1, False),
        (17, 0, 1, False),
        (26, 1, 0, False),
        (35, 1, 1, False),
    ]
    assert (
        collect_sorted(compare_range_checksums(new, old, "id", ["a", "b"], ranges=5))
        == expected
    )


def test_shuffles_only_partial_checksums_for_fixed_number_of_ranges(spark):
    df = spark.range(10_000).selectExpr("id", "string(id) AS a")
    checksums_df = compare_range_checksums(df, df, "id", ["a"], ranges=7)
    (shuffle_plan,) = get_query_plan(checksums_df).split("Exchange")[1:]
    assert "partial_sum" in shuffle_plan.splitlines()[1]
    assert checksums_df.filter("in_step").count() == 7


def test_checksums_detect_duplicate_rows_present_on_only_one_side(old):
    assert (
        not compare_range_checksums(old.union(old), old.limit(0), "id", ["a"], ranges=5)
        .filter("in_step")
        .count()
    )


def test_applying_net_changes_to_start_state_yields_end_state(space):
    changes = random_feed(4, keys=25)
    state, expected_state = (
        dict(live(row for row in changes if row.time < hour(cutoff)))
        for cutoff in (4, 11)
    )
    for key, change_type, before, after in compute_net_changes(
        space.frame(FEED_SCHEMA, *changes), ID, ["name"], hour(4), hour(11)
    ).collect():
        assert (key not in state) == (change_type == "insert")
        assert state.pop(key, None) == before
        if change_type != "delete":
            state[key] = after
    assert state == expected_state
