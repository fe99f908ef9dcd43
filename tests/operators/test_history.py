import pytest
from pyspark.sql import functions as F

from instep.functions.changes import DELETE, INSERT, POSTIMAGE, PREIMAGE
from instep.operators import history as histories
from instep.operators.history import (
    Versioning,
    build_numbered_versions,
    overlap_join,
    build_tracked_versions,
    build_versions,
)
from tests.support import (
    FEED_SCHEMA,
    change,
    history,
    hour,
    sort_rows,
    get_query_plan,
    random_feed,
    collect_sorted,
)

RULE = Versioning(["id"], ["name"], delete_if="_change_type = 'delete' OR _deleted")


def test_delete_closes_version_and_late_arriving_change_splits_version(space):
    feed_df = space.frame(
        FEED_SCHEMA,
        change(1, "first", INSERT, 1),
        change(1, "first", PREIMAGE, 3),
        change(1, "third", POSTIMAGE, 3, flag=True),
        change(1, "third", DELETE, 4),
        change(1, "back", INSERT, 6),
        change(2, "never", DELETE, 2),
        change(1, "late", POSTIMAGE, 2),
    )
    assert collect_sorted(
        build_versions(feed_df, Versioning(["id"], excluded=["_deleted"]))
    ) == [
        (1, "back", hour(6), None),
        (1, "first", hour(1), hour(2)),
        (1, "late", hour(2), hour(3)),
        (1, "third", hour(3), hour(4)),
    ]


def test_versions_are_numbered_in_time_order(space, at_any_size):
    changes = random_feed(1, keys=25)
    reference_versions = history(changes)
    expected = [
        (
            key,
            name,
            start,
            end,
            sum(other[0] == key and other[2] <= start for other in reference_versions),
            end is None,
        )
        for key, name, start, end in reference_versions
    ]
    assert (
        collect_sorted(
            build_numbered_versions(space.frame(FEED_SCHEMA, *changes), RULE)
        )
        == expected
    )


def test_history_without_hot_keys_uses_one_shuffle(space):
    assert (
        get_query_plan(
            build_numbered_versions(space.frame(FEED_SCHEMA, *random_feed(1)), RULE)
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("untracked", [[], ["note"]])
def test_only_tracked_columns_create_versions_and_untracked_use_latest_value(
    space, untracked
):
    events = [
        ("a", INSERT),
        ("a", POSTIMAGE),
        (None, POSTIMAGE),
        (None, DELETE),
        (None, INSERT),
        (None, DELETE),
    ]
    feed_df = space.frame(
        FEED_SCHEMA,
        *[change(1, *event, version) for version, event in enumerate(events)],
    )
    annotated_df = feed_df.withColumn("note", F.col("_commit_version"))
    latest_values = [4] * len(untracked)
    assert collect_sorted(
        build_tracked_versions(
            annotated_df, Versioning(["id"], ["name", *untracked]), ["name"]
        )
    ) == [
        (1, None, *latest_values, hour(2), hour(3)),
        (1, None, *latest_values, hour(4), hour(5)),
        (1, "a", *latest_values, hour(0), hour(2)),
    ]


@pytest.mark.parametrize("block", [3, 256], ids=["many_blocks", "one_block"])
def test_overlap_join_matches_brute_force(space, monkeypatch, block, at_any_size):
    monkeypatch.setattr(histories, "VERSIONS_PER_BLOCK", block)
    children = history(random_feed(2, keys=12))
    parents = [
        ("abz"[key], title, start, end)
        for key, title, start, end in history(random_feed(3, keys=3))
    ]
    pairs = [
        (
            key,
            name,
            title,
            max(start, parent_start),
            min(filter(None, [end, parent_end]), default=None),
        )
        for key, name, start, end in children
        for parent_key, title, parent_start, parent_end in parents
        if parent_key == name
    ]
    interval_schema = "__START_AT timestamp_ntz, __END_AT timestamp_ntz"
    joined_df = overlap_join(
        space.frame(f"id int, name string, {interval_schema}", *children),
        ["id"],
        space.frame(f"name string, title string, {interval_schema}", *parents),
        ["name"],
    )
    assert collect_sorted(joined_df) == sort_rows(
        pair for pair in pairs if pair[4] is None or pair[3] < pair[4]
    )
