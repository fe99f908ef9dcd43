import pytest
from hypothesis import given
from hypothesis import strategies as st

from instep.errors import ConfigurationError, NotAFeed
from instep.functions.changes import DELETE, INSERT, POSTIMAGE, PREIMAGE
from instep.operators.changes import (
    compact_feed,
    get_live_rows,
    get_live_rows_as_of,
    get_latest_changes,
    get_retracted_values,
)
from instep.operators.frames import create_literal_df
from tests.support import (
    FEED_SCHEMA,
    change,
    hour,
    sort_rows,
    live,
    get_query_plan,
    random_feed,
    collect_sorted,
)

ID = ["id"]


@given(seed=st.integers())
def test_live_rows_match_reference_replay(spark, seed):
    changes = random_feed(seed, keys=20)
    assert collect_sorted(
        get_live_rows(create_literal_df(spark, changes, FEED_SCHEMA), ID), "id", "name"
    ) == live(changes)


def test_insert_is_ordered_after_delete_in_same_commit(space):
    feed_df = space.frame(
        FEED_SCHEMA,
        change(1, "back", INSERT, 2),
        change(1, "old", DELETE, 2),
        change(1, "old", INSERT, 1),
    )
    assert collect_sorted(get_live_rows(feed_df, ID), "name") == [("back",)]


def test_order_by_overrides_commit_order_and_treats_null_as_oldest(space):
    feed_df = space.frame(
        FEED_SCHEMA,
        change(1, "z", INSERT, 1),
        change(1, "a", POSTIMAGE, 2),
        change(1, None, POSTIMAGE, 3),
    )
    assert collect_sorted(get_latest_changes(feed_df, ID, order_by="name"), "name") == [
        ("z",)
    ]


def test_latest_changes_prunes_scan_and_limits_groups_before_single_shuffle(space):
    plan = get_query_plan(
        get_latest_changes(space.land(*random_feed(1)).read(), ID).select("id")
    )
    before_shuffle = plan.partition("Exchange")[2]
    assert "Exchange" not in before_shuffle
    assert "WindowGroupLimit" in before_shuffle
    assert "PushedFilters: [In(_change_type" in before_shuffle
    assert "name#" not in plan


def test_rejects_missing_feed_columns_or_empty_key(space):
    with pytest.raises(NotAFeed, match="_commit_version"):
        get_latest_changes(space.frame(FEED_SCHEMA).drop("_commit_version"), ID)
    with pytest.raises(ConfigurationError):
        get_latest_changes(space.frame(FEED_SCHEMA), [])


def test_as_of_snapshots_include_commits_at_exact_timestamp(space, at_any_size):
    changes = random_feed(2, keys=25)
    timestamps = [hour(9), hour(2), hour(-1)]
    expected = [
        (as_of, *row)
        for as_of in timestamps
        for row in live(row for row in changes if row.time <= as_of)
    ]
    assert collect_sorted(
        get_live_rows_as_of(space.frame(FEED_SCHEMA, *changes), ID, timestamps),
        "as_of",
        "id",
        "name",
    ) == sort_rows(expected)


def test_compaction_shrinks_feed_and_preserves_snapshots_from_cutoff_onward(space):
    feed_df = space.frame(FEED_SCHEMA, *random_feed(3))
    timestamps = [hour(8), hour(11), hour(99)]
    compacted_df = compact_feed(feed_df, ID, before=hour(8))
    assert compacted_df.count() < feed_df.count()
    assert collect_sorted(
        get_live_rows_as_of(compacted_df, ID, timestamps)
    ) == collect_sorted(get_live_rows_as_of(feed_df, ID, timestamps))


def test_retracts_only_values_that_are_no_longer_current(space):
    updated = [
        change(1, "a", PREIMAGE, 1),
        change(1, "b", POSTIMAGE, 1),
        change(1, "b", PREIMAGE, 2),
    ]
    reverted = [
        change(2, "a", PREIMAGE, 1),
        change(2, "b", POSTIMAGE, 1),
        change(2, "a", POSTIMAGE, 2),
    ]
    still_null = [change(3, None, PREIMAGE, 1), change(3, None, POSTIMAGE, 1)]
    feed_df = space.frame(
        FEED_SCHEMA, *updated, *reverted, *still_null, change(4, "alone", PREIMAGE, 1)
    )
    assert collect_sorted(
        get_retracted_values(feed_df, ID, ["name"]), "id", "name"
    ) == [(1, "a"), (4, "alone")]
