"""Test that stream results are independent of change order, batch boundaries and crashes."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest

from instep import DimensionStream, Replica, Versioning
from instep.functions.changes import DELETE, INSERT, POSTIMAGE, PREIMAGE
from instep.sources.logs import EventLog
from instep.streaming.aggregates import count_changes, maintain_totals, refresh_groups
from instep.streaming.monitors import (
    monitor_bursts,
    monitor_change_rates,
    monitor_freshness,
    monitor_parent_pairing,
)
from instep.streaming.state import LatestState, archive_changes
from tests.support import (
    run_with_crashes,
    history,
    hour,
    in_commit_order,
    sort_rows,
    in_parts,
    live,
    get_latest_changes,
    random_feed,
    collect_sorted,
)

ID = ["id"]
FEED_ROWS = random_feed(9, keys=12)
CHANGES = {row for row in FEED_ROWS if row.kind != PREIMAGE}


def deliver_with_crashes(space, job):
    """Write the feed in out-of-order batches, running the job with simulated crashes after each batch."""
    for batch in in_parts(FEED_ROWS):
        run_with_crashes(job, space.land(*batch))


@pytest.mark.parametrize("split", [in_parts, in_commit_order])
def test_dimension_handles_late_changes_and_preserves_surrogate_keys(
    space, split, at_any_size
):
    rule, delivered, surrogate_keys = (
        Versioning(ID, ["name"], delete_if="_change_type = 'delete' OR _deleted"),
        [],
        {},
    )
    for batch in split(FEED_ROWS):
        delivered += batch
        stream_options = {
            "source": space.land(*batch),
            "checkpoint": space.checkpoint,
            "dimension": space.keyed(),
        }
        run_with_crashes(
            DimensionStream(rule=rule, surrogate="sk", **stream_options).run
        )
        rows = space.keyed().read().collect()
        assert sort_rows(row[1:] for row in rows) == history(delivered)
        assert len({row.sk for row in rows}) == len(rows)
        previous_keys, surrogate_keys = surrogate_keys, {
            (row.id, row["__START_AT"]): row.sk for row in rows
        }
        assert all(
            surrogate_keys[version] == previous_keys[version]
            for version in surrogate_keys.keys() & previous_keys.keys()
        )


def test_state_and_totals_reflect_latest_change_per_key(space):
    def job(feed):
        value_columns = ["name"]
        state = LatestState(
            source=feed,
            checkpoint=space.checkpoint,
            table=space.keyed(),
            keys=ID,
            values=value_columns,
        )
        maintain_totals(
            state,
            space.keyed("totals"),
            value_columns,
            count="rows",
            sums={"ids": "id"},
        )

    deliver_with_crashes(space, job)
    states = [
        (key, row.removes, None if row.removes else row.name)
        for key, row in get_latest_changes(FEED_ROWS).items()
    ]
    assert collect_sorted(
        space.keyed().read(), "id", "is_deleted", "name"
    ) == sort_rows(states)
    ids_by_name = {
        name: [key for key, row_name in live(FEED_ROWS) if row_name == name]
        for name in "abc"
    }
    assert collect_sorted(space.keyed("totals").read()) == [
        (name, len(ids), sum(ids)) for name, ids in ids_by_name.items() if ids
    ]


def test_mart_recomputes_groups_that_gain_or_lose_rows(space, at_any_size):
    delivered = []
    for batch in in_commit_order(random_feed(3, keys=5)):
        delivered += batch
        table = Replica(space.keyed(), ID).run(space.land(*batch), space.checkpoint)
        run_with_crashes(
            refresh_groups,
            table,
            f"{space.root}/other",
            space.keyed("mart"),
            ["name"],
            {"top": "max(id)"},
        )
        assert dict(collect_sorted(space.keyed("mart").read())) == {
            name: key for key, name in live(delivered) if name
        }


def test_counters_count_each_delivered_row_exactly_once(space):
    deliver_with_crashes(
        space, lambda feed: count_changes(feed, space.checkpoint, space.keyed(), ID)
    )
    counts = Counter((row.id, row.kind) for row in FEED_ROWS)
    assert collect_sorted(space.keyed().read()) == sort_rows(
        (
            key,
            *(counts[key, change_type] for change_type in (INSERT, POSTIMAGE, DELETE)),
            latest.time,
        )
        for key, latest in get_latest_changes(FEED_ROWS).items()
    )


def test_archive_deduplicates_changes(space):
    archive = EventLog(space.table())
    deliver_with_crashes(
        space,
        lambda feed: archive_changes(
            feed.change_stream(), space.checkpoint, archive, ID, ["name"]
        ),
    )
    assert collect_sorted(
        archive.read(), "id", "name", "change_type", "_commit_version"
    ) == sort_rows(r[:4] for r in CHANGES)


def test_change_rates_count_each_change_once_per_sliding_window(space):
    deliver_with_crashes(
        space,
        lambda feed: monitor_change_rates(
            feed, space.checkpoint, space.keyed(), ID, tenant="id"
        ),
    )
    counts = Counter(
        (row.id, hour(start), DELETE if row.removes else row.kind)
        for row in CHANGES
        for start in range(-24, 24, 6)
        if hour(start) <= row.time < hour(start + 24)
    )
    expected = {
        (
            *key[:2],
            *(
                counts[*key[:2], change_type]
                for change_type in (INSERT, POSTIMAGE, DELETE)
            ),
        )
        for key in counts
    }
    assert collect_sorted(space.keyed().read()) == sorted(expected)


def test_late_commit_shortens_longest_gap(space):
    deliver_with_crashes(
        space,
        lambda feed: monitor_freshness(
            feed, space.checkpoint, space.table(), "id", stale_after=3600
        ),
    )
    statuses = space.table().read().collect()
    latest_time = max(row.time for row in FEED_ROWS)
    assert len(statuses) == 12
    for status in statuses:
        times = sorted({row.time for row in FEED_ROWS if row.id == status.id})
        assert status.commits == len(
            {row.version for row in FEED_ROWS if row.id == status.id}
        )
        assert (
            status.longest_gap_seconds
            == max(
                later - earlier for earlier, later in pairwise(times)
            ).total_seconds()
        )
        assert status.stale == (latest_time - times[-1] > timedelta(hours=1))


def test_late_change_merges_two_bursts(space, at_any_size):
    deliver_with_crashes(
        space, lambda feed: monitor_bursts(feed, space.checkpoint, space.keyed(), ID)
    )
    expected = []
    for key, time in sorted((row.id, row.time) for row in CHANGES):
        if (
            expected
            and expected[-1][0] == key
            and time - expected[-1][2] <= timedelta(hours=1)
        ):
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    assert collect_sorted(space.keyed().read()) == expected


def test_children_match_parents_regardless_of_arrival_order(space, at_any_size):
    parents = random_feed(10, keys=12, size=300)
    for child_batch, parent_batch in zip(
        in_commit_order(FEED_ROWS), in_commit_order(parents)[::-1], strict=True
    ):
        feeds = space.land(*child_batch), space.land(*parent_batch, folder="parents")
        run_with_crashes(
            monitor_parent_pairing, *feeds, space.checkpoint, space.keyed(), ID, ID
        )

    def find_parent_commit_time(child):
        insert_times = [
            row.time for row in parents if row.id == child.id and row.kind == INSERT
        ]
        return min(
            (
                time
                for time in insert_times
                if abs(time - child.time) <= timedelta(hours=1)
            ),
            default=None,
        )

    expected = [
        (row.id, row.version, row.time, find_parent_commit_time(row))
        for row in CHANGES
        if row.kind == INSERT
    ]
    assert collect_sorted(space.keyed().read()) == sort_rows(expected)
