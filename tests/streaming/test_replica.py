from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from instep import ConfigurationError, Connector, NotAFeed, RawTable, Replica
from instep.functions.changes import DELETE, INSERT, POSTIMAGE
from instep.streaming.recovery import FORMAT_ERRORS, MISSING_FEED, NO_RECOVERY, RESYNC
from tests.support import (
    FEED_SCHEMA,
    change,
    run_with_crashes,
    hour,
    in_commit_order,
    live,
    random_feed,
    collect_sorted,
)

SNAPSHOT_SCHEMA = "id bigint, name string, _deleted boolean"


@pytest.fixture
def replica(space):
    return Replica(space.keyed(), ["id"])


@pytest.fixture
def three_rows(space, replica):
    replica.follow(
        RawTable(space.land(*[change(key, "old", INSERT, 0) for key in (1, 2, 3)])),
        space.checkpoint,
    )


def test_replica_matches_full_replay_after_each_batch_despite_crashes(
    space, replica, at_any_size
):
    delivered = []
    for batch in in_commit_order(random_feed(1, keys=20)):
        delivered += batch
        feed = space.land(*batch)
        run_with_crashes(replica.run, feed, space.checkpoint)
        assert collect_sorted(replica.table.read(), "id", "name") == live(delivered)
    assert replica.run(feed, space.checkpoint).version == 3


def test_schema_is_derived_from_source_with_key_columns_first(space):
    source_schema = "`Full Name` string, Owner int, GUID string, gone tinyint, seen int"
    feed_schema = f"{source_schema}, _change_type string, _commit_version bigint, _commit_timestamp timestamp_ntz"
    feed = space.land(("Ana", 7, "g", 0, 1, INSERT, 0, hour(0)), columns=feed_schema)
    replica = Replica(
        space.keyed(),
        ["GUID"],
        ["owner", "absent"],
        "guid_cloud",
        connector=Connector("gone", "seen"),
    )
    (row,) = replica.run(feed, space.checkpoint).read().collect()
    assert list(row.asDict()) == [
        "guid_cloud",
        "guid",
        "owner",
        "full name",
        "_operation",
        "_bronzeUpdateDate",
    ]
    assert None not in tuple(row)


def test_only_hard_deletes_remove_rows_when_soft_deletes_are_disabled(space, replica):
    feed = space.land(
        change(1, "a", POSTIMAGE, 1, flag=True),
        change(2, "b", INSERT, 1),
        change(2, "b", DELETE, 2),
    )
    table = replace(replica, soft_deletes=False).run(feed, space.checkpoint)
    assert collect_sorted(table.read(), "id", "_operation") == [(1, POSTIMAGE)]


def test_new_source_column_is_added_without_reload(space, replica):
    replica.run(space.land(change(1, "a", INSERT, 0)), space.checkpoint)
    replica.run(
        space.land((*change(2, "b", INSERT, 1), 5), columns=f"{FEED_SCHEMA}, size int"),
        space.checkpoint,
    )
    assert collect_sorted(replica.table.read(), "id", "size") == [(1, None), (2, 5)]
    assert replica.table.feed().read().count() == 2


def test_rejects_missing_change_feed_columns_and_empty_keys(space, replica):
    with pytest.raises(NotAFeed):
        replica.run(
            space.land((1, "a", False), columns=SNAPSHOT_SCHEMA), space.checkpoint
        )
    assert not replica.table.exists()
    incomplete_feed = space.land(
        (1, "a", False, INSERT),
        folder="half",
        columns=f"{SNAPSHOT_SCHEMA}, _change_type string",
    )
    with pytest.raises(NotAFeed):
        replica.follow(RawTable(incomplete_feed), space.checkpoint)
    with pytest.raises(ConfigurationError):
        Replica(space.keyed(), [])


def test_source_without_change_feed_is_replayed_then_synced_by_snapshot_diff(
    space, replica, three_rows
):
    snapshot = space.land(
        (1, "new", None),
        (2, "flagged", True),
        (4, "new", False),
        folder="first",
        columns=SNAPSHOT_SCHEMA,
    )
    run_with_crashes(replica.follow, RawTable(snapshot), space.checkpoint)
    assert collect_sorted(replica.table.read(), "id", "name") == [
        (1, "new"),
        (3, "old"),
        (4, "new"),
    ]
    replica.follow(
        RawTable(
            space.land((1, "newer", False), folder="second", columns=SNAPSHOT_SCHEMA)
        ),
        space.checkpoint,
    )
    assert collect_sorted(replica.table.read(), "id", "name", "_operation") == [
        (1, "newer", "U"),
        (3, "old", "I"),
    ]


def test_reload_deletes_missing_keys_and_is_replayed_once(space, replica, three_rows):
    inserts = (
        change(1, "new", INSERT, 0),
        change(2, "flagged", INSERT, 0, flag=True),
        change(4, "new", INSERT, 0),
    )
    reloaded = RawTable(space.land(*inserts, folder="reload"), load="second")
    run_with_crashes(replica.follow, reloaded, space.checkpoint)
    assert collect_sorted(replica.table.read(), "id", "name") == [
        (1, "new"),
        (4, "new"),
    ]
    repaired_version = replica.table.version
    assert replica.follow(reloaded, space.checkpoint).version == repaired_version


def test_repair_publishes_only_changed_rows(space, replica, at_any_size):
    replica.run(
        space.land(*[change(key, "old", INSERT, 0) for key in (1, 2, 3, 4)]),
        space.checkpoint,
    )
    snapshot_df = space.frame(
        SNAPSHOT_SCHEMA,
        (1, "old", None),
        (2, None, False),
        (3, "old", True),
        (5, "new", False),
    )
    for _ in range(2):
        replica.repair(snapshot_df)
    assert collect_sorted(replica.table.read(), "id", "name") == [
        (1, "old"),
        (2, None),
        (5, "new"),
    ]
    published_df = (
        replica.table.feed()
        .from_version(2)
        .read()
        .filter("_change_type != 'update_preimage'")
    )
    assert collect_sorted(published_df, "id", "_change_type") == [
        (2, POSTIMAGE),
        (3, DELETE),
        (4, DELETE),
        (5, INSERT),
    ]


def test_each_in_place_reload_is_detected_without_load_marker(
    space, replica, three_rows
):
    for key in (4, 5):
        raw = RawTable(space.land(change(key, "new", INSERT, 0), mode="overwrite"))
        assert [replica.catch_up(raw, space.checkpoint).recovery for _ in range(2)] == [
            RESYNC,
            NO_RECOVERY,
        ]
        assert collect_sorted(replica.table.read(), "id") == [(key,)]
    assert not list(Path(space.checkpoint).glob("*mirror"))


def test_expired_feed_files_do_not_trigger_resync(space, replica, three_rows):
    (expired_file,) = Path(space.root, "feed").glob("*.parquet")
    raw = RawTable(space.land(change(4, "new", INSERT, 1)))
    expired_file.unlink()
    assert replica.catch_up(raw, space.checkpoint).recovery == NO_RECOVERY
    assert replica.table.read().count() == 4


def test_second_feed_outage_restores_snapshot_values(space, replica, three_rows):
    snapshot = RawTable(
        space.land((1, "a", False), folder="snapshot", columns=SNAPSHOT_SCHEMA)
    )
    feed = RawTable(space.land(change(1, "b", POSTIMAGE, 1)))
    for raw, recovery, name in [
        (snapshot, MISSING_FEED, "a"),
        (feed, NO_RECOVERY, "b"),
        (snapshot, MISSING_FEED, "a"),
    ]:
        assert replica.catch_up(raw, space.checkpoint).recovery == recovery
        assert collect_sorted(replica.table.read(), "id", "name") == [
            (1, name),
            (2, "old"),
            (3, "old"),
        ]
    recovered_version = replica.table.version
    assert replica.follow(snapshot, space.checkpoint).version == recovered_version


@pytest.mark.parametrize("error", [*FORMAT_ERRORS, "ANOTHER_ERROR"])
def test_running_stream_recovers_from_format_error_and_propagates_other_errors(
    space, replica, three_rows, error
):
    snapshot = space.land((1, "new", False), folder="snapshot", columns=SNAPSHOT_SCHEMA)
    raw = RawTable(space.land(change(1, "new", POSTIMAGE, 1)), snapshot=snapshot)
    pending_errors = [error]

    def fail_once_then_apply(images, batch):
        if pending_errors:
            raise PySparkException(pending_errors.pop())
        replica.apply(images, batch)

    if error in FORMAT_ERRORS:
        assert (
            replica.catch_up(raw, space.checkpoint, fail_once_then_apply).recovery
            == FORMAT_ERRORS[error]
        )
        assert collect_sorted(replica.table.read(), "id", "name")[0] == (1, "new")
    else:
        with pytest.raises(PySparkException, match=error):
            replica.catch_up(raw, space.checkpoint, fail_once_then_apply)


def test_reload_with_wider_decimal_type_preserves_precision(space, replica):
    for data_type, amount in (("decimal(18,2)", "1.20"), ("decimal(20,4)", "1.2345")):
        schema = FEED_SCHEMA.replace("name string", f"name {data_type}")
        feed = space.land(
            change(1, Decimal(amount), INSERT, 0), columns=schema, mode="overwrite"
        )
        assert collect_sorted(
            replica.follow(RawTable(feed), space.checkpoint).read(), "name"
        ) == [(Decimal(amount),)]


def test_out_of_order_batch_logs_warning(space, replica, caplog):
    for version, is_late in ((2, False), (2, False), (3, False), (1, True)):
        replica.run(space.land(change(1, "a", INSERT, version)), space.checkpoint)
        assert ("goes back from 2024-01-01 03:00:00" in caplog.text) == is_late
