import os
from pathlib import Path

from instep import Batch, NamedSource, Replica
from instep.functions.changes import INSERT
from instep.sources.logs import EventLog
from instep.streaming.replica import ingest_appends
from tests.support import (
    FEED_SCHEMA,
    change,
    live,
    get_query_plan,
    random_feed,
    collect_sorted,
)


def test_source_filters_by_tenant_and_version_and_selects_columns(space):
    feed = space.land(
        change(1, "a", INSERT, 0), change(2, "a", INSERT, 1), change(3, "b", INSERT, 1)
    )
    filtered_feed = feed.for_tenant("name", "a").from_version(1).select("id")
    assert collect_sorted(filtered_feed.read(), "id") == [(2,)]
    assert (
        filtered_feed.read().columns
        == filtered_feed.stream().columns
        == filtered_feed.template().columns
    )
    assert "_deleted" not in filtered_feed.read().columns


def test_appends_are_ingested_exactly_once_even_with_old_file_timestamps(space):
    def ingest(source):
        return ingest_appends(source, space.table(), space.checkpoint, "raw.app").read()

    ingest(space.land((1,), (1,), columns="id int"))
    existing_files = set(Path(space.root, "feed").glob("*.parquet"))
    source = space.land((2,), columns="id int")
    for new_file in set(Path(space.root, "feed").glob("*.parquet")) - existing_files:
        os.utime(new_file, (1, 1))
    for _ in range(2):
        assert collect_sorted(ingest(source), "id", "_source") == [
            (1, "raw.app"),
            (1, "raw.app"),
            (2, "raw.app"),
        ]


def test_named_source_reads_and_streams_catalog_table(space):
    changes = random_feed(1)
    space.frame(FEED_SCHEMA, *changes).write.saveAsTable(
        "landed_changes", path=f"{space.root}/named"
    )
    source = NamedSource(space.spark, "default.landed_changes")
    assert source.read().count() == len(changes)
    assert collect_sorted(
        Replica(space.keyed(), ["id"]).run(source, space.checkpoint).read(),
        "id",
        "name",
    ) == live(changes)


def test_event_log_pushes_down_time_range_filter(space):
    log = EventLog(space.table())
    events_df = log.append(
        space.frame(FEED_SCHEMA, *[change(key, "a", INSERT, key) for key in range(9)]),
        Batch("job", 0),
    )
    in_range_df = log.read_around(events_df.filter("id = 4"), ["name"], margin=3600)
    assert "GreaterThanOrEqual(__tick" in get_query_plan(in_range_df)
    assert collect_sorted(in_range_df, "id") == [(3,), (4,), (5,)]
    assert collect_sorted(
        log.read_since(events_df.filter("id = 7"), ["name"]), "id"
    ) == [(7,), (8,)]
