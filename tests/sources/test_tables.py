import random
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException

from instep import (
    Batch,
    ConfigurationError,
    Declaration,
    Merge,
    MissingTable,
    PlainTable,
    Replica,
)
from instep.functions.changes import INSERT
from instep.operators.changes import get_live_rows
from instep.sources import storage, tables, versions
from tests.support import SimulatedCrash, change, hour, get_query_plan, collect_sorted

ID, ROWS = ["id"], "id int, v string"
CDC_MERGE = Merge.of_changes(ID, "s.v IS NULL")


@pytest.fixture
def table(space):
    return space.keyed().load(space.frame(ROWS, (1, "a"), (2, "b")), ID)


def test_plain_table_can_be_overwritten_from_itself(space):
    table = space.table().overwrite(space.frame(ROWS, (1, "a")))
    original_df = table.read()
    table.overwrite(original_df.selectExpr("id + 1 AS id"))
    assert (collect_sorted(original_df), collect_sorted(table.read())) == (
        [(1, "a")],
        [(2,)],
    )


def test_batch_append_is_idempotent_and_allows_new_columns(space):
    table = space.table().append(space.frame("id int", (1,)), Batch("job", 0))
    for batch in (Batch("job", 1), Batch("job", 1), Batch("job", 0)):
        table.append(space.frame(ROWS, (2, "b")), batch)
    assert collect_sorted(table.read()) == [(1, None), (2, "b")]


def test_table_and_feed_match_reference_as_merges_fill_and_empty_partitions(
    space, at_any_size
):
    table = space.keyed().ensure(Declaration(ROWS, ID, partition_by="id DIV 2"))
    rng, expected = random.Random(1), {}
    for _ in range(5):
        changes = {key: rng.choice(["x", "y", None]) for key in rng.sample(range(9), 5)}
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert collect_sorted(
            table.merge(space.frame(ROWS, *changes.items()), CDC_MERGE).read()
        ) == sorted(expected.items())
    assert collect_sorted(
        get_live_rows(table.feed().read(), ID, flag=None), "id", "v"
    ) == sorted(expected.items())


def test_merge_reads_and_rewrites_only_affected_partitions(space, as_if_large):
    old_key, recent_key = 1, tables.KEYS_PER_RANGE + 1
    table = space.keyed().load(space.frame(ROWS, (old_key, "a"), (recent_key, "b")), ID)
    original_files = set(table.read().inputFiles())
    with patch.object(tables, "merge_images", wraps=tables.merge_images) as merge_spy:
        table.merge(space.frame(ROWS, (recent_key, "c")), CDC_MERGE)
    assert "PartitionFilters: [(coalesce(_partition" in get_query_plan(
        merge_spy.call_args.args[0]
    )
    assert {
        Path(file).parent.name
        for file in original_files & set(table.read().inputFiles())
    } == {"_partition=0"}
    assert collect_sorted(table.read()) == [(old_key, "a"), (recent_key, "c")]


def test_partition_values_support_arbitrary_strings(space):
    rows = [(name, 1) for name in ("", "a}b{c,*", "é/ %41", "007")]
    table = space.keyed().load(space.frame("_source string, n int", *rows), ["_source"])
    table.merge(table.read(), Merge("update", ["_source"], {"n": "2"}))
    assert collect_sorted(table.read()) == sorted((name, 2) for name, _ in rows)
    assert table.feed().read().count() == 3 * len(rows)


def test_type_widening_preserves_existing_rows_and_rejects_incompatible_types(space):
    narrow_df = space.frame(
        "id int, a decimal(6,2), b array<float>", (1, Decimal("1.25"), [0.5])
    )
    wide_df = space.frame(
        "id bigint, a decimal(20,4), b array<double>", (2**40, Decimal("1.2345"), [0.1])
    )
    table = (
        space.keyed()
        .load(narrow_df, ID)
        .widen(wide_df.schema)
        .merge(wide_df, Merge("update_insert", ID))
    )
    assert collect_sorted(table.widen(narrow_df.schema).read()) == collect_sorted(
        narrow_df
    ) + collect_sorted(wide_df)
    with pytest.raises(ConfigurationError, match="a changed from decimal"):
        table.widen(space.frame("a string").schema)


def test_spark_reads_plain_table_directly_by_name_and_path(space):
    table = PlainTable(space.spark, f"{space.root}/report", "default.plain_report")
    table.overwrite(space.frame(ROWS, (1, "a"))).overwrite(space.frame(ROWS, (2, "b")))
    space.spark.sql("DROP TABLE plain_report")
    table.append(space.frame(ROWS, (3, "c")))
    by_name_df = space.spark.table("plain_report")
    by_path_df = space.spark.read.parquet(table.path)
    assert (
        collect_sorted(by_name_df) == collect_sorted(by_path_df) == [(2, "b"), (3, "c")]
    )


def test_merge_emits_only_changed_rows_and_skips_replayed_batch(space, table):
    for _ in range(2):
        table.merge(
            space.frame(ROWS, (2, "!")),
            Merge("update", ID, {"v": "t.v || s.v"}),
            Batch("job", 0),
        )
    feed_rows = collect_sorted(
        table.feed().from_version(1).read(), "_commit_version", "v", "_change_type"
    )
    assert feed_rows == [(1, "b", "update_preimage"), (1, "b!", "update_postimage")]


def test_large_target_is_prefiltered_when_source_key_name_and_type_differ(
    space, as_if_large
):
    table = space.keyed().load(
        space.frame(ROWS, *[(key, "old") for key in range(50)]), ID
    )
    source_df = space.frame(
        "number bigint, v string", (3, "new"), (40, "new"), (2**40, "never")
    )
    with patch.object(tables, "merge_images", wraps=tables.merge_images) as merge_spy:
        table.merge(source_df, Merge("update", {"id": "number"}, ["v"]))
    assert (
        collect_sorted(merge_spy.call_args.args[0], "id")
        == collect_sorted(table.read().filter("v = 'new'"), "id")
        == [(3,), (40,)]
    )


def test_large_target_is_prefiltered_for_small_batch_but_not_full_replay(
    space, monkeypatch
):
    monkeypatch.setattr(versions, "LARGE_TABLE_BYTES", 0)
    replica = Replica(space.keyed(), ID)

    def batch_uses_key_filter(num_keys, version):
        feed = space.land(
            *[
                change(key, f"{key} in {version}", INSERT, version)
                for key in range(num_keys)
            ]
        )
        with patch.object(
            tables, "key_filter", wraps=tables.key_filter
        ) as key_filter_spy:
            assert (
                replica.run(feed, space.checkpoint)
                .read()
                .filter(f"name LIKE '% in {version}'")
                .count()
                == num_keys
            )
        return key_filter_spy.called

    assert [
        batch_uses_key_filter(num_keys, version)
        for version, num_keys in enumerate([20_000, 3, 20_000])
    ] == [False, True, False]


def test_write_that_crashes_before_commit_is_not_visible(space, table):
    with patch.object(storage, "publish", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        table.merge(space.frame(ROWS, (3, "c")), CDC_MERGE)
    assert table.read().count() == table.feed().read().count() == 2


def test_concurrent_write_conflict_fails_and_preserves_first_commit(space, table):
    original_publish = storage.publish

    def publish_after_concurrent_write(*args):
        with patch.object(storage, "publish", original_publish):
            table.merge(space.frame(ROWS, (3, "fast")), CDC_MERGE)
        return original_publish(*args)

    with patch.object(
        storage, "publish", publish_after_concurrent_write
    ), pytest.raises(FileExistsError):
        table.merge(space.frame(ROWS, (3, "slow")), CDC_MERGE)
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b"), (3, "fast")]


def test_identity_values_are_preserved_on_update_and_never_reused(space):
    table = space.keyed().ensure(Declaration(f"no bigint, {ROWS}", ID, identity="no"))

    def merge_and_get_identities(*changes):
        return dict(
            collect_sorted(
                table.merge(space.frame(ROWS, *changes), CDC_MERGE).read(), "id", "no"
            )
        )

    initial_identities = merge_and_get_identities((1, "a"), (2, "b"))
    assert merge_and_get_identities((1, "changed"), (2, None)) == {
        1: initial_identities[1]
    }
    assert merge_and_get_identities((2, "back"))[2] > max(initial_identities.values())
    with pytest.raises(ConfigurationError):
        table.merge(table.read(), CDC_MERGE)


def test_table_preserves_source_commit_version(space):
    table = space.keyed().load(
        space.frame("id int, _commit_version bigint", (1, 77)), ID
    )
    assert collect_sorted(table.read()) == [(1, 77)]
    assert collect_sorted(
        table.feed().read(), "_upstream_version", "_commit_version"
    ) == [(77, 0)]


def test_primary_key_can_include_source_commit_version(space, at_any_size):
    keys = ["id", "_commit_version"]
    schema = "id int, _commit_version bigint, v string"
    table = space.keyed().load(space.frame(schema, (1, 7, "a"), (1, 8, "b")), keys)
    for changes in ([(1, 7, "A"), (1, 9, "c")], [(1, 8, None), (1, 10, "d")]):
        table.merge(
            space.frame(schema, *changes), Merge.of_changes(keys, "s.v IS NULL")
        )
    assert collect_sorted(table.read()) == [(1, 7, "A"), (1, 9, "c"), (1, 10, "d")]


def test_deletes_committed_to_empty_table_add_no_rows(space):
    changes_df = space.frame(
        f"{ROWS}, _change_type string", (1, "a", "delete"), (2, "b", "insert")
    )
    assert collect_sorted(
        space.keyed().ensure(Declaration(ROWS, ID)).commit(changes_df).read()
    ) == [(2, "b")]


def test_commit_timestamps_are_monotonic(space, table):
    table.merge(space.frame(ROWS, (1, "later")), CDC_MERGE, at=hour(0))
    assert collect_sorted(
        get_live_rows(table.feed().read(), ID, flag=None), "id", "v"
    ) == [(1, "later"), (2, "b")]


def test_feed_readers_drop_old_key_after_primary_key_update(space, table):
    table.merge(space.frame(ROWS, (2, "a"), (3, "b")), Merge("update", ["v"]))
    assert collect_sorted(table.read()) == [(2, "a"), (3, "b")]
    assert collect_sorted(
        get_live_rows(table.feed().read(), ID, flag=None), "id", "v"
    ) == [(2, "a"), (3, "b")]


def test_merge_rejects_null_key(space, table):
    with pytest.raises(SparkRuntimeException, match="null in its key"):
        table.merge(space.frame(ROWS, (None, "x")), CDC_MERGE)


@pytest.mark.parametrize(
    ("declared", "error"),
    [
        (None, MissingTable),
        (Declaration(ROWS), ConfigurationError),
        (Declaration(ROWS, ["other"]), ConfigurationError),
        (Declaration(f"{ROWS}, _change_type string", ID), ConfigurationError),
    ],
)
def test_invalid_declaration_does_not_create_table(space, declared, error):
    with pytest.raises(error):
        space.keyed().ensure(declared)
    with pytest.raises(MissingTable):
        space.keyed().read()
