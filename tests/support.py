"""Test helpers: DataFrame and change feed builders, a pure-Python reference model, and crash injection."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from instep.functions.changes import DELETE, INSERT, POSTIMAGE, PREIMAGE
from instep.operators.frames import create_literal_df
from instep.sources import storage
from instep.sources.feeds import Source
from instep.sources.tables import KeyedTable, Table

FEED_SCHEMA = (
    "id bigint, name string, _change_type string, _commit_version bigint, "
    "_commit_timestamp timestamp_ntz, _deleted boolean"
)

DICTIONARY_SCHEMA = (
    "database_name string, schema_name string, table_name string, column_name string, column_no int, "
    "column_type string, is_pk string, fk_ref string, destination_schema string"
)
LISTING_SCHEMA = "table_schema string, table_name string"
TAGS_SCHEMA = "schema_name string, tag_name string, tag_value string"

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


class Change(NamedTuple):
    id: int
    name: str | None
    kind: str
    version: int
    time: datetime
    flag: bool | None

    @property
    def place(self) -> tuple:
        return self.time, self.version, self.kind

    @property
    def removes(self) -> bool:
        return self.kind == DELETE or self.flag is True


def hour(offset: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=offset)


def change(
    key: int,
    name: str | None,
    change_type: str,
    version: int,
    flag: bool | None = False,
) -> Change:
    """Build a change feed row with a commit timestamp ``version`` hours after 2024-01-01 00:00."""
    return Change(key, name, change_type, version, hour(version), flag)


def random_feed(seed: int, keys: int = 6, size: int = 120) -> list[Change]:
    """Generate a shuffled feed with duplicates, nulls, unpaired images, reinserted keys and tied commit timestamps."""
    rng, unique_changes = random.Random(seed), {}
    for _ in range(size):
        key = rng.randrange(keys)
        version = rng.randrange(60)
        change_type = rng.choice(
            [INSERT, POSTIMAGE, POSTIMAGE, POSTIMAGE, PREIMAGE, DELETE]
        )
        deleted = rng.choice([False, False, False, False, None, True])
        time = hour(version // 2 * 0.5)
        unique_changes[key, version, change_type] = Change(
            key, rng.choice(["a", "b", "c", None]), change_type, version, time, deleted
        )
    changes = list(unique_changes.values())
    changes += rng.choices(changes, k=size // 5)
    rng.shuffle(changes)
    return changes


def in_parts(changes: Sequence[Change], parts: int = 3) -> list[Sequence[Change]]:
    """Split changes into round-robin batches, ignoring commit order."""
    return [changes[start::parts] for start in range(parts)]


def in_commit_order(changes: Sequence[Change]) -> list[list[Change]]:
    """Split a ``random_feed`` into three batches covering consecutive commit timestamp ranges."""
    return [
        [row for row in changes if hour(start) <= row.time < hour(start + 5)]
        for start in (0, 5, 10)
    ]


def get_latest_changes(changes: Iterable[Change]) -> dict[int, Change]:
    return {
        row.id: row
        for row in sorted(changes, key=lambda row: row.place)
        if row.kind != PREIMAGE
    }


def live(changes: Iterable[Change]) -> list[tuple]:
    return sorted(
        (row.id, row.name)
        for row in get_latest_changes(changes).values()
        if not row.removes
    )


def history(changes: Iterable[Change]) -> list[tuple]:
    """Return the expected SCD Type 2 rows as (id, name, start, end), treating soft deletes as deletes."""
    deduplicated = {
        (row.id, row.time): row
        for row in sorted(changes, key=lambda row: row.place)
        if row.kind != PREIMAGE
    }
    return sort_rows(
        (
            key,
            row.name,
            start,
            min(
                (
                    time
                    for other_key, time in deduplicated
                    if other_key == key and time > start
                ),
                default=None,
            ),
        )
        for (key, start), row in deduplicated.items()
        if not row.removes
    )


def class_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return the directory on Spark's classpath for compiled test stubs, creating it if needed."""
    folder = tmp_path_factory.getbasetemp() / "classes"
    folder.mkdir(exist_ok=True)
    return folder


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


class Workspace:
    """A test directory containing writable change feeds, tables and a checkpoint."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.checkpoint = f"{root}/checkpoint"

    def frame(self, columns: str, *rows: Sequence) -> DataFrame:
        return create_literal_df(self.spark, rows, columns)

    def land(
        self,
        *rows: Sequence,
        folder: str = "feed",
        columns: str = FEED_SCHEMA,
        mode: str = "append",
    ) -> Source:
        self.frame(columns, *rows).coalesce(1).write.mode(mode).parquet(
            f"{self.root}/{folder}"
        )
        return Source(self.spark, f"{self.root}/{folder}")

    def keyed(self, name: str = "target") -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}")

    def table(self, name: str = "plain") -> Table:
        return Table(self.spark, f"{self.root}/{name}")


class SimulatedCrash(Exception):
    pass


def run_with_crashes(job: Callable, *args: object) -> int:
    """Retry a job to completion, crashing it after each of its first two writes per table. Return the crash count."""
    original_publish = storage.publish
    crash_counts = Counter()

    def publish_then_crash(spark: SparkSession, staging_path: str, path: str) -> None:
        original_publish(spark, staging_path, path)
        table_path = path.rpartition("/")[0]
        if crash_counts[table_path] < 2:
            crash_counts[table_path] += 1
            raise SimulatedCrash(path)

    with patch.object(storage, "publish", publish_then_crash):
        while True:
            try:
                job(*args)
            except SimulatedCrash:
                continue
            return crash_counts.total()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
