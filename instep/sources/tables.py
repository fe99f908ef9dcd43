"""Streaming sinks: append tables, and keyed tables that support merges and publish a change feed."""

from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from instep.errors import ConfigurationError
from instep.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    INSERT,
    POSTIMAGE,
    SOURCE,
)
from instep.functions.columns import (
    columns,
    all_not_null_sql,
    quote_identifier,
    require_keys,
)
from instep.functions.times import moment, utc_now
from instep.operators.frames import UNKNOWN_BYTES, estimated_bytes
from instep.operators.joins import align_join_keys, key_filter
from instep.operators.merge import Merge, merge_images
from instep.operators.numbering import fill_surrogate_keys
from instep.sources import storage
from instep.sources.feeds import Source
from instep.sources.versions import (
    VERSION_GLOB,
    Batch,
    Declaration,
    State,
    VersionedTable,
    version_folder_name,
    is_large,
)

PARTITION = "_partition"

# Integer key ranges are assigned to partitions round-robin, which caps the partition count even for sparse keys.
KEYS_PER_RANGE = 1 << 22
MAX_KEY_PARTITIONS = 512

# Changes larger than this fraction of the table, such as a replay, affect too much of it for pruning to pay off.
MINOR_SHARE = 0.25

# A table may retain its source's commit columns. Its feed renames them to avoid colliding with its own commit columns.
UPSTREAM_NAMES = {
    COMMIT_VERSION: "_upstream_version",
    COMMIT_TIMESTAMP: "_upstream_timestamp",
}

_IS_UPSERT = f"{CHANGE_TYPE} IN ('{INSERT}', '{POSTIMAGE}')"


class Table(VersionedTable):
    """A table that supports appends and full overwrites, such as a staging table, log or data mart."""

    def overwrite(self, rows: DataFrame) -> Self:
        """Overwrite the table's data and schema. ``rows`` may read from this table."""
        self._add(replace(self._state(), fields=(), rows={}), rows)
        return self

    def append(self, rows: DataFrame, *batches: Batch) -> Self:
        """Append rows with schema evolution, unless these batches were already committed."""
        if not self.has_written(*batches):
            self._add(
                self.widen(rows.schema)._state() if self.exists() else State(),
                rows,
                batches,
            )
        return self

    def clear(self) -> None:
        """Truncate the table."""
        state = self._state()
        if state.rows:
            self._publish(self._draft(), replace(state, rows={}))

    def appended_by(self, batch: Batch) -> DataFrame:
        """Read the rows appended by a writer's latest batch, for the next step of that batch or its replay."""
        return self._scan(
            self._existing().schema,
            [f"{version_folder_name(self.version_of(batch.writer))}/rows-*"],
        )

    def _add(
        self, state: State, rows: DataFrame, batches: Sequence[Batch] = ()
    ) -> None:
        state = state.extended(rows.schema)
        draft_path = self._draft()
        # All appends since the table was last emptied share a folder name, so a single glob matches them all.
        folder_name = next(iter(state.rows), f"rows-{state.version + 1}")
        rows.to(state.schema).write.parquet(f"{draft_path}/{folder_name}")
        self._publish(
            draft_path,
            replace(state, rows={folder_name: f"{VERSION_GLOB}/{folder_name}"}),
            batches,
        )


class KeyedTable(VersionedTable):
    """A partitioned table with one row per key. A merge appends to its change feed and rewrites affected partitions.

    By default, the table is partitioned by ``_source`` if that is part of the key, or else by ranges of a leading
    integer key, so that changes to recent rows do not rewrite older ones. Any other table has a single partition.
    """

    @property
    def keys(self) -> list[str]:
        """The primary key columns, which are never null."""
        return list(self._existing().keys)

    def read(self) -> DataFrame:
        """Read a snapshot of the current rows. Later writes do not affect the returned DataFrame."""
        state = self._existing()
        return _select_table_columns(self._partitions(state, state.rows), state)

    def read_near(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Read a superset of the rows matching ``rows`` on ``on``, pruning partitions if ``on`` covers the key."""
        state = self._existing()
        stored_df = self._partitions(state, state.rows)
        if not is_large(stored_df):
            return _select_table_columns(stored_df, state)
        if len(state.rows) > 1 and set(state.keys) <= set(on):
            partition_values = [
                value
                for (value,) in rows.select(_partition(state))
                .distinct()
                .dropna()
                .collect()
            ]
            stored_df = stored_df.filter(
                F.coalesce(PARTITION, F.lit("")).isin(partition_values)
            )
        return key_filter(rows, on)(_select_table_columns(stored_df, state))

    def load(
        self, rows: DataFrame, keys: Sequence[str], at: datetime | None = None
    ) -> Self:
        """Create the table if it does not exist, loading ``rows`` as the inserts of version 0."""
        if not self.exists():
            inserts_df = rows.withColumn(CHANGE_TYPE, F.lit(INSERT))
            self._commit(
                self._first_state(Declaration(rows.schema, keys)),
                inserts_df,
                at=at,
                like=rows,
            )
        return self

    def merge(
        self,
        source: DataFrame,
        spec: Merge,
        *batches: Batch,
        within: str = "true",
        at: datetime | None = None,
        like: DataFrame | None = None,
    ) -> Self:
        """Merge ``source`` into the table, unless these batches were already committed.

        Only target rows (alias ``t``) that satisfy ``within`` are considered. ``at`` overrides the commit timestamp,
        which is never earlier than the previous commit's. ``like`` is the input that ``source`` was derived from.
        If it is large relative to the table, the source is not cached and the target is not pruned.
        """
        state = self._existing()
        if state.identity in spec.assignments(source.columns) and spec.kind != "delete":
            raise ConfigurationError(
                f"{self.path} numbers its own rows, so {state.identity} cannot be assigned"
            )
        if not state.includes(batches):
            target = self.read()
            should_prune = _should_prune_target(target, spec, like)
            with storage.cached(source) if should_prune else nullcontext():
                if should_prune:
                    join_keys = align_join_keys(target, source, spec.equated)
                    target = self.read_near(
                        source.select(*join_keys.values()).toDF(*join_keys),
                        list(join_keys),
                    )
                changes_df = merge_images(
                    target.alias("t").filter(within), source, spec, state.keys
                )
                self._commit(state, changes_df, batches, at, like)
        return self

    def commit(
        self, changes_df: DataFrame, *batches: Batch, at: datetime | None = None
    ) -> Self:
        """Apply and publish precomputed change records, unless these batches were already committed."""
        state = self._existing()
        if not state.includes(batches):
            self._commit(state, changes_df, batches, at)
        return self

    def feed(self) -> Source:
        """Return the table's change feed."""
        return Source(
            self.spark,
            f"{self.path}/{VERSION_GLOB}/changes/{PARTITION}=*",
            _feed_schema(self._existing()),
        )

    def changes_by(self, batch: Batch) -> DataFrame:
        """Read the changes published by a writer's latest batch, for the next step of that batch or its replay."""
        folder = (
            f"{self.path}/{version_folder_name(self.version_of(batch.writer))}/changes"
        )
        return (
            self.spark.read.schema(_stored_schema(self._existing()))
            .parquet(folder)
            .drop(PARTITION)
        )

    def discard(self, processed_df: DataFrame, rest: DataFrame | None = None) -> None:
        """Delete the rows whose keys appear in ``processed_df`` by rewriting the rest, without publishing changes.

        Intended for staging tables, where most rows are short-lived and the feed has no consumers. Passing the
        remaining rows as ``rest`` avoids reading the table and anti-joining it with ``processed_df``.
        """
        state = self._existing()
        draft_path = self._draft()
        if rest is None:
            keys_df = processed_df.select(columns(state.keys)).withColumnsRenamed(
                UPSTREAM_NAMES
            )
            remaining_df = self._partitions(state, state.rows).join(
                keys_df, keys_df.columns, "left_anti"
            )
        else:
            remaining_df = _to_stored_rows(
                rest.select(columns(state.schema.names)).withColumn(
                    CHANGE_TYPE, F.lit(INSERT)
                ),
                state,
            )
        self._publish(
            draft_path,
            replace(state, rows=self._write(remaining_df, state, draft_path, "rows")),
        )

    def _first_state(self, declared: Declaration) -> State:
        require_keys(declared.keys)
        state = super()._first_state(declared)
        column_types = {field.name.lower(): field.dataType for field in state.schema}
        missing = [
            name
            for name in [*declared.keys, declared.identity]
            if name and name.lower() not in column_types
        ]
        if missing:
            raise ConfigurationError(
                f"The columns of {self.path} do not include {', '.join(missing)}"
            )
        if reserved := {CHANGE_TYPE, PARTITION} & column_types.keys():
            raise ConfigurationError(
                f"{min(reserved)} is reserved in {self.path}; rename it"
            )
        if SOURCE in declared.keys:
            default_partition_by = SOURCE
        elif isinstance(column_types[declared.keys[0].lower()], IntegralType):
            default_partition_by = f"pmod({quote_identifier(declared.keys[0])} DIV {KEYS_PER_RANGE}, {MAX_KEY_PARTITIONS})"
        else:
            default_partition_by = "0"
        return replace(
            state, partition_by=declared.partition_by or default_partition_by
        )

    def _partitions(self, state: State, partition_names: Iterable[str]) -> DataFrame:
        folders = [state.rows[name] for name in partition_names]
        return self._scan(
            _stored_schema(state),
            folders,
            basePath=self.path,
            ignoreInvalidPartitionPaths=True,
        )

    def _write(
        self, rows: DataFrame, state: State, draft_path: str, kind: str
    ) -> dict[str, str]:
        """Write rows to an uncommitted version and return a mapping of partition names to their final folders."""
        rows.write.partitionBy(PARTITION).parquet(f"{draft_path}/{kind}")
        partition_names = storage.glob_names(
            self.spark, f"{draft_path}/{kind}/{PARTITION}=*"
        )
        return {
            name: f"{version_folder_name(state.version + 1)}/{kind}/{name}"
            for name in partition_names
        }

    def _commit(
        self,
        state: State,
        changes_df: DataFrame,
        batches: Sequence[Batch] = (),
        at: datetime | None = None,
        like: DataFrame | None = None,
    ) -> None:
        state, draft_path = (
            state.extended(changes_df.drop(CHANGE_TYPE).schema),
            self._draft(),
        )
        changes_df = changes_df.filter(
            f"IF({all_not_null_sql(state.keys)}, true, raise_error('A row has null in its key'))"
        )
        if state.identity:
            changes_df = fill_surrogate_keys(
                changes_df, state.identity, state.keys, above=state.last_identity
            )
        # Feed consumers order changes by timestamp first, so commit timestamps must never decrease.
        at = max(at or utc_now(), datetime.fromisoformat(state.last_commit_time))
        state = replace(state, last_commit_time=str(at))
        stored_df = _to_stored_rows(
            changes_df if state.rows else changes_df.filter(_IS_UPSERT), state
        )
        # Rebalance large loads, or each task would write a file to every partition.
        output_df = (
            stored_df.hint("rebalance", PARTITION)
            if like is not None and is_large(like)
            else stored_df
        )
        changed_partitions = written_partitions = self._write(
            output_df, state, draft_path, "changes"
        )

        if state.identity or state.rows:
            staged_df = self.spark.read.schema(_stored_schema(state)).parquet(
                f"{draft_path}/changes"
            )
        if state.identity:
            max_identity = staged_df.selectExpr(
                f"max({quote_identifier(state.identity)})"
            ).first()[0]
            state = replace(
                state, last_identity=max(state.last_identity, max_identity or 0)
            )
        # An empty table needs no rewrite: its change files hold only upserts and are reused as its data files.
        if state.rows and changed_partitions:
            keys = list(map(_stored_name, state.keys))
            unchanged_df = self._partitions(
                state, changed_partitions.keys() & state.rows
            ).join(staged_df, keys, "left_anti")
            written_partitions = self._write(
                staged_df.filter(_IS_UPSERT).unionByName(unchanged_df),
                state,
                draft_path,
                "rows",
            )
        unchanged_partitions = {
            name: folder
            for name, folder in state.rows.items()
            if name not in changed_partitions
        }
        self._publish(
            draft_path,
            replace(state, rows=unchanged_partitions | written_partitions),
            batches,
        )


def _should_prune_target(
    target: DataFrame, spec: Merge, like: DataFrame | None
) -> bool:
    if not spec.equated or spec.clauses.prune or not is_large(target):
        return False
    input_bytes = UNKNOWN_BYTES if like is None else estimated_bytes(like)
    return input_bytes >= UNKNOWN_BYTES or input_bytes <= MINOR_SHARE * estimated_bytes(
        target
    )


def _partition(state: State) -> Column:
    return F.expr(f"string({state.partition_by})")


def _stored_name(name: str) -> str:
    return UPSTREAM_NAMES.get(name, name)


def _feed_schema(state: State) -> StructType:
    payload_schema = StructType(
        [
            StructField(_stored_name(field.name), field.dataType)
            for field in state.schema
        ]
    )
    return (
        payload_schema.add(CHANGE_TYPE, "string")
        .add(COMMIT_VERSION, "long")
        .add(COMMIT_TIMESTAMP, "timestamp_ntz")
    )


def _stored_schema(state: State) -> StructType:
    return _feed_schema(state).add(PARTITION, "string")


def _to_stored_rows(changes_df: DataFrame, state: State) -> DataFrame:
    """Convert change records to the storage schema, with commit metadata for the version after ``state``."""
    commit_time = moment(datetime.fromisoformat(state.last_commit_time))
    commit_columns = {
        COMMIT_VERSION: F.lit(state.version + 1),
        COMMIT_TIMESTAMP: commit_time,
    }
    with_partition_df = changes_df.withColumn(PARTITION, _partition(state))
    return (
        with_partition_df.withColumnsRenamed(UPSTREAM_NAMES)
        .withColumns(commit_columns)
        .to(_stored_schema(state))
    )


def _select_table_columns(stored_df: DataFrame, state: State) -> DataFrame:
    """Select the table's columns, reading a string partition column from ``_partition`` to enable partition pruning."""

    def build_column_expr(field: StructField) -> str:
        is_partition_column = (
            field.name == state.partition_by and field.dataType == StringType()
        )
        return (
            f"coalesce({PARTITION}, '')"
            if is_partition_column
            else quote_identifier(_stored_name(field.name))
        )

    return stored_df.selectExpr(
        *[
            f"{build_column_expr(field)} AS {quote_identifier(field.name)}"
            for field in state.schema
        ]
    )
