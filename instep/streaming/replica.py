"""Bronze layer: tables that replicate their raw sources."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.changes import (
    CHANGE_TYPE,
    DELETE,
    DELETED_FLAG,
    FEED_COLUMNS,
    INSERT,
    OPERATION,
    SOURCE,
    SYNCED_AT,
    is_flagged,
    operation_code,
)
from instep.functions.columns import columns, require_keys
from instep.operators.changes import get_latest_changes
from instep.operators.diff import find_drifted_keys
from instep.operators.joins import key_filter
from instep.operators.merge import Merge
from instep.sources.catalogs import RawTable
from instep.sources.feeds import Source
from instep.sources.named import MergeTarget
from instep.sources.storage import cached
from instep.sources.tables import Table
from instep.sources.versions import Batch, Declaration
from instep.streaming.drain import BatchHandler, drain, drain_in_order
from instep.streaming.recovery import ResumePlan, follow

LOADED_AT_COLUMN = "_bronzeUpdateDate"

# Writer ID for commits that delete keys no longer present after a source reload.
PURGE = "purge"


@dataclass(frozen=True)
class Connector:
    """Names of the two metadata columns that the ingestion connector adds to raw tables."""

    deleted: str = DELETED_FLAG
    synced: str = SYNCED_AT


@dataclass(frozen=True)
class Replica:
    """A bronze table with one row per non-deleted source key.

    Source column names are lowercased, and keys come first, where Parquet readers and users expect them.
    ``_operation`` records a row's last change type and ``_bronzeUpdateDate`` its load time. The schema evolves with
    the source: new columns are added and types are widened. Batches must arrive in commit order. An out-of-order
    batch logs a warning; use ``repair`` to fix the resulting drift, or ``LatestState`` to prevent it.

    Attributes:
        surrogate: Name of a bigint surrogate key column, stable for the lifetime of a row.
        soft_deletes: If false, the connector's delete flag is ignored and ``_operation`` holds the feed's change type.
        stamps: Constant columns added to written rows, such as a run number.
        commit_time: Overrides the current time as the commit timestamp in the table's change feed, for backfills.
        partition_by: SQL expression on the key that overrides ``KeyedTable``'s default partitioning for a new table.
    """

    table: MergeTarget
    keys: Sequence[str]
    foreign_keys: Sequence[str] = ()
    surrogate: str | None = None
    soft_deletes: bool = True
    connector: Connector = Connector()
    stamps: Mapping[str, object] = field(default_factory=dict)
    commit_time: datetime | None = None
    partition_by: str | None = None

    def __post_init__(self) -> None:
        require_keys(self.keys)

    def run(self, feed: Source, checkpoint: str) -> MergeTarget:
        """Apply a feed's unprocessed changes. Input that is not a change feed is rejected."""
        change_stream = feed.change_stream()
        self.prepare(change_stream)
        drain_in_order(change_stream, feed.checkpoint_in(checkpoint), self.apply)
        return self.table

    def follow(self, raw_table: RawTable, checkpoint_root: str) -> MergeTarget:
        """Like ``run``, but recover if the raw table was reloaded or has no change feed."""
        self.catch_up(raw_table, checkpoint_root)
        return self.table

    def catch_up(
        self,
        raw_table: RawTable,
        checkpoint_root: str,
        handler: BatchHandler | None = None,
    ) -> ResumePlan:
        """Like ``follow``, but return the resume plan. A custom ``handler`` replaces ``apply`` and must call it."""
        self.prepare(raw_table.source.template())
        return follow(
            raw_table,
            self.keys,
            checkpoint_root,
            handler or self.apply,
            self.purge_orphans,
        )

    def prepare(self, source_df: DataFrame) -> None:
        """Create the table, or evolve its schema, to hold the columns of a raw table or feed."""
        schema = self._bronze_columns(source_df, F.lit("")).schema
        if self.table.exists():
            self.table.widen(schema)
        else:
            keys = [key.lower() for key in self.keys]
            self.table.ensure(
                Declaration.numbered(
                    schema, keys, self.surrogate, partition_by=self.partition_by
                )
            )

    def apply(
        self, changes: DataFrame, *batches: Batch, within: str = "true"
    ) -> MergeTarget:
        """Merge the latest change for each key as a delete, update or insert.

        ``within`` can restrict the target ``t`` to a subset known to contain all the keys, such as one tenant.
        """
        latest_df = get_latest_changes(changes, self.keys)
        if not self.table.exists():
            self.prepare(latest_df)
        if self.soft_deletes:
            operation = operation_code(self.connector.deleted)
            delete_condition = f"s.{OPERATION} = 'D'"
        else:
            operation = F.col(CHANGE_TYPE)
            delete_condition = f"s.{OPERATION} = '{DELETE}'"
        merge_spec = Merge.of_changes(self.keys, delete_condition, unique_source=True)
        source_df = self._bronze_columns(latest_df, operation)
        return self.table.merge(
            source_df,
            merge_spec,
            *batches,
            within=within,
            at=self.commit_time,
            like=changes,
        )

    def purge_orphans(self, raw_df: DataFrame, within: str = "true") -> None:
        """Delete target rows (alias ``t``) that satisfy ``within`` and whose key is no longer in the raw table."""
        target_df = self.table.read().alias("t").filter(within)
        target_keys, raw_keys = (
            df.select(columns(self.keys)) for df in (target_df, raw_df)
        )
        orphans = target_keys.join(raw_keys, list(self.keys), "left_anti")
        self.table.merge(
            orphans,
            Merge("delete", self.keys),
            Batch.now(PURGE),
            within=within,
            at=self.commit_time,
        )

    def repair(self, raw_df: DataFrame, *batches: Batch) -> MergeTarget:
        """Reconcile the table with the current raw snapshot, writing only the rows that differ.

        This avoids a full replay, which republishes every row for all downstream layers to merge.
        """
        self.prepare(raw_df)
        if self.soft_deletes:
            expected_df = self._bronze_columns(
                raw_df.filter(~is_flagged(self.connector.deleted)), F.lit("I")
            )
        else:
            expected_df = self._bronze_columns(raw_df, F.lit(INSERT))
        with cached(
            find_drifted_keys(
                expected_df, self.table.read(), self.keys, self._payload(raw_df)
            )
        ) as drifted_df:
            corrections = drifted_df.join(
                key_filter(drifted_df, self.keys)(expected_df), list(self.keys), "left"
            )
            merge_spec = Merge.of_changes(
                self.keys, f"s.{OPERATION} IS NULL", unique_source=True
            )
            return self.table.merge(
                corrections, merge_spec, *batches, at=self.commit_time
            )

    def _payload(self, df: DataFrame) -> list[str]:
        """Return the lowercased source column names, excluding metadata columns."""
        metadata_columns = (
            *FEED_COLUMNS,
            OPERATION,
            LOADED_AT_COLUMN,
            self.connector.deleted,
            self.connector.synced,
        )
        return [
            name.lower()
            for name in df.columns
            if name.lower() not in map(str.lower, metadata_columns)
        ]

    def _bronze_columns(self, df: DataFrame, operation: Column) -> DataFrame:
        payload = self._payload(df)
        key_columns = [
            name.lower()
            for name in (*self.keys, *self.foreign_keys)
            if name.lower() in payload
        ]
        audit_columns = {OPERATION: operation, LOADED_AT_COLUMN: F.current_timestamp()}
        audit_columns |= {name: F.lit(value) for name, value in self.stamps.items()}
        output_columns = columns(
            dict.fromkeys([*key_columns, *payload, *audit_columns])
        )
        return df.withColumns(audit_columns).selectExpr(
            *[f"{name} AS {name}" for name in output_columns]
        )


def ingest_appends(source: Source, table: Table, checkpoint: str, origin: str) -> Table:
    """Ingest new rows from an append-only source exactly once, adding their origin and load time."""

    def add_audit_columns(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {SOURCE: F.lit(origin), LOADED_AT_COLUMN: F.current_timestamp()}
        )

    table.ensure(Declaration(add_audit_columns(source.template()).schema))
    drain(
        source.stream(),
        checkpoint,
        lambda df, batch: table.append(add_audit_columns(df), batch),
    )
    return table
