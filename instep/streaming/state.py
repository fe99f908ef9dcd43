"""Bronze tables that stay correct regardless of how changes are ordered, batched or duplicated.

State is stored in tables rather than in Spark's state store. No watermark is needed to bound it, so late
changes are never dropped, and other jobs can read the state.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETED_FLAG,
    OPERATION,
    is_change,
    is_hard_or_soft_delete,
    operation_code,
)
from instep.functions.columns import column, columns, column_list_sql
from instep.operators.changes import get_latest_changes
from instep.operators.merge import Merge
from instep.sources.feeds import Source
from instep.sources.logs import EventLog
from instep.sources.tables import KeyedTable
from instep.sources.versions import Batch, Declaration
from instep.streaming.drain import BatchHandler, drain

IS_DELETED = "is_deleted"

_SEQUENCE_COLUMNS = (COMMIT_TIMESTAMP, COMMIT_VERSION, OPERATION)
_IS_NEWER = f"({column_list_sql(_SEQUENCE_COLUMNS, 's')}) > ({column_list_sql(_SEQUENCE_COLUMNS, 't')})"


@dataclass(frozen=True, kw_only=True)
class LatestState:
    """A replica for a feed whose files may arrive out of commit order.

    Each row stores its source commit and is only overwritten by a newer change. A deleted key is kept as a
    tombstone with ``is_deleted`` set and null values, so that an older change cannot reinsert it.
    """

    source: Source
    checkpoint: str
    table: KeyedTable
    keys: Sequence[str]
    values: Sequence[str]
    flag: str = DELETED_FLAG

    def run(self, after_merge: BatchHandler | None = None) -> KeyedTable:
        """Apply all unprocessed changes. ``after_merge`` receives the row images produced by each batch."""

        def upsert_batch(changes: DataFrame, batch: Batch) -> None:
            merge_spec = Merge(
                "update_insert", self.keys, update_if=_IS_NEWER, unique_source=True
            )
            self.table.merge(
                self._rows(get_latest_changes(changes, self.keys)),
                merge_spec,
                batch,
                like=changes,
            )
            if after_merge:
                after_merge(self.table.changes_by(batch), batch)

        changes = (
            self.source.select(*self.keys, *self.values, self.flag)
            .change_stream()
            .filter(is_change())
        )
        self.table.ensure(Declaration(self._rows(changes).schema, self.keys))
        drain(changes, self.source.checkpoint_in(self.checkpoint), upsert_batch)
        return self.table

    def _rows(self, changes: DataFrame) -> DataFrame:
        is_deleted = is_hard_or_soft_delete(self.flag)
        return changes.select(
            *columns(self.keys),
            is_deleted.alias(IS_DELETED),
            *[F.when(~is_deleted, column(name)).alias(name) for name in self.values],
            COMMIT_TIMESTAMP,
            COMMIT_VERSION,
            F.col(CHANGE_TYPE).alias(OPERATION),
        )


def archive_changes(
    feed: DataFrame,
    checkpoint: str,
    archive: EventLog,
    keys: Sequence[str],
    value_columns: Sequence[str],
    deleted_flag: str = DELETED_FLAG,
) -> EventLog:
    """Append a streaming feed's deduplicated changes to an archive, with bronze operation codes."""
    changes = feed.filter(is_change()).select(
        *columns(keys),
        COMMIT_VERSION,
        F.col(CHANGE_TYPE).alias("change_type"),
        COMMIT_TIMESTAMP,
        operation_code(deleted_flag).alias(OPERATION),
        *columns(value_columns),
    )
    dedup_keys = [*keys, COMMIT_VERSION, "change_type"]
    archive.create(changes)
    drain(
        changes,
        checkpoint,
        lambda df, batch: archive.append_unseen(df, dedup_keys, batch),
    )
    return archive
