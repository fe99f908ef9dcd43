"""Gold layer: SCD Type 2 dimensions maintained from a change feed, with support for out-of-order changes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.changes import CHANGE_TYPE, DELETE, is_change
from instep.functions.columns import columns
from instep.operators.diff import diff_snapshots
from instep.operators.history import END, START_AT, Versioning, build_versions
from instep.operators.joins import lookup
from instep.operators.merge import Merge
from instep.sources.feeds import Source
from instep.sources.logs import EventLog
from instep.sources.named import MergeTarget, NamedTable
from instep.sources.storage import cached
from instep.sources.tables import Table
from instep.sources.versions import Batch, Declaration
from instep.streaming.drain import drain

_SINCE = "__since"


@dataclass(frozen=True, kw_only=True)
class DimensionStream:
    """Maintains an SCD Type 2 dimension, keyed by the rule's keys and ``__START_AT``.

    Deletes do not produce a version row, so the dimension alone is not enough to sequence late-arriving changes.
    Source events are therefore logged in a sibling table, or next to the checkpoint if the dimension is a
    catalog table. Each batch rebuilds the history of every affected key from its earliest new event onward,
    and writes only the versions that changed.

    Attributes:
        columns: The dimension schema as DDL. If None, it is inferred from the rule and the feed.
        surrogate: Name of a bigint column that holds a unique, stable surrogate key for each version.
    """

    source: Source
    checkpoint: str
    dimension: MergeTarget
    rule: Versioning
    columns: str | None = None
    surrogate: str | None = None

    def run(self) -> MergeTarget:
        """Apply all pending changes and return the dimension."""
        events = self.rule.events(self.source.change_stream())
        if not self.dimension.exists():
            self.dimension.ensure(self._declaration())
        drain(events, self.source.checkpoint_in(self.checkpoint), self._apply)
        return self.dimension

    @property
    def _version_key(self) -> list[str]:
        return [*self.rule.keys, START_AT]

    @property
    def _log(self) -> EventLog:
        if isinstance(self.dimension, NamedTable):
            return EventLog(
                Table(self.source.spark, f"{self.checkpoint.rstrip('/')}_events"),
                START_AT,
            )
        return EventLog.beside(self.dimension, START_AT)

    def _declaration(self) -> Declaration:
        if self.columns:
            return Declaration(self.columns, self._version_key, self.surrogate)
        inferred_schema = build_versions(self.source.template(), self.rule).schema
        return Declaration.numbered(inferred_schema, self._version_key, self.surrogate)

    def _apply(self, events: DataFrame, batch: Batch) -> None:
        new_events = self._log.append(events, batch)
        # An empty dimension may still have logged deletes, so only the log's first batch can skip the history lookup.
        if self._log.table.version_of(batch.writer) == 0 and self.dimension.is_blank():
            self._replace(
                self.dimension.read(), self.rule.versions_of(new_events), batch
            )
        elif not self.dimension.has_written(batch):
            self._revise(new_events, batch)

    def _revise(self, new_events: DataFrame, batch: Batch) -> None:
        keys = self.rule.keys
        earliest_per_key = new_events.groupBy(columns(keys)).agg(
            F.min(START_AT).alias(_SINCE)
        )
        log_df = self._log.read_since(new_events, keys)
        dimension_df = self.dimension.read_near(new_events, keys)
        replay_df = lookup(log_df, earliest_per_key, keys, [START_AT], "inner").filter(
            f"{START_AT} >= {_SINCE}"
        )
        affected_df = lookup(dimension_df, earliest_per_key, keys, [START_AT], "inner")
        with cached(replay_df), cached(
            affected_df.filter(f"{END} IS NULL OR {END} > {_SINCE}")
        ) as existing_df:
            rebuilt_df = self.rule.versions_of(replay_df.drop(_SINCE))
            closed_df = existing_df.filter(f"{START_AT} < {_SINCE}").withColumn(
                END, F.col(_SINCE)
            )
            self._replace(
                existing_df.drop(_SINCE),
                rebuilt_df.unionByName(closed_df.select(columns(rebuilt_df.columns))),
                batch,
            )

    def _replace(
        self, existing_df: DataFrame, updated_df: DataFrame, batch: Batch
    ) -> None:
        changes = diff_snapshots(existing_df, updated_df, self._version_key)
        if isinstance(self.dimension, NamedTable):
            merge_spec = Merge.of_changes(
                self._version_key,
                f"s.{CHANGE_TYPE} = '{DELETE}'",
                assign=updated_df.columns,
            )
            self.dimension.merge(changes.filter(is_change()), merge_spec)
        else:
            self.dimension.commit(changes, batch)
