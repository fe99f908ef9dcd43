"""Silver layer: an entity table maintained incrementally as the left join of two changing tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.changes import DELETED_FLAG, is_change, is_hard_or_soft_delete
from instep.functions.columns import column, columns
from instep.operators.changes import get_latest_changes
from instep.operators.joins import lookup
from instep.operators.merge import Merge
from instep.sources.feeds import Source
from instep.sources.storage import cached
from instep.sources.tables import KeyedTable
from instep.sources.versions import Batch, Declaration
from instep.streaming.drain import drain

_IS_REMOVED = "__gone"


@dataclass(frozen=True, kw_only=True)
class JoinedEntity:
    """Maintains one row per active child, with its parent's columns or nulls if it has no active parent.

    Each feed updates its own columns and has its own checkpoint, so the two can be processed in any
    order. Child changes are joined to a sibling lookup table of parents; parent changes are propagated
    to all matching child rows.

    Attributes:
        on: The parent key columns, which must appear in the child ``values`` under the same names.
        parent_values: Maps each entity column to its source column in the parent.
    """

    table: KeyedTable
    checkpoints: str
    children: Source
    keys: Sequence[str]
    values: Sequence[str]
    parents: Source
    on: Sequence[str]
    parent_values: Mapping[str, str]
    flag: str = DELETED_FLAG

    def run(self) -> KeyedTable:
        """Apply pending changes from both feeds."""
        self.follow_parents()
        self.follow_children()
        return self.table

    def follow_parents(self) -> None:
        """Apply pending changes from the parent feed."""
        self._create()
        feed = self.parents.select(*self.on, *self.parent_values.values(), self.flag)
        checkpoint = feed.checkpoint_in(f"{self.checkpoints}/parents")
        drain(feed.change_stream().filter(is_change()), checkpoint, self._apply_parents)

    def follow_children(self) -> None:
        """Apply pending changes from the child feed."""
        self._create()
        feed = self.children.select(*self.keys, *self.values, self.flag)
        checkpoint = feed.checkpoint_in(f"{self.checkpoints}/children")
        drain(
            feed.change_stream().filter(is_change()), checkpoint, self._apply_children
        )

    @property
    def _live_parents(self) -> KeyedTable:
        return KeyedTable(self.table.spark, f"{self.table.path}_parents")

    def _create(self) -> None:
        if self.table.exists():
            return
        parent_cols = [
            column(source).alias(name) for name, source in self.parent_values.items()
        ]
        parent_df = self.parents.template().select(*columns(self.on), *parent_cols)
        entity_df = (
            self.children.template()
            .select(columns([*self.keys, *self.values]))
            .join(parent_df, list(self.on))
        )
        self._live_parents.ensure(Declaration(parent_df.schema, self.on))
        self.table.ensure(
            Declaration(
                entity_df.select(*self.keys, *self.values, *self.parent_values).schema,
                self.keys,
            )
        )

    def _apply_parents(self, changes: DataFrame, batch: Batch) -> None:
        is_deleted = is_hard_or_soft_delete(self.flag)
        parent_cols = [
            F.when(~is_deleted, column(source)).alias(name)
            for name, source in self.parent_values.items()
        ]
        with cached(
            get_latest_changes(changes, self.on).select(
                *columns(self.on), *parent_cols, is_deleted.alias(_IS_REMOVED)
            )
        ) as latest_df:
            self._live_parents.merge(
                latest_df, _mirror(self.on, list(self.parent_values)), batch
            )
            if not self.table.is_blank():
                merge_spec = Merge(
                    "update",
                    self.on,
                    list(self.parent_values),
                    skip_unchanged=True,
                    unique_source=True,
                )
                self.table.merge(latest_df, merge_spec, batch)

    def _apply_children(self, changes: DataFrame, batch: Batch) -> None:
        child_cols = [
            *columns([*self.keys, *self.values]),
            is_hard_or_soft_delete(self.flag).alias(_IS_REMOVED),
        ]
        with cached(
            get_latest_changes(changes, self.keys).select(child_cols)
        ) as latest_df:
            joined_df = lookup(
                latest_df,
                self._live_parents.read_near(latest_df, self.on),
                self.on,
                self.keys,
            )
            self.table.merge(
                joined_df,
                _mirror(self.keys, [*self.values, *self.parent_values]),
                batch,
            )


def _mirror(keys: Sequence[str], values: Sequence[str]) -> Merge:
    return Merge.of_changes(
        keys,
        f"s.{_IS_REMOVED}",
        assign=[*keys, *values],
        skip_unchanged=True,
        unique_source=True,
    )
