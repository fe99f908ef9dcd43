"""Late-arriving dimensions, where facts can reference a member before it has been replicated."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.changes import is_hard_or_soft_delete
from instep.functions.columns import columns, all_not_null_sql
from instep.operators.changes import get_latest_changes
from instep.operators.frames import union_all
from instep.operators.merge import Merge, copy_assignments
from instep.sources.feeds import Source
from instep.sources.tables import KeyedTable
from instep.sources.versions import Batch, Declaration
from instep.streaming.drain import drain

IS_INFERRED = "is_inferred"
WAS_INFERRED = "was_inferred"


@dataclass(frozen=True)
class InferredMemberDimension:
    """A dimension with one row and surrogate key per member; an alternative to staging early-arriving facts.

    A key first seen in the facts gets a placeholder row with ``is_inferred`` set. When the member arrives, that row
    is updated and keeps its surrogate key, so no facts need rewriting. ``was_inferred`` stays set.
    """

    table: KeyedTable
    keys: Sequence[str]
    surrogate: str

    def follow(
        self,
        members: Source,
        attribute_cols: Sequence[str],
        facts: Source,
        checkpoint_dir: str,
    ) -> KeyedTable:
        """Call ``load`` on new member changes, ignoring deletes, and then on new facts."""

        def get_latest_members(changes_df: DataFrame) -> DataFrame:
            return get_latest_changes(
                changes_df.filter(~is_hard_or_soft_delete()), self.keys
            ).select(columns([*self.keys, *attribute_cols]))

        def process_members(changes_df: DataFrame, batch: Batch) -> None:
            self.load(get_latest_members(changes_df), facts.template(), batch)

        def process_facts(facts_df: DataFrame, *batches: Batch) -> None:
            self.load(get_latest_members(members.template()), facts_df, *batches)

        drain(
            members.change_stream(),
            members.checkpoint_in(f"{checkpoint_dir}/members"),
            process_members,
        )
        drain(
            facts.stream().select(columns(self.keys)),
            facts.checkpoint_in(f"{checkpoint_dir}/facts"),
            process_facts,
        )
        if not self.table.exists():
            process_facts(facts.template())
        return self.table

    def load(
        self, members_df: DataFrame, facts_df: DataFrame, *batches: Batch
    ) -> KeyedTable:
        """Upsert members, which must be unique by key, and insert an inferred member for each unmatched fact key."""
        fact_keys_df = (
            facts_df.select(columns(self.keys))
            .filter(all_not_null_sql(self.keys))
            .distinct()
        )
        inferred_df = fact_keys_df.join(
            members_df, list(self.keys), "left_anti"
        ).withColumn(IS_INFERRED, F.lit(True))
        updates_df = union_all(
            [members_df.withColumn(IS_INFERRED, F.lit(False)), inferred_df]
        )
        updates_df = updates_df.withColumn(WAS_INFERRED, F.col(IS_INFERRED))
        self.table.ensure(
            Declaration.numbered(updates_df.schema, self.keys, self.surrogate)
        )

        merge_spec = Merge(
            "update_insert",
            self.keys,
            copy_assignments(*updates_df.columns)
            | {WAS_INFERRED: f"coalesce(t.{WAS_INFERRED}, s.{WAS_INFERRED})"},
            update_if=f"NOT s.{IS_INFERRED}",
            skip_unchanged=True,
            unique_source=True,
        )
        return self.table.merge(updates_df, merge_spec, *batches)
