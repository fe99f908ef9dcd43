"""Stage rows until they are ready to be merged into silver."""

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.changes import DELETE, OPERATION
from instep.functions.columns import column
from instep.operators.frames import Transform
from instep.operators.merge import Merge
from instep.sources.named import MergeTarget
from instep.sources.storage import IterationCheckpointer, cached
from instep.sources.tables import Table
from instep.sources.versions import Declaration


@dataclass(frozen=True, kw_only=True)
class StagedJoin:
    """Moves changes from a staging table into a target once a join matches them to their parent rows.

    The join result is materialized once and used for both the merge and the purge, so no staged row is removed
    without being merged. Caching is not enough: recomputation after executor loss could match a parent that
    arrived in the meantime. The target is written first. If the job fails before the purge, the rows remain
    staged and the next run merges them again. The merge must therefore be idempotent: it must not increment
    the target's existing values.

    Attributes:
        join: Joins staged rows to their parents. Must preserve the staging table's key.
        merge: Merge applied to every row of the join result.
        flag: Boolean column in the join result that indicates whether the parent was found. A staged row is
            purged if the flag is true, or if it is false on a delete, which needs no parent. If None, every row
            in the join result is purged.
        keeps_rows: Declares that the join returns each staged row exactly once with its columns unchanged, as a
            left join on the parent's key does. Pending rows are then taken from the join result.
    """

    stage: MergeTarget
    target: MergeTarget
    join: Transform
    merge: Merge
    declared: Declaration | None = None
    flag: str | None = "flag"
    keeps_rows: bool = False

    def run(self) -> MergeTarget:
        """Join and merge the staged rows, purge the resolved ones, and return the target."""
        self.target.ensure(self.declared)
        if not self.stage.ensure(None).is_blank():
            with closing(IterationCheckpointer()) as checkpointer:
                joined_df = checkpointer.save(self.join(self.stage.read()))
                self.target.merge(joined_df, self.merge, like=joined_df)
                is_resolved = self._is_resolved()
                pending_df = (
                    joined_df.filter(~is_resolved.eqNullSafe(True))
                    if self.keeps_rows
                    else None
                )
                self.stage.discard(joined_df.filter(is_resolved), rest=pending_df)
        return self.target

    def _is_resolved(self) -> Column:
        if self.flag is None:
            return F.lit(True)
        return column(self.flag) | (~column(self.flag) & (F.col(OPERATION) == DELETE))


def route_rows(
    df: DataFrame, condition: Column, accepted_table: Table, rejected_table: Table
) -> None:
    """Overwrite one table with the rows matching ``condition`` and the other with the rest, computing ``df`` once."""
    condition = condition.eqNullSafe(True)
    with cached(df):
        accepted_table.overwrite(df.filter(condition))
        rejected_table.overwrite(df.filter(~condition))
