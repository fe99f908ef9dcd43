"""Backfill a long change feed in time ranges instead of one large batch.

Each period streams the live feed with its own checkpoint and is never marked complete. Rerunning a job therefore
applies any late-arriving data, regardless of which period it falls in.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from instep.operators.frames import union_with_label
from instep.sources.feeds import Source
from instep.sources.tables import KeyedTable, Table


class Period(NamedTuple):
    """A commit time range ``[since, before)``, where None means unbounded. Periods are numbered from 1."""

    number: int
    since: datetime | None
    before: datetime | None

    def of(self, feed: Source) -> Source:
        """Filter a feed to the commits in this period."""
        return feed.committed(self.since, self.before)


ALL_TIME = Period(1, None, None)


def split_into_periods(*boundaries: datetime) -> list[Period]:
    """Return consecutive periods split at the given timestamps. The first and last are open-ended."""
    return [
        Period(number, *bounds)
        for number, bounds in enumerate(pairwise([None, *sorted(boundaries), None]), 1)
    ]


def snapshot_after_each_run(
    table: KeyedTable, runs: Mapping[int, Callable[[], object]]
) -> DataFrame:
    """Execute the runs in order and return the union of the table's snapshots after each, labeled by ``run_no``.

    Every snapshot but the last is saved next to the table and reused until that run or an earlier one has new input.
    """
    snapshots, initial_version = {}, table.version
    for run_no, run in runs.items():
        run()
        snapshot = (
            table
            if run_no == max(runs)
            else Table(table.spark, f"{table.path}_after_run_{run_no}")
        )
        if snapshot is not table and (
            table.version != initial_version or not snapshot.exists()
        ):
            snapshot.overwrite(table.read())
        snapshots[run_no] = snapshot.read()
    return union_with_label("run_no", snapshots)
