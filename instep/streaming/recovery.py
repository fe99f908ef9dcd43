"""Recovery from the two events that invalidate a raw table's checkpoint: a full reload and a missing change feed."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from instep.operators.diff import diff_snapshots
from instep.sources import storage
from instep.sources.catalogs import RawTable
from instep.sources.feeds import Source
from instep.sources.journal import Journal
from instep.sources.tables import KeyedTable
from instep.streaming.drain import BatchHandler, drain_in_order

logger = logging.getLogger(__name__)

NO_RECOVERY = "none"
RESYNC = "resync"
MISSING_FEED = "missing_feed"

# The error classes that Delta Lake raises in a running stream for these two failures.
FORMAT_ERRORS = {
    "DIFFERENT_DELTA_TABLE_READ_BY_STREAMING_SOURCE": RESYNC,
    "DELTA_MISSING_CHANGE_DATA": MISSING_FEED,
}

PurgeHandler = Callable[[DataFrame], object]


class ResumePlan(NamedTuple):
    """The feed to read for a raw table, its checkpoint, and the recovery action taken."""

    feed: Source
    checkpoint: str
    recovery: str


@dataclass(frozen=True)
class _SourceState:
    """The state of a raw table as of the last run.

    Attributes:
        witness: A sentinel feed file, with its size and timestamp in ``stamp``. Feeds are append-only, so both are stable.
        feeds, outages: Counts of table replacements and feed outages, used to number the checkpoints.
        snapshot: A digest of the last seen files while the feed is missing; None otherwise.
    """

    load: str
    path: str | None = None
    witness: str | None = None
    stamp: str | None = None
    feeds: int = 0
    outages: int = 0
    snapshot: str | None = None


def track_snapshots(
    mirror: KeyedTable,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    at: datetime | None = None,
) -> Source:
    """Derive a change feed from snapshots of a table that has no feed of its own.

    The first snapshot is emitted as inserts. Each later snapshot adds one commit containing its
    diff against the previous one. ``at`` is the snapshot timestamp and defaults to the current time.
    """
    if mirror.exists():
        mirror.commit(
            diff_snapshots(mirror.widen(snapshot_df.schema).read(), snapshot_df, keys),
            at=at,
        )
    return mirror.load(snapshot_df, keys, at).feed()


def resume(
    raw_table: RawTable,
    keys: Sequence[str],
    checkpoint_root: str,
    purge: PurgeHandler | None,
    replaced: bool = False,
) -> ResumePlan:
    """Detect whether a raw table was replaced or lost its feed since the last run, and prepare to resume reading.

    * Replaced: the feed moved or lost a file but still starts at version 0, or the table's ``load`` identifier
      changed. A new checkpoint is used. Keys dropped by the reload never produce delete events, so ``purge`` is
      called with the new rows first, and again if the job stops before the replay starts. Expiry of the oldest
      commits does not count as a replacement.
    * Missing feed: a feed is derived from the current rows, with a new checkpoint for each outage. If the original
      feed is restored, it resumes from its own checkpoint.
    """
    source = raw_table.source
    journal = Journal(raw_table.source.spark, f"{checkpoint_root}/source")
    last_entry = journal.last()
    previous_state = (
        _SourceState(**last_entry) if last_entry else _SourceState(raw_table.load)
    )
    state = replace(previous_state, load=raw_table.load)
    recovery = NO_RECOVERY
    replaced = replaced or raw_table.load != previous_state.load

    if source.is_feed:
        is_intact = (
            previous_state.witness is None
            or storage.get_file_signature(source.spark, previous_state.witness)
            == previous_state.stamp
        )
        feed_changed = bool(last_entry) and not (
            source.path == previous_state.path and is_intact
        )
        replaced = replaced or (feed_changed and source.opens_with_load())
        if feed_changed or previous_state.witness is None:
            sentinel_file = source.first_file()
            state = replace(
                state,
                witness=sentinel_file,
                stamp=sentinel_file
                and storage.get_file_signature(source.spark, sentinel_file),
            )
        state = replace(
            state,
            path=source.path,
            snapshot=None,
            feeds=previous_state.feeds
            + (replaced or source.path != previous_state.path),
        )
    elif replaced or previous_state.snapshot is None:
        logger.warning("%s has no change feed: deriving one from its rows", source.path)
        state = replace(
            state,
            feeds=previous_state.feeds + replaced,
            outages=previous_state.outages + 1,
            snapshot="",
        )
        recovery = MISSING_FEED

    if replaced:
        logger.warning("%s was reloaded: purging orphans and replaying it", source.path)
        recovery = RESYNC
        if purge:
            purge(raw_table.rows(keys))

    checkpoint = source.checkpoint_in(f"{checkpoint_root}/feed-{state.feeds}")
    if not source.is_feed:
        checkpoint = f"{checkpoint_root}/outage-{state.outages}"
        digest = source.digest_of_files()
        mirror = KeyedTable(source.spark, f"{checkpoint}_mirror")
        source = (
            mirror.feed()
            if digest and digest == state.snapshot
            else track_snapshots(mirror, source.read(), keys)
        )
        state = replace(state, snapshot=digest)
    if asdict(state) != last_entry:
        journal.add(asdict(state))
    return ResumePlan(source, checkpoint, recovery)


def follow(
    raw_table: RawTable,
    keys: Sequence[str],
    checkpoint_root: str,
    handler: BatchHandler,
    purge: PurgeHandler,
) -> ResumePlan:
    """Call ``resume`` on a raw table and process its pending change records with ``handler``.

    If the table format reports a reload or missing feed only at read time, recover and retry once. All other errors
    are re-raised.
    """

    def resume_and_drain(table: RawTable, replaced: bool = False) -> ResumePlan:
        plan = resume(table, keys, checkpoint_root, purge, replaced)
        drain_in_order(plan.feed.change_stream(), plan.checkpoint, handler)
        return plan

    try:
        return resume_and_drain(raw_table)
    except PySparkException as exc:
        recovery = next(
            (
                action
                for error_class, action in FORMAT_ERRORS.items()
                if error_class in str(exc)
            ),
            None,
        )
        if recovery == RESYNC:
            return resume_and_drain(raw_table, replaced=True)
        if recovery == MISSING_FEED and raw_table.snapshot:
            return resume_and_drain(replace(raw_table, source=raw_table.snapshot))
        raise
