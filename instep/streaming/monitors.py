"""Streaming monitors for change feeds: change volume, freshness, and whether related changes arrive together.

Redelivered rows are deduplicated and late-arriving rows are always counted. Each monitor logs the events it has
processed, with only the columns it needs, in a table next to its output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from instep.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETED_FLAG,
    INSERT,
    POSTIMAGE,
    is_change,
    is_hard_or_soft_delete,
    is_type,
)
from instep.functions.columns import columns
from instep.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    whole_seconds_between,
)
from instep.operators.diff import diff_snapshots
from instep.operators.frames import union_all
from instep.operators.joins import lookup
from instep.operators.merge import Merge, increment_assignments, copy_assignments
from instep.operators.timeline import Timeline, as_of_join
from instep.sources.feeds import Source
from instep.sources.logs import EventLog
from instep.sources.storage import cached
from instep.sources.tables import KeyedTable, Table
from instep.sources.versions import Batch, Declaration
from instep.streaming.drain import drain


def monitor_change_rates(
    source: Source,
    checkpoint: str,
    rates: KeyedTable,
    keys: Sequence[str],
    tenant: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    deleted_flag: str = DELETED_FLAG,
) -> KeyedTable:
    """Maintain per-tenant insert, update and delete counts over sliding windows of commit time."""
    is_deleted = is_hard_or_soft_delete(deleted_flag)
    conditions = {
        "inserts": is_type(INSERT) & ~is_deleted,
        "updates": is_type(POSTIMAGE) & ~is_deleted,
        "removals": is_deleted,
    }
    merge_keys = [tenant, "window_start"]
    dedup_keys = list(dict.fromkeys([tenant, *keys, COMMIT_VERSION, CHANGE_TYPE]))
    merge_spec = Merge(
        "update_insert",
        merge_keys,
        copy_assignments(*merge_keys) | increment_assignments(*conditions),
        unique_source=True,
    )

    def count_by_window(changes: DataFrame) -> DataFrame:
        grouped = changes.groupBy(
            tenant, F.window(COMMIT_TIMESTAMP, window_duration, slide_duration)
        )
        counts = grouped.agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        return counts.select(
            tenant, F.col("window.start").alias("window_start"), *conditions
        )

    def process_batch(changes: DataFrame, batch: Batch) -> None:
        rates.merge(
            count_by_window(
                EventLog.beside(rates).append_unseen(changes, dedup_keys, batch)
            ),
            merge_spec,
            batch,
        )

    stream = (
        source.select(tenant, *keys, deleted_flag).change_stream().filter(is_change())
    )
    rates.ensure(Declaration(count_by_window(stream).schema, merge_keys))
    drain(stream, checkpoint, process_batch)
    return rates


def compute_freshness(
    commits: DataFrame, tenant: str, stale_after: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute each tenant's progress, longest commit gap, and lag in seconds behind the most up-to-date tenant."""
    commit_ts = F.col(COMMIT_TIMESTAMP)
    previous_ts = F.col("previous")
    with_previous_df = Timeline([tenant], COMMIT_TIMESTAMP, [COMMIT_VERSION]).apply(
        commits.select(tenant, COMMIT_VERSION, commit_ts),
        lambda df, timeline: timeline.with_previous(
            df.distinct(), {"previous": commit_ts}
        ),
    )
    status_df = with_previous_df.groupBy(tenant).agg(
        F.count_distinct(COMMIT_VERSION).alias("commits"),
        F.max(COMMIT_VERSION).alias("last_version"),
        F.max(commit_ts).alias("last_commit"),
        F.max(
            F.when(
                previous_ts < commit_ts, whole_seconds_between(previous_ts, commit_ts)
            )
        ).alias("longest_gap_seconds"),
    )
    lag_seconds = whole_seconds_between(
        F.col("last_commit"), commits.agg(F.max(commit_ts)).scalar()
    )
    return status_df.withColumn("behind_seconds", lag_seconds).withColumn(
        "stale", F.col("behind_seconds") > stale_after
    )


def monitor_freshness(
    source: Source,
    checkpoint: str,
    status: Table,
    tenant: str,
    stale_after: int = SECONDS_PER_DAY,
) -> Table:
    """Maintain the ``compute_freshness`` result, recomputed from a log with one row per commit, not per change."""
    event_log = EventLog.beside(status)

    def process_batch(commits: DataFrame, batch: Batch) -> None:
        event_log.append_unseen(commits, commits.columns, batch)
        status.overwrite(compute_freshness(event_log.read(), tenant, stale_after))

    stream = source.change_stream().select(tenant, COMMIT_VERSION, COMMIT_TIMESTAMP)
    if not status.exists():
        status.ensure(Declaration(compute_freshness(source.template(), tenant).schema))
    drain(stream, checkpoint, process_batch)
    return status


def _aggregate_spans(
    changes: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Aggregate changes per key and tumbling window of ``gap_seconds``. Each span falls within a single burst."""
    return (
        changes.groupBy(
            *columns(keys), F.window(COMMIT_TIMESTAMP, f"{gap_seconds} seconds")
        )
        .agg(
            F.min(COMMIT_TIMESTAMP).alias("first_commit"),
            F.max(COMMIT_TIMESTAMP).alias("last_commit"),
            F.count("*").alias("changes"),
        )
        .drop("window")
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Merge spans that are at most ``gap_seconds`` apart. Each key has at most two spans per tumbling window."""
    window_spec = Window.partitionBy(*columns(keys)).orderBy("first_commit")
    previous_end = F.max("last_commit").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = previous_end.isNull() | (
        F.col("first_commit")
        > previous_end + F.make_dt_interval(secs=F.lit(gap_seconds))
    )
    return (
        spans.withColumn("opens", is_new_burst)
        .withColumn("burst", F.count_if("opens").over(window_spec))
        .groupBy(*columns(keys), "burst")
        .agg(
            F.min("first_commit").alias("first_commit"),
            F.max("last_commit").alias("last_commit"),
            F.sum("changes").alias("changes"),
        )
        .drop("burst")
    )


def monitor_bursts(
    source: Source,
    checkpoint: str,
    bursts: KeyedTable,
    keys: Sequence[str],
    gap_seconds: int = SECONDS_PER_HOUR,
) -> KeyedTable:
    """Sessionize each key's changes into bursts of one or more changes at most ``gap_seconds`` apart.

    New changes are merged with the key's existing bursts, so a late-arriving change can combine two of them.
    """

    def process_batch(changes: DataFrame, batch: Batch) -> None:
        new_changes = EventLog.beside(bursts).append_unseen(
            changes, [*keys, COMMIT_VERSION, CHANGE_TYPE], batch
        )
        affected_keys = new_changes.select(columns(keys)).distinct()
        existing_df = bursts.read_near(affected_keys, keys).join(
            affected_keys, list(keys), "left_semi"
        )
        updated_df = _merge_spans(
            existing_df.unionByName(_aggregate_spans(new_changes, keys, gap_seconds)),
            keys,
            gap_seconds,
        )
        bursts.commit(diff_snapshots(existing_df, updated_df, bursts.keys), batch)

    stream = source.select(*keys).change_stream().filter(is_change())
    bursts.ensure(
        Declaration(
            _aggregate_spans(stream, keys, gap_seconds).schema, [*keys, "first_commit"]
        )
    )
    drain(stream, checkpoint, process_batch)
    return bursts


def monitor_parent_pairing(
    children: Source,
    parents: Source,
    checkpoint: str,
    pairs: KeyedTable,
    child_keys: Sequence[str],
    on: Sequence[str],
    tolerance: int = SECONDS_PER_HOUR,
) -> KeyedTable:
    """Match each child insert to its parent's earliest insert within ``tolerance`` seconds before or after it.

    ``parent_commit`` is null until a matching insert arrives. Each batch rematches only the children that
    share a parent key with it and were committed within ``tolerance`` of its time range.
    """
    event_log = EventLog.beside(pairs)
    commit_ts = F.col(COMMIT_TIMESTAMP)
    tolerance_interval = F.make_dt_interval(secs=F.lit(tolerance))
    merge_keys = list(dict.fromkeys([*on, *child_keys, COMMIT_VERSION]))

    def read_inserts(
        source: Source, column_names: Sequence[str], is_child: bool
    ) -> DataFrame:
        inserts_df = source.change_stream().filter(is_type(INSERT))
        return inserts_df.select(
            *columns(column_names), commit_ts, F.lit(is_child).alias("is_child")
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_events = event_log.append(batch_df.distinct(), batch)
        # Double the margin: rematched children may be one tolerance from the batch, and their parents one further.
        candidates_df = event_log.read_around(new_events, on, margin=2 * tolerance)
        candidates_df = lookup(
            candidates_df,
            new_events.select(columns(on)).distinct(),
            on,
            [*merge_keys, COMMIT_TIMESTAMP],
            "left_semi",
        )
        time_range = new_events.agg(
            F.array(
                F.min(commit_ts) - tolerance_interval,
                F.max(commit_ts) + tolerance_interval,
            )
        ).scalar()
        with cached(candidates_df):
            child_df = candidates_df.filter(
                F.col("is_child") & commit_ts.between(time_range[0], time_range[1])
            )
            child_df = child_df.select(
                *columns(merge_keys),
                commit_ts.alias("child_commit"),
                (commit_ts - tolerance_interval).alias("from"),
            ).distinct()
            parent_df = candidates_df.filter("NOT is_child").select(
                *columns(on), commit_ts.alias("parent_commit")
            )
            joined_df = as_of_join(
                child_df,
                "from",
                parent_df,
                Timeline(on, "parent_commit", backward=True),
                merge_keys,
                like=candidates_df,
            )
            matched_commit = F.when(
                F.col("parent_commit") <= F.col("child_commit") + tolerance_interval,
                F.col("parent_commit"),
            )
            merge_spec = Merge(
                "update_insert", merge_keys, skip_unchanged=True, unique_source=True
            )
            pairs.merge(
                joined_df.withColumn("parent_commit", matched_commit).drop("from"),
                merge_spec,
                batch,
            )

    stream = union_all(
        [read_inserts(children, merge_keys, True), read_inserts(parents, on, False)]
    )
    template_df = stream.select(
        *columns(merge_keys),
        commit_ts.alias("child_commit"),
        commit_ts.alias("parent_commit"),
    )
    pairs.ensure(Declaration(template_df.schema, merge_keys))
    drain(stream, checkpoint, process_batch)
    return pairs
