"""Operators that reduce a change feed to table state."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.errors import NotAFeed
from instep.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    DELETED_FLAG,
    FEED_COLUMNS,
    PREIMAGE,
    is_change,
    is_hard_or_soft_delete,
    is_type,
)
from instep.functions.columns import columns, any_differ_sql, all_equal_sql
from instep.functions.times import moment
from instep.operators.frames import get_first_per_key
from instep.operators.skew import apply_per_key

IS_LIVE = "__is_live"
PERIOD = "__period"
NEXT_PERIOD = "__next_period"


def require_feed(column_names: Sequence[str], label: str = "The input") -> None:
    """Raise ``NotAFeed`` if any change feed metadata column is missing from ``column_names``."""
    missing = [name for name in FEED_COLUMNS if name not in column_names]
    if missing:
        raise NotAFeed(f"{label} is not a change feed: it lacks {', '.join(missing)}")


def committed(
    feed: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Filter a feed by commit timestamp, from ``since`` (inclusive) to ``before`` (exclusive)."""
    if since:
        feed = feed.filter(F.col(COMMIT_TIMESTAMP) >= moment(since))
    if before:
        feed = feed.filter(F.col(COMMIT_TIMESTAMP) < moment(before))
    return feed


def _get_ordering_columns(order_by: str | None) -> list[str]:
    return columns([order_by, *FEED_COLUMNS] if order_by else FEED_COLUMNS)


def get_latest_changes(
    feed: DataFrame, keys: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Return the latest insert, update or delete for each key.

    ``order_by`` names a column that takes precedence over commit order; nulls in it sort as oldest.
    """
    require_feed(feed.columns)
    return get_first_per_key(
        feed.filter(is_change()),
        keys,
        [f"{name} DESC" for name in _get_ordering_columns(order_by)],
    )


def get_live_rows(
    feed: DataFrame, keys: Sequence[str], flag: str | None = DELETED_FLAG
) -> DataFrame:
    """Return the current table state: the latest change for each key, unless it is a hard or soft delete."""
    return get_latest_changes(feed, keys).filter(~is_hard_or_soft_delete(flag))


def compact_feed(feed: DataFrame, keys: Sequence[str], before: datetime) -> DataFrame:
    """Compact a feed while preserving the table state at every point in time from ``before`` onward.

    Older rows are reduced to the latest change per key. Deletes are retained for consumers that still have the key.
    """
    return get_latest_changes(committed(feed, before=before), keys).unionByName(
        committed(feed, since=before)
    )


def get_known_keys(
    feed: DataFrame, keys: Sequence[str], flag: str | None = DELETED_FLAG
) -> DataFrame:
    """Return one row for every key that appears in the feed. Where ``IS_LIVE`` is true, it is the live row."""
    require_feed(feed.columns)
    preimages_last = [
        f"{CHANGE_TYPE} = '{PREIMAGE}'",
        *(f"{name} DESC" for name in FEED_COLUMNS),
    ]
    return get_first_per_key(feed, keys, preimages_last).withColumn(
        IS_LIVE, is_change() & ~is_hard_or_soft_delete(flag)
    )


def get_earliest_preimages(
    feed: DataFrame, keys: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Return the pre-image of each key's first update in the feed."""
    return get_first_per_key(
        feed.filter(is_type(PREIMAGE)), keys, _get_ordering_columns(order_by)
    )


def get_retracted_values(
    feed: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    order_by: str | None = None,
) -> DataFrame:
    """Return the earliest pre-images whose ``compare_cols`` values do not match the key's latest change."""
    old_df = get_earliest_preimages(feed, keys, order_by).alias("old")
    new_df = get_latest_changes(feed, keys, order_by).alias("new")
    is_unchanged = f"{all_equal_sql(keys, 'old', 'new')} AND NOT {any_differ_sql(compare_cols, 'old', 'new')}"
    return old_df.join(new_df, F.expr(is_unchanged), "left_anti")


def get_live_rows_by_period(
    feed: DataFrame,
    keys: Sequence[str],
    period: Column,
    flag: str | None = DELETED_FLAG,
) -> DataFrame:
    """Return each key's live row at the end of every period in which it changed.

    A row is valid from ``PERIOD`` until ``NEXT_PERIOD`` (exclusive), or indefinitely if that is null. Changes
    are deduplicated first, so even a hot key's window partition has at most one row per period.
    """
    next_period = F.lead(PERIOD).over(
        Window.partitionBy(*columns(keys)).orderBy(PERIOD)
    )

    def get_period_end_states(changes_df: DataFrame) -> DataFrame:
        return get_latest_changes(
            changes_df.withColumn(PERIOD, period), [*keys, PERIOD]
        ).withColumn(NEXT_PERIOD, next_period)

    return apply_per_key(feed, keys, get_period_end_states).filter(
        ~is_hard_or_soft_delete(flag)
    )


def get_live_rows_as_of(
    feed: DataFrame,
    keys: Sequence[str],
    timestamps: Sequence[datetime],
    flag: str | None = DELETED_FLAG,
) -> DataFrame:
    """Return a table snapshot for each timestamp, identified by ``as_of``, in a single scan of the feed."""
    cutoffs = [moment(timestamp) for timestamp in sorted(set(timestamps))]
    commit_time = F.col(COMMIT_TIMESTAMP)
    first_visible_at = F.coalesce(
        *[F.when(commit_time <= cutoff, cutoff) for cutoff in cutoffs]
    )
    states_df = get_live_rows_by_period(
        feed.filter(commit_time <= cutoffs[-1]), keys, first_visible_at, flag
    )
    return (
        states_df.withColumn("as_of", F.explode(F.array(*cutoffs)))
        .filter(
            f"as_of >= {PERIOD} AND ({NEXT_PERIOD} IS NULL OR as_of < {NEXT_PERIOD})"
        )
        .drop(PERIOD, NEXT_PERIOD)
    )
