"""Time travel queries and diffs between table snapshots."""

from pyspark.sql import DataFrame, SparkSession

from instep.bookkeeping.books import (
    APRIL,
    FEBRUARY,
    JANUARY,
    JUNE,
    KEYS,
    MARCH,
    MAY,
    RELOADED_AT,
    Books,
)
from instep.functions.changes import CHANGE_TYPE, COMMIT_VERSION, is_flagged
from instep.operators import diff
from instep.operators.changes import compact_feed, get_live_rows_as_of
from instep.sources.feeds import Source
from instep.streaming.recovery import track_snapshots

# Columns tracked across invoice snapshots.
SNAPSHOT_COLUMNS = ["invoice_id", "person_id", "status", "amount"]


def table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice snapshots as of the start of February, April and June."""
    snapshots = get_live_rows_as_of(
        Books(spark, data_dir).feed("invoice"), KEYS["invoice"], [FEBRUARY, APRIL, JUNE]
    )
    return snapshots.select(
        "as_of", "invoice_id", "person_id", "status", "amount", COMMIT_VERSION
    )


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each invoice's status and amount changes from March through May into one reversible net change."""
    feed = Books(spark, data_dir).feed("invoice")
    return diff.compute_net_changes(
        feed, KEYS["invoice"], ["status", "amount"], since=MARCH, before=JUNE
    )


def feed_compaction(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a compacted invoice feed with one change per key before May, so new replicas have less to replay."""
    books = Books(spark, data_dir, out)
    return books.write(
        "bronze/invoice_feed_compacted",
        compact_feed(books.feed("invoice"), KEYS["invoice"], before=MAY),
    )


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of person name, unit and email changes, with one row per update and changed column."""
    feed = Books(spark, data_dir).feed("person")
    return diff.get_column_changes(
        feed, KEYS["person"], ["surname", "given_name", "unit_guid", "email"]
    )


def build_invoice_snapshot_feed(books: Books) -> Source:
    """Build a two-commit feed: the start-of-year business invoice snapshot, then its diff to the reloaded table."""
    initial_df = books.read("invoice_target").select(SNAPSHOT_COLUMNS)
    reloaded_df = (
        books.read("invoice_reload").filter(~is_flagged()).select(SNAPSHOT_COLUMNS)
    )
    snapshot_table = books.keyed("bronze/invoice_snapshots").load(
        initial_df, KEYS["invoice"], at=JANUARY
    )
    return track_snapshots(snapshot_table, reloaded_df, KEYS["invoice"], at=RELOADED_AT)


def snapshot_diff(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the diff from the business invoice table to the reloaded raw table as a single feed commit."""
    feed = build_invoice_snapshot_feed(Books(spark, data_dir, out))
    return feed.from_version(1).read().select(*SNAPSHOT_COLUMNS, CHANGE_TYPE)
