"""Replica recovery after a source loses its change feed or is fully reloaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.bookkeeping.books import (
    INVOICE_COLUMNS,
    RELOADED_AT,
    TENANT,
    Books,
    get_source_name,
)
from instep.bookkeeping.bronze.replicas import build_invoice_replica
from instep.bookkeeping.bronze.tenants import (
    UNIFIED_COLUMNS,
    merge_vouchers,
    split_feed_by_tenant,
)
from instep.functions.changes import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    OPERATION,
    is_change,
    is_type,
)
from instep.sources.catalogs import RawTable
from instep.sources.versions import Batch
from instep.streaming.replica import PURGE

# The only tenant whose vouchers were replaced by the connector's second full load.
RELOADED_TENANT = "alder_dbo"


def recover_missing_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replicate invoices from their change feed, then fall back to a plain table once the feed is unavailable."""
    books = Books(spark, data_dir, out)
    replica = build_invoice_replica(books)
    checkpoint_dir = books.checkpoint("invoice")
    replica.follow(RawTable(books.source("invoice_feed")), checkpoint_dir)
    replica.follow(RawTable(books.source("invoice_reload")), checkpoint_dir)
    return replica.table.read().select(*INVOICE_COLUMNS, OPERATION)


def recover_resync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replicate invoices, resync the replica after the reload, and return the outcome for each key."""
    books = Books(spark, data_dir, out)
    replica = build_invoice_replica(books)
    checkpoint_dir = books.checkpoint("invoice")
    replica.follow(RawTable(books.source("invoice_feed")), checkpoint_dir)
    reloaded = RawTable(books.source("invoice_reload").as_inserts(RELOADED_AT))
    purge_version = replica.follow(reloaded, checkpoint_dir).version_of(PURGE)

    outcome = (
        F.when(F.col(COMMIT_VERSION) == purge_version, "purged")
        .when(is_type(DELETE), "deleted")
        .when(is_type(INSERT), "inserted")
        .otherwise("replaced")
    )
    resync_changes = replica.table.feed().from_version(purge_version).read()
    return resync_changes.filter(is_change()).select(
        *INVOICE_COLUMNS, outcome.alias("outcome")
    )


def repair_drifted_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replicate invoices, repair only the rows that differ from the reload, and return the applied changes."""
    books = Books(spark, data_dir, out)
    replica = build_invoice_replica(books)
    feed = books.source("invoice_feed")
    reload = books.source("invoice_reload")
    replica.run(feed, books.checkpoint("invoice"))
    # Identify the batch by file digests so the repair runs once per new feed delivery or reload.
    repair_batch = Batch(
        f"repair of {feed.digest_of_files()} by {reload.digest_of_files()}", 0
    )
    corrections = replica.repair(reload.read(), repair_batch).changes_by(repair_batch)
    return corrections.filter(is_change()).select(*INVOICE_COLUMNS, CHANGE_TYPE)


def recover_resync_one_source(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Unify all vouchers, then resync the reloaded tenant without affecting other tenants."""
    books = Books(spark, data_dir, out)
    sources = split_feed_by_tenant(books.source("voucher_feed"), books.tenants())
    merge_vouchers(books, sources)
    reloaded = RawTable(
        books.source("voucher_reload")
        .for_tenant(TENANT, RELOADED_TENANT)
        .as_inserts(RELOADED_AT)
    )
    return (
        merge_vouchers(books, sources | {get_source_name(RELOADED_TENANT): reloaded})
        .read()
        .select(UNIFIED_COLUMNS)
    )
