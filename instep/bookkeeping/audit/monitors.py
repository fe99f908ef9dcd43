"""Monitors for change feed volume and timing."""

from pyspark.sql import DataFrame, SparkSession

from instep.bookkeeping.books import KEYS, TENANT, Books
from instep.operators.trends import count_daily_changes, with_expected_volume
from instep.streaming.aggregates import count_changes
from instep.streaming.monitors import (
    monitor_bursts,
    monitor_change_rates,
    monitor_freshness,
    monitor_parent_pairing,
)


def stream_merge_counters(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count the inserts, updates and deletes delivered for each voucher, including redeliveries."""
    books = Books(spark, data_dir, out)
    checkpoint = books.checkpoint("voucher_counters")
    counters = books.keyed("audit/voucher_counters")
    return count_changes(
        books.source("voucher_feed"), checkpoint, counters, KEYS["voucher"]
    ).read()


def stream_change_rates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count voucher inserts, updates and deletes per tenant in one-day windows that slide every six hours."""
    books = Books(spark, data_dir, out)
    checkpoint = books.checkpoint("voucher_rates")
    rates = books.keyed("audit/voucher_rates")
    return monitor_change_rates(
        books.source("voucher_feed"), checkpoint, rates, KEYS["voucher"], TENANT
    ).read()


def stream_source_freshness(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report each tenant's feed progress, its longest gap, and whether it lags the others by more than a day."""
    books = Books(spark, data_dir, out)
    checkpoint = books.checkpoint("voucher_freshness")
    status = books.table("audit/voucher_freshness")
    return monitor_freshness(
        books.source("voucher_feed"), checkpoint, status, TENANT
    ).read()


def stream_change_bursts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find bursts of two or more changes to an invoice, with at most one hour between consecutive changes."""
    books = Books(spark, data_dir, out)
    checkpoint = books.checkpoint("invoice_bursts")
    bursts = books.keyed("audit/invoice_bursts")
    monitor_bursts(books.source("invoice_feed"), checkpoint, bursts, KEYS["invoice"])
    return bursts.read().filter("changes > 1")


def stream_pair_feeds(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join each installment insert to its invoice insert, if the two were committed within an hour of each other."""
    books = Books(spark, data_dir, out)
    return monitor_parent_pairing(
        children=books.source("installment_feed"),
        parents=books.source("invoice_feed"),
        checkpoint=books.checkpoint("installment_pairs"),
        pairs=books.keyed("audit/installment_pairs"),
        child_keys=KEYS["installment"],
        on=KEYS["invoice"],
    ).read()


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tenant's daily voucher change count after the initial load with a trend and weekday baseline."""
    feed = Books(spark, data_dir).source("voucher_feed").from_version(1).read()
    return with_expected_volume(
        count_daily_changes(feed, KEYS["voucher"], TENANT), TENANT
    )
