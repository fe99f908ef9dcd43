"""Low-cost approximate statistics for planning merges and reloads."""

from pyspark.sql import DataFrame, SparkSession

from instep.bookkeeping.books import KEYS, Books
from instep.functions.changes import DELETED_FLAG, SYNCED_AT
from instep.operators import profiles
from instep.operators.frames import union_with_label

LAG_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# A foreign key value that accounts for this fraction of a feed's rows causes join skew.
HOT_KEY_THRESHOLD = 0.002


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many invoices daily and weekly merges would affect."""
    return profiles.count_changed_keys_per_day(
        Books(spark, data_dir).feed("invoice"), KEYS["invoice"]
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of source-to-raw ingestion lag, in seconds, for invoice and person edits."""
    books = Books(spark, data_dir)
    lags = {
        table: profiles.compute_lag_percentiles(
            books.feed(table), "updated_at", LAG_PERCENTILES
        )
        for table in ("invoice", "person")
    }
    return union_with_label("feed_name", lags)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot ``person_id`` keys in the invoice and voucher feeds."""
    books = Books(spark, data_dir)
    hot_keys = {
        table: profiles.find_frequent_values(
            books.feed(table), "person_id", HOT_KEY_THRESHOLD
        )
        for table in ("invoice", "voucher")
    }
    return union_with_label("feed_name", hot_keys).withColumnRenamed(
        "total_rows", "feed_rows"
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and distinct counts per column to validate the reloaded invoice table before replaying it."""
    return profiles.profile_columns(
        Books(spark, data_dir).read("invoice_reload").drop(DELETED_FLAG, SYNCED_AT)
    )
