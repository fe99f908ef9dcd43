"""One-off merges into the manually corrected business invoice table. Each writes a new table."""

from pyspark.sql import DataFrame, SparkSession

from instep.bookkeeping.books import KEYS, Books
from instep.functions.changes import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    DELETED_FLAG,
    OPERATION,
    SYNCED_AT,
    is_clear,
    is_flagged,
    is_hard_or_soft_delete,
)
from instep.operators.changes import get_latest_changes
from instep.operators.merge import Merge, merge
from instep.sources.versions import Batch

INVOICE_KEYS = KEYS["invoice"]

# Business table columns populated from the raw invoices.
SOURCE_COLUMNS = ["invoice_id", "person_id", "status", "amount", "updated_at"]


def _merge_and_write(
    books: Books, source: DataFrame, spec: Merge, outcome: str | None = None
) -> DataFrame:
    return books.write(
        "silver/invoice_merged",
        merge(books.read("invoice_target"), source, spec, INVOICE_KEYS, outcome),
    )


def merge_full_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fully sync the target with the reload's live invoices, skipping updates to rows on hold."""
    books = Books(spark, data_dir, out)
    spec = Merge(
        "full_sync",
        INVOICE_KEYS,
        SOURCE_COLUMNS,
        update_if="t.review_mark IS DISTINCT FROM 'hold'",
    )
    return _merge_and_write(
        books, books.read("invoice_reload").filter(is_clear()), spec
    )


def merge_newer_wins(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the reload's live invoices, updating a row only if the source ``updated_at`` is strictly newer."""
    books = Books(spark, data_dir, out)
    spec = Merge(
        "update_insert",
        INVOICE_KEYS,
        SOURCE_COLUMNS,
        update_if="s.updated_at > t.updated_at",
    )
    return _merge_and_write(
        books, books.read("invoice_reload").filter(is_clear()), spec, outcome="outcome"
    )


def merge_schema_evolution(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the reload with schema evolution, adding any new source columns to the target."""
    books = Books(spark, data_dir, out)
    source = (
        books.read("invoice_reload").filter(~is_flagged()).drop(DELETED_FLAG, SYNCED_AT)
    )
    return _merge_and_write(books, source, Merge("update_insert", INVOICE_KEYS))


def merge_delete(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Delete the draft invoices of every person who was ever hard- or soft-deleted."""
    books = Books(spark, data_dir, out)
    ever_deleted = "s._change_type = 'delete' OR (s._change_type = 'update_postimage' AND s._deleted = 1)"
    spec = Merge(
        "delete", KEYS["person"], delete_if=f"t.status = 'draft' AND ({ever_deleted})"
    )
    return _merge_and_write(
        books, books.feed("person").select("person_id", CHANGE_TYPE, DELETED_FLAG), spec
    )


def change_feed_emit(
    spark: SparkSession, data_dir: str, out: str | None = None, name: str | None = None
) -> DataFrame:
    """Merge the latest invoice changes into the target and return the change feed rows for that commit.

    The merge is idempotent per ``name``, which by default is derived from a digest of the feed's files.
    """
    books = Books(spark, data_dir, out)
    merge_columns = ["invoice_id", "person_id", "status", "amount"]
    batch = Batch(
        name or f"merge of {books.source('invoice_feed').digest_of_files()}", 0
    )
    spec = Merge.of_changes(INVOICE_KEYS, "s.gone", assign=merge_columns)
    changes = get_latest_changes(books.feed("invoice"), INVOICE_KEYS).withColumn(
        "gone", is_hard_or_soft_delete()
    )
    table = books.business_invoices().merge(changes, spec, batch)
    return table.changes_by(batch).select(
        *merge_columns, "review_mark", CHANGE_TYPE, COMMIT_VERSION
    )


def latest_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a merge source with each invoice's latest change by application ``updated_at``, not commit time."""
    latest_changes = get_latest_changes(
        Books(spark, data_dir).feed("invoice"), INVOICE_KEYS, order_by="updated_at"
    )
    return latest_changes.withColumnRenamed(CHANGE_TYPE, OPERATION).select(
        *SOURCE_COLUMNS, COMMIT_VERSION, OPERATION
    )
