"""Replication jobs for individual tables, the ledger schema and the full catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.bookkeeping.books import (
    APRIL,
    INVOICE_COLUMNS,
    KEYS,
    LEDGER_SCHEMA,
    MARCH,
    MAY,
    Books,
    get_source_name,
)
from instep.functions.changes import COMMIT_VERSION, OPERATION
from instep.plans.backfill import snapshot_after_each_run, split_into_periods
from instep.plans.replication import NO_DATA, Replication
from instep.streaming.replica import LOADED_AT_COLUMN, Replica, ingest_appends
from instep.streaming.state import IS_DELETED, LatestState


def build_invoice_replica(books: Books) -> Replica:
    """Build the ``Replica`` for the bronze invoice table."""
    return Replica(
        books.bronze().table(LEDGER_SCHEMA, "invoice"),
        KEYS["invoice"],
        ["person_id", "unit_guid"],
    )


def replicate_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply all available changes in the invoice feed to a replica of the live invoices."""
    books = Books(spark, data_dir, out)
    table = build_invoice_replica(books).run(
        books.source("invoice_feed"), books.checkpoint("invoice")
    )
    return table.read().select(*INVOICE_COLUMNS, OPERATION)


def replicate_hard_deletes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replicate persons, applying hard deletes but retaining soft-deleted rows."""
    books = Books(spark, data_dir, out)
    replica = Replica(
        books.bronze().table(LEDGER_SCHEMA, "person_with_flagged"),
        KEYS["person"],
        soft_deletes=False,
    )
    table = replica.run(
        books.source("person_feed"), books.checkpoint("person_with_flagged")
    )
    return table.read().drop(LOADED_AT_COLUMN)


def _build_replication(books: Books) -> Replication:
    return Replication(
        books.raw_catalog(),
        books.bronze(),
        books.read("data_dictionary"),
        books.checkpoint("bronze"),
    )


def replicate_schema(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replicate all ledger tables using their data dictionary keys; return raw and bronze row counts."""
    report = _build_replication(Books(spark, data_dir, out)).replicate_schema(
        LEDGER_SCHEMA, database="ledger"
    )
    return report.select(
        "nome_schema", "nome_table", "qtd_raw", "qtd_bronze", "replicated"
    )


def replicate_catalog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replicate all schemas; return the row count and last commit version of each table that has a feed."""
    report = _build_replication(Books(spark, data_dir, out)).replicate_catalog()
    tables_with_data = report.filter(~F.col("problem").eqNullSafe(NO_DATA))
    return tables_with_data.select(
        "nome_schema", "nome_table", "replicated", "qtd_bronze", "last_version"
    )


def replicate_composite_key(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill installments, keyed by invoice and number, in two runs; ``run_no`` records which run wrote each row."""
    books = Books(spark, data_dir, out)
    feed = books.source("installment_feed")
    table = books.bronze().table(LEDGER_SCHEMA, "installment")
    for period in split_into_periods(APRIL):
        replica = Replica(table, KEYS["installment"], stamps={"run_no": period.number})
        replica.run(period.of(feed), books.checkpoint("installment"))
    return table.read().drop(LOADED_AT_COLUMN)


def surrogate_keys_stable(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill GUID-keyed units in three runs, assigning surrogate keys to new ones; return a snapshot per run."""
    books = Books(spark, data_dir, out)
    feed = books.source("unit_feed")
    checkpoint = books.checkpoint("unit")
    replica = Replica(
        books.bronze().table(LEDGER_SCHEMA, "unit"),
        KEYS["unit"],
        ["parent_guid"],
        "unit_guid_cloud",
    )
    runs = {
        period.number: partial(replica.run, period.of(feed), checkpoint)
        for period in split_into_periods(MARCH, MAY)
    }
    return snapshot_after_each_run(replica.table, runs).drop(
        OPERATION, LOADED_AT_COLUMN
    )


def stream_replicate_unordered(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill invoices with the latest months first, so current data is usable before the history is loaded."""
    books = Books(spark, data_dir, out)
    table = books.bronze().table(LEDGER_SCHEMA, "invoice_state")
    value_columns = ["person_id", "status", "amount"]
    oldest, middle, latest = split_into_periods(MARCH, MAY)
    for period in (latest, oldest, middle):
        feed = period.of(books.source("invoice_feed"))
        checkpoint = books.checkpoint("invoice_state")
        LatestState(
            source=feed,
            checkpoint=checkpoint,
            table=table,
            keys=KEYS["invoice"],
            values=value_columns,
        ).run()
    return table.read().select("invoice_id", IS_DELETED, COMMIT_VERSION, *value_columns)


def append_stream_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest append-only application events into bronze exactly once."""
    books = Books(spark, data_dir, out)
    table = books.table("bronze/dbo/events")
    ingest_appends(
        books.source("events"),
        table,
        books.checkpoint("events"),
        origin=get_source_name("dbo"),
    )
    return table.read().drop(LOADED_AT_COLUMN)
