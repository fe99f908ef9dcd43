"""Source-to-replica reconciliation and change feed consistency checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.bookkeeping.books import (
    APRIL,
    JULY,
    KEYS,
    LEDGER_TABLES,
    RAW_CATALOG,
    TENANT,
    Books,
    tenant_source_column,
)
from instep.bookkeeping.bronze.replicas import build_invoice_replica, replicate_schema
from instep.bookkeeping.bronze.tenants import PRODUCT, unify_staged
from instep.functions.changes import SOURCE, is_flagged
from instep.functions.times import moment, utc_now
from instep.operators import audit
from instep.operators.audit import ForeignKey
from instep.operators.dictionary import get_sources_for_table
from instep.operators.diff import (
    compute_column_churn,
    compare_range_checksums,
    find_row_drift,
)
from instep.plans.audit_trail import read_catalog_reports, collect_reports
from instep.plans.parallel import map_in_parallel
from instep.plans.unification import count_rows_by_source

INVOICE_KEYS = KEYS["invoice"]

# Invoice columns that must match between the replica and the raw table, most informative first.
RECONCILED_COLUMNS = (
    "status",
    "amount",
    "person_id",
    "unit_guid",
    "issued_at",
    "note",
    "channel",
    "updated_at",
)
NUM_CHECKSUM_RANGES = 1024

# Catalogs whose reports are included in the audit history.
AUDITED_CATALOGS = ("area_1", "area_2", "area_3")

FOREIGN_KEYS = (
    ForeignKey("invoice", "person_id", "person"),
    ForeignKey("invoice", "unit_guid", "unit"),
    ForeignKey("person", "unit_guid", "unit"),
    ForeignKey("unit", "parent_guid", "unit"),
    ForeignKey("installment", "invoice_id", "invoice"),
)


def reconcile_sources(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compare live voucher counts per tenant between the reloaded raw table and the change feed."""
    books = Books(spark, data_dir, out)
    counts = count_rows_by_source(
        get_sources_for_table(
            books.read("table_listing"),
            books.read("schema_tags"),
            RAW_CATALOG,
            PRODUCT,
            "voucher",
        ),
        raw=books.read("voucher_reload").withColumn(SOURCE, tenant_source_column()),
        unified=books.live("voucher").withColumn(SOURCE, tenant_source_column()),
    )
    return (
        books.bronze()
        .write_report(f"unified_{PRODUCT}_voucher", counts)
        .drop("written_at")
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices that differ between the replica and the reloaded raw table, with the mismatched columns."""
    books = Books(spark, data_dir)
    return find_row_drift(
        books.read("invoice_reload").filter(~is_flagged()),
        books.live("invoice"),
        INVOICE_KEYS,
        RECONCILED_COLUMNS,
    )


def reconcile_checksums(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    ranges: int = NUM_CHECKSUM_RANGES,
) -> DataFrame:
    """Compare the persisted replica with the raw table by checksum per id range. Cheaper than ``reconcile_rows``."""
    books = Books(spark, data_dir, out)
    replica = build_invoice_replica(books).run(
        books.source("invoice_feed"), books.checkpoint("invoice")
    )
    raw_df = books.read("invoice_reload").filter(~is_flagged())
    return compare_range_checksums(
        raw_df, replica.read(), "invoice_id", RECONCILED_COLUMNS, ranges
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched rows, and unmatched rows by reason, for each ledger foreign key."""
    books = Books(spark, data_dir)
    return audit.check_foreign_keys(
        {table: books.feed(table) for table in LEDGER_TABLES}, KEYS, FOREIGN_KEYS
    )


def feed_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost changes in the invoice feed, which require a reload."""
    feed = Books(spark, data_dir).feed("invoice")
    return audit.detect_lost_changes(
        feed, INVOICE_KEYS, ["status", "amount", "person_id"]
    )


def feed_version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tenant's missing commit versions in the voucher feed, so the connector can resend them."""
    return audit.find_version_gaps(Books(spark, data_dir).feed("voucher"), TENANT)


def column_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often updates change each person column, to estimate the cost of tracking it in a dimension."""
    attribute_columns = [
        "surname",
        "given_name",
        "unit_guid",
        "email",
        "card_no",
        "birth_text",
        "is_active",
    ]
    return compute_column_churn(
        Books(spark, data_dir).feed("person"), KEYS["person"], attribute_columns
    )


def column_fill_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly fill rates of invoice columns to detect columns that the source added or stopped sending."""
    return audit.detect_fill_rate_shifts(
        Books(spark, data_dir).feed("invoice"), RECONCILED_COLUMNS
    )


def merge_ambiguity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business invoices that would match multiple source rows if a merge ranked changes by commit time alone."""
    books = Books(spark, data_dir)
    return audit.find_ambiguous_matches(
        books.feed("invoice"), books.read("invoice_target"), INVOICE_KEYS
    )


def late_parent_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving persons, referenced by invoices before being replicated, and report the delay."""
    books = Books(spark, data_dir)
    late_parents = audit.find_late_arriving_parents(
        books.feed("invoice"), INVOICE_KEYS, books.feed("person"), KEYS["person"]
    )
    return late_parents.withColumnRenamed("waiting", "waiting_invoices")


def audit_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Collect the audited catalogs' row-count reports into one history table at the end of each quarter."""
    books = Books(spark, data_dir, out)
    history = books.plain("audit/history")
    for quarter_end in (APRIL, JULY):
        collect_reports(
            books.read("audit_reports"), AUDITED_CATALOGS, quarter_end, history
        )
    return history.read()


def audit_all_catalogs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the ledger and tenant catalogs, add both reports to one history table, and return the new rows."""
    books = Books(spark, data_dir, out)
    load_jobs = {"ledger": replicate_schema, PRODUCT: unify_staged}
    output_dirs = {name: f"{books.out}/{name}" for name in load_jobs}
    map_in_parallel(
        spark,
        lambda name: load_jobs[name](spark, data_dir, output_dirs[name]),
        load_jobs,
    )
    catalogs = {
        name: Books(spark, data_dir, path).bronze()
        for name, path in output_dirs.items()
    }
    now = utc_now()
    history = collect_reports(
        read_catalog_reports(catalogs),
        list(catalogs),
        now,
        books.plain("audit/catalog_history"),
    )
    return history.read().filter(F.col("data") == moment(now)).drop("data")


def audit_drift_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the timing, duration and size of each replica's drift from the audit reports."""
    return audit.find_drift_streaks(Books(spark, data_dir).read("audit_reports"))
