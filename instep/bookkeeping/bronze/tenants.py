"""Jobs that merge all tenants' vouchers into one unified table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.bookkeeping.books import (
    APRIL,
    TENANT,
    VOUCHER_COLUMNS,
    Books,
    get_source_name,
    tenant_source_column,
)
from instep.functions.changes import OPERATION, SOURCE
from instep.plans.backfill import split_into_periods
from instep.plans.unification import DIRECT, STAGED, Unification, UnifiedTable
from instep.sources.catalogs import RawTable
from instep.sources.feeds import Source
from instep.sources.logs import EventLog
from instep.sources.tables import KeyedTable
from instep.streaming.replica import Replica
from instep.streaming.state import archive_changes

PRODUCT = "books"
UNIFIED_KEYS = [SOURCE, "voucher_id"]
UNIFIED_COLUMNS = [SOURCE, *VOUCHER_COLUMNS, OPERATION]

# At the start of April, one tenant was onboarded to the product and another was offboarded.
TENANT_ADDED_IN_APRIL = "birch_dbo"
TENANT_REMOVED_IN_APRIL = "hazel_dbo"


def split_feed_by_tenant(feed: Source, tenants: Iterable[str]) -> dict[str, RawTable]:
    """Split a voucher feed into one raw table per tenant, keyed by ``_source``."""
    return {
        get_source_name(tenant): RawTable(feed.for_tenant(TENANT, tenant))
        for tenant in tenants
    }


def merge_vouchers(
    books: Books, sources: dict[str, RawTable], **audit_columns: object
) -> KeyedTable:
    """Merge changes from ``sources`` into the unified voucher table."""
    replica = Replica(
        books.bronze().table(PRODUCT, "voucher"),
        UNIFIED_KEYS,
        ["person_id"],
        stamps=audit_columns,
    )
    replica.prepare(
        books.source("voucher_feed")
        .template()
        .withColumn(SOURCE, tenant_source_column())
        .drop(TENANT)
    )
    staging_dir = books.bronze().stage_folder(PRODUCT, "voucher")
    return UnifiedTable(replica, books.checkpoint("voucher")).merge_staged(
        sources, staging_dir
    )


def _unify_vouchers(books: Books, mode: str) -> DataFrame:
    raw_catalog = books.raw_catalog(voucher_snapshot="voucher_reload")
    dictionary = books.read("data_dictionary")
    table = Unification(
        raw_catalog, books.bronze(), dictionary, books.checkpoint("bronze")
    ).unify(PRODUCT, "voucher", mode)
    if table.exists():
        return table.read()
    # No schema has the product tag, so return an empty result with the expected columns.
    extra_columns = {
        "voucher_id_cloud": F.lit(None).cast("long"),
        SOURCE: tenant_source_column(),
        OPERATION: F.lit(""),
    }
    return books.source("voucher_feed").template().withColumns(extra_columns)


def unify_staged(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Unify vouchers across the product's tenants by staging each tenant's changes and running a single merge."""
    return _unify_vouchers(Books(spark, data_dir, out), STAGED).select(UNIFIED_COLUMNS)


def unify_direct(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Unify vouchers one tenant at a time, assigning surrogate keys that are unique across tenants."""
    return _unify_vouchers(Books(spark, data_dir, out), DIRECT).select(
        "voucher_id_cloud", *UNIFIED_COLUMNS
    )


def unify_add_source(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Unify vouchers as tenants change: backfill the added tenant and stop updating the removed tenant's rows."""
    books = Books(spark, data_dir, out)
    feed, tenants, (until_april, from_april) = (
        books.source("voucher_feed"),
        set(books.tenants()),
        split_into_periods(APRIL),
    )
    merge_vouchers(
        books,
        split_feed_by_tenant(until_april.of(feed), tenants - {TENANT_ADDED_IN_APRIL}),
        run_no=1,
    )
    retained_sources = split_feed_by_tenant(
        from_april.of(feed), tenants - {TENANT_ADDED_IN_APRIL, TENANT_REMOVED_IN_APRIL}
    )
    table = merge_vouchers(
        books,
        retained_sources
        | split_feed_by_tenant(feed, tenants & {TENANT_ADDED_IN_APRIL}),
        run_no=2,
    )
    return table.read().select(*UNIFIED_KEYS, "person_id", "amount", "run_no")


def stream_change_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive deduplicated voucher changes from all tenants for auditing and reprocessing."""
    books = Books(spark, data_dir, out)
    feed = (
        books.source("voucher_feed")
        .change_stream()
        .withColumn(SOURCE, tenant_source_column())
    )
    archive = EventLog(books.table("bronze/voucher_archive"))
    value_columns = ["person_id", "account_code", "amount"]
    return archive_changes(
        feed, books.checkpoint("voucher_archive"), archive, UNIFIED_KEYS, value_columns
    ).read()
