"""Access to the bookkeeping system's raw tables and to job output locations."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.functions.changes import DELETED_FLAG
from instep.operators.changes import get_live_rows
from instep.plans.backfill import ALL_TIME, Period
from instep.sources.catalogs import Catalog, RawCatalog, RawTable
from instep.sources.feeds import Source
from instep.sources.plain import PlainTable
from instep.sources.storage import new_temp_path
from instep.sources.tables import KeyedTable, Table
from instep.streaming.replica import Replica

RAW_CATALOG = "raw"
LEDGER_SCHEMA = "ledger_dbo"
LEDGER_TABLES = ("invoice", "person", "unit", "installment")

# All tenants share one voucher feed; this column identifies the tenant's schema.
TENANT = "schema_name"

# Primary key columns of each feed.
KEYS = {
    "invoice": ["invoice_id"],
    "person": ["person_id"],
    "unit": ["unit_guid"],
    "installment": ["invoice_id", "installment_no"],
    "voucher": [TENANT, "voucher_id"],
}

INVOICE_COLUMNS = [
    "invoice_id",
    "person_id",
    "unit_guid",
    "status",
    "amount",
    "issued_at",
    "note",
    "channel",
    "updated_at",
]
VOUCHER_COLUMNS = [
    "voucher_id",
    "person_id",
    "account_code",
    "amount",
    "booked_on",
    "memo",
]

# Month start dates used as feed cutoffs for backfills and snapshots.
JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE, JULY = (
    datetime(2024, month, 1) for month in range(1, 8)
)

# Time of the connector's full reload of the raw invoices and vouchers.
RELOADED_AT = datetime(2024, 7, 2)


def get_source_name(schema: str) -> str:
    """Return the ``_source`` value for a raw schema."""
    return f"{RAW_CATALOG}.{schema}"


def tenant_source_column() -> Column:
    """Build a voucher's ``_source`` column from its tenant schema."""
    return F.concat(F.lit(get_source_name("")), TENANT)


class Books:
    """Job context that reads ``<data_dir>/<name>.parquet`` and provides tables and checkpoints under ``out``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out: str | None = None
    ) -> None:
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._out = out
        self._sources: dict[str, Source] = {}

    @cached_property
    def out(self) -> str:
        """The job's output directory."""
        return self._out or new_temp_path(self.spark, "books")

    def source(self, name: str) -> Source:
        """Return the ``Source`` for a raw table or change feed."""
        return self._sources.setdefault(
            name, Source(self.spark, f"{self._data_dir}/{name}.parquet")
        )

    def read(self, name: str) -> DataFrame:
        """Read all rows of a raw table or change feed."""
        return self.source(name).read()

    def feed(self, table: str) -> DataFrame:
        """Read a source table's full change feed."""
        return self.read(f"{table}_feed")

    def live(self, table: str) -> DataFrame:
        """Derive a source table's live rows from its change feed."""
        return get_live_rows(self.feed(table), KEYS[table])

    def tenants(self) -> list[str]:
        """List the tenant schemas in the voucher feed."""
        return sorted(
            tenant
            for (tenant,) in self.feed("voucher").select(TENANT).distinct().collect()
        )

    def raw_catalog(self, voucher_snapshot: str | None = None) -> RawCatalog:
        """Build the raw catalog. If ``voucher_snapshot`` is given, audits count vouchers in that raw table."""

        def resolve_table(schema: str, table: str) -> RawTable | None:
            if table == "voucher":
                snapshot = (
                    self.source(voucher_snapshot).for_tenant(TENANT, schema)
                    if voucher_snapshot
                    else None
                )
                return RawTable(
                    self.source("voucher_feed").for_tenant(TENANT, schema),
                    snapshot=snapshot,
                )
            if schema == LEDGER_SCHEMA and table in LEDGER_TABLES:
                return RawTable(self.source(f"{table}_feed"))
            return None

        return RawCatalog(
            RAW_CATALOG,
            lambda _: self.read("table_listing"),
            self.read("schema_tags"),
            resolve_table,
        )

    def bronze(self) -> Catalog:
        """Return the bronze catalog, which holds the replicas."""
        return Catalog(self.spark, f"{self.out}/bronze")

    def keyed(self, name: str) -> KeyedTable:
        """Return an output table that supports merges."""
        return KeyedTable(self.spark, f"{self.out}/{name}")

    def table(self, name: str) -> Table:
        """Return an output table that supports overwrites and appends."""
        return Table(self.spark, f"{self.out}/{name}")

    def plain(self, name: str) -> PlainTable:
        """Return an output table that can be read without this library."""
        return PlainTable(self.spark, f"{self.out}/{name}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output table and read it back."""
        return self.table(name).overwrite(df).read()

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for one of the job's streams."""
        return f"{self.out}/checkpoints/{name}"

    def business_invoices(self) -> KeyedTable:
        """Return the silver invoice table, seeded from the manually corrected invoices."""
        return self.keyed("silver/invoice").load(
            self.read("invoice_target"), KEYS["invoice"]
        )

    def changes(
        self, table: str, *value_columns: str, run: Period = ALL_TIME
    ) -> Source:
        """Return a table's change feed for the ``run`` period, selecting its keys, flags and ``value_columns``."""
        return run.of(self.source(f"{table}_feed")).select(
            *KEYS[table], *value_columns, DELETED_FLAG
        )

    def parents(
        self, job: str, table: str, *value_columns: str, run: Period = ALL_TIME
    ) -> KeyedTable:
        """Update a job's replica of selected parent table columns through the end of the ``run`` period."""
        replica = Replica(self.keyed(f"silver/{job}_{table}s"), KEYS[table])
        return replica.run(
            self.changes(table, *value_columns, run=run),
            self.checkpoint(f"{job}_{table}s"),
        )
