"""The raw catalog populated by a connector, and the target catalogs that jobs write to."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import (
    AnalysisException,
    IllegalArgumentException,
    UnsupportedOperationException,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.functions.changes import SOURCE
from instep.functions.columns import columns, quote_identifier
from instep.functions.times import moment, utc_now
from instep.operators.changes import get_live_rows
from instep.operators.frames import create_literal_df
from instep.sources import storage
from instep.sources.feeds import NamedSource, Source
from instep.sources.named import MergeTarget, NamedTable
from instep.sources.plain import PlainTable
from instep.sources.storage import safe_name
from instep.sources.tables import KeyedTable

logger = logging.getLogger(__name__)

_LISTING_SCHEMA = "table_schema string, table_name string"
_TAGS_SCHEMA = "schema_name string, tag_name string, tag_value string"

FIRST_LOAD = "first"


@dataclass(frozen=True)
class RawTable:
    """A source table as ingested by the connector.

    Attributes:
        source: The table's change feed, or its current rows if it has no feed.
        load: ID of the connector's last full load. Jobs detect a replaced feed automatically; a new ID forces them
            to treat the table as replaced.
        snapshot: The current rows, if ingested alongside the feed. When set, audits use it for row counts.
    """

    source: Source
    load: str = FIRST_LOAD
    snapshot: Source | None = None

    def rows(self, keys: Sequence[str]) -> DataFrame:
        """Return the current rows, including soft-deleted ones."""
        if self.snapshot:
            return self.snapshot.read()
        return (
            get_live_rows(self.source.read(), keys, flag=None)
            if self.source.is_feed
            else self.source.read()
        )


@dataclass(frozen=True)
class RawCatalog:
    """The catalog of raw tables ingested by the connector.

    Attributes:
        listing: Lists the current tables as table_schema and table_name. The result covers at least the given
            schema, or all schemas for None.
        tags: One row per schema and tag: schema_name, tag_name, tag_value.
        locate: Looks up a table by schema and name. Returns None if no data was ingested for it.
    """

    name: str
    listing: Callable[[str | None], DataFrame]
    tags: DataFrame
    locate: Callable[[str, str], RawTable | None]

    @classmethod
    def in_folder(
        cls,
        name: str,
        root: str,
        listing: DataFrame | None = None,
        tags: DataFrame | None = None,
    ) -> "RawCatalog":
        """Build a catalog from ``<root>/<schema>/<table>`` folders. An optional ``_load`` file holds the load ID.

        Without a ``listing``, tables are discovered on every run.
        """
        spark = SparkSession.active()

        def discover_tables(schema: str | None) -> list[Sequence[str]]:
            return [
                path.split("/")[-2:]
                for path in storage.glob_folders(
                    spark, f"{root}/{schema or '*'}/[!_.]*"
                )
            ]

        def locate_table(schema: str, table: str) -> RawTable | None:
            path = f"{root}/{schema}/{table}"
            if not storage.exists(spark, path):
                return None
            marker_path = f"{path}/_load"
            load_id = (
                storage.read_text(spark, marker_path).strip()
                if storage.exists(spark, marker_path)
                else FIRST_LOAD
            )
            return RawTable(Source(spark, path), load_id)

        return cls._of(spark, name, listing, tags, discover_tables, locate_table)

    @classmethod
    def in_catalog(
        cls,
        name: str,
        listing: DataFrame | None = None,
        tags: DataFrame | None = None,
        feed_options: Mapping[str, str] | None = None,
        spark: SparkSession | None = None,
    ) -> "RawCatalog":
        """Wrap a Spark catalog. The optional ``load`` table property holds the load ID.

        Without a ``listing``, tables are discovered on every run. ``feed_options`` are the reader options that enable
        the change feed. If they are omitted or a table rejects them, the table is read without options.
        """
        spark = spark or SparkSession.active()

        def discover_tables(schema: str | None) -> list[Sequence[str]]:
            schemas = (
                [schema]
                if schema
                else [
                    row[0]
                    for row in spark.sql(
                        f"SHOW SCHEMAS IN {quote_identifier(name)}"
                    ).collect()
                ]
            )
            tables = {
                db: spark.sql(
                    f"SHOW TABLES IN {quote_identifier(db.strip('`'), quote_identifier(name))}"
                )
                for db in schemas
            }
            return [
                (db, row.tableName)
                for db in tables
                for row in tables[db].collect()
                if not row.isTemporary
            ]

        def locate_table(schema: str, table: str) -> RawTable | None:
            path = ".".join(columns([name, schema, table]))
            if not spark.catalog.tableExists(path):
                return None
            spark.catalog.refreshTable(path)
            load_id = dict(spark.sql(f"SHOW TBLPROPERTIES {path}").collect()).get(
                "load", FIRST_LOAD
            )
            snapshot = NamedSource(spark, path)
            feed = NamedSource(spark, path, options=feed_options or {})
            return (
                RawTable(feed, load_id, snapshot)
                if feed_options and _supports_change_feed(feed)
                else RawTable(snapshot, load_id)
            )

        return cls._of(spark, name, listing, tags, discover_tables, locate_table)

    @classmethod
    def _of(
        cls,
        spark: SparkSession,
        name: str,
        listing,
        tags,
        discover_tables: Callable,
        locate_table: Callable,
    ) -> "RawCatalog":
        def list_tables(schema: str | None) -> DataFrame:
            return (
                create_literal_df(spark, discover_tables(schema), _LISTING_SCHEMA)
                if listing is None
                else listing
            )

        return cls(
            name,
            list_tables,
            create_literal_df(spark, [], _TAGS_SCHEMA) if tags is None else tags,
            locate_table,
        )


def _supports_change_feed(source: NamedSource) -> bool:
    try:
        return source.is_feed
    except (
        AnalysisException,
        IllegalArgumentException,
        UnsupportedOperationException,
    ) as exc:
        logger.warning("%s refuses to deliver its changes: %s", source.path, exc)
        return False


@dataclass(frozen=True)
class Catalog:
    """Target tables stored at ``<root>/<schema>/<table>``, with their staging tables and row-count reports.

    Reports are plain Parquet. If ``report_schema`` is set, they are also registered in that Spark catalog schema.
    """

    spark: SparkSession
    root: str
    report_schema: str | None = field(default=None, kw_only=True)

    def table(self, schema: str, name: str) -> MergeTarget:
        """Return the target table with the given schema and name."""
        return KeyedTable(
            self.spark, f"{self.root}/{safe_name(schema)}/{safe_name(name)}"
        )

    def stage_folder(self, schema: str, name: str) -> str:
        """Return the folder where changes are staged before being merged into a table."""
        return f"{self.root}/job-stages/{safe_name(schema)}/{safe_name(name)}"

    def report(self, name: str) -> PlainTable:
        """Return the table for a row-count report."""
        qualified_name = self.report_schema and quote_identifier(
            safe_name(name).replace("-", "_"), self.report_schema
        )
        return PlainTable(
            self.spark, f"{self.root}/job-reports/{safe_name(name)}", qualified_name
        )

    def write_report(
        self, name: str, counts_df: DataFrame, written_at: datetime | None = None
    ) -> DataFrame:
        """Overwrite a report, adding a ``written_at`` timestamp, and return the written rows."""
        return (
            self.report(name)
            .overwrite(
                counts_df.withColumn("written_at", moment(written_at or utc_now()))
            )
            .read()
        )

    def reports(self) -> list[DataFrame]:
        """Read all existing reports, adding a ``report_name`` column to each."""
        folder = f"{self.root}/job-reports"
        names = storage.glob_names(self.spark, f"{folder}/*")
        tables = {name: PlainTable(self.spark, f"{folder}/{name}") for name in names}
        return [
            table.read().withColumn("report_name", F.lit(name))
            for name, table in tables.items()
            if table.exists()
        ]


@dataclass(frozen=True)
class NamedCatalog(Catalog):
    """A ``Catalog`` backed by the Spark catalog ``name``. Staging tables and reports stay under ``root``.

    See ``NamedTable`` for ``provider`` and ``properties``. Unified tables are partitioned by source.
    """

    name: str
    provider: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def table(self, schema: str, name: str) -> NamedTable:
        """Return the target table with the given schema and name, creating the schema if it does not exist."""
        namespace = quote_identifier(schema, quote_identifier(self.name))
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
        path = quote_identifier(name, namespace)
        return NamedTable(
            self.spark,
            path,
            provider=self.provider,
            properties=self.properties,
            partition_by=[SOURCE],
        )
