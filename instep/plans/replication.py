"""Replicate all tables in a schema or catalog, using keys from the data dictionary."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from instep.operators.dictionary import (
    CONNECTOR_TABLES,
    SURROGATE_SUFFIX,
    list_tables_to_replicate,
    readiness,
    with_table_keys,
)
from instep.operators.frames import create_literal_df
from instep.plans.parallel import PARALLEL_JOBS, map_in_parallel, run_in_parallel
from instep.plans.tally import KeyTracker
from instep.sources.catalogs import Catalog, RawCatalog, RawTable
from instep.sources.plain import PlainTable
from instep.sources.storage import safe_name
from instep.sources.versions import Batch
from instep.streaming.replica import Connector, Replica
from instep.streaming.tenants import TenantSplitter

logger = logging.getLogger(__name__)

NO_DATA = "no_data"
FAILED = "failed"


class _ReportRow(NamedTuple):
    nome_schema: str
    nome_table: str
    qtd_raw: int | None = 0
    qtd_bronze: int | None = 0
    replicated: bool = False
    last_version: int | None = None
    problem: str | None = None
    changed_keys: int | None = 0
    recovery: str | None = None


_REPORT_SCHEMA = (
    "nome_schema string, nome_table string, qtd_raw bigint, qtd_bronze bigint, "
    "replicated boolean, last_version bigint, problem string, changed_keys bigint, recovery string"
)


@dataclass(frozen=True)
class Replication:
    """Replicates each raw table to a bronze table with its own checkpoint, and reports row counts.

    The report has one row per table. ``qtd_raw`` counts the raw rows that are not soft-deleted, ``qtd_bronze`` the
    replica's rows, and ``changed_keys`` the keys changed since the last report. ``last_version`` is the latest commit
    version if the raw count came from the change feed. ``recovery`` describes any recovery the run performed, and
    ``problem`` explains why a table was not ``replicated``. Each table is counted immediately after it is loaded,
    unless it had no new batch.

    Attributes:
        dictionary_schema: Schema under which the tables are listed in the data dictionary.
        ignore: Tables to exclude from replication.
        jobs: Maximum number of tables to load concurrently.
        count_rows: Whether to count rows. Frequent runs can disable this, which leaves the counts null.
        history: Table that every report is appended to, with an incrementing ``run_no``.
    """

    raw: RawCatalog
    bronze: Catalog
    dictionary: DataFrame
    checkpoints: str
    dictionary_schema: str = "dbo"
    ignore: Sequence[str] = CONNECTOR_TABLES
    connector: Connector = Connector()
    jobs: int = PARALLEL_JOBS
    count_rows: bool = True
    history: PlainTable | None = None

    def replicate_schema(self, schema: str, database: str | None = None) -> DataFrame:
        """Replicate a schema's tables and overwrite its report. Raises if any table fails.

        ``database`` is the schema's name in the data dictionary and defaults to its product tag.
        """
        listing_df = self.raw.listing(schema).filter(F.col("table_schema") == schema)
        tables_df = list_tables_to_replicate(listing_df, self.raw.tags, self.ignore)
        if database is not None:
            tables_df = tables_df.withColumn("product", F.lit(database))
        replicate = partial(self._replicate, self._splitter())
        return self._report(
            schema,
            map_in_parallel(
                self.bronze.spark, replicate, self._plan(tables_df), self.jobs
            ),
        )

    def replicate_catalog(self) -> DataFrame:
        """Replicate the tables of all schemas and overwrite the catalog's report, which lists any failures."""
        splitter = self._splitter()

        def try_replicate(table: Row) -> _ReportRow:
            try:
                return self._replicate(splitter, table)
            except Exception as exc:
                logger.exception(
                    "Replicating %s.%s failed", table.table_schema, table.table_name
                )
                return _ReportRow(
                    table.table_schema,
                    table.table_name,
                    problem=f"{FAILED}: {type(exc).__name__}",
                )

        tables = self._plan(
            list_tables_to_replicate(self.raw.listing(None), self.raw.tags, self.ignore)
        )
        return self._report(
            f"catalog_{self.raw.name}",
            map_in_parallel(self.bronze.spark, try_replicate, tables, self.jobs),
        )

    def _plan(self, tables_df: DataFrame) -> list[Row]:
        """Collect the names, keys and readiness of the tables to replicate in a single query."""
        table_keys_df = with_table_keys(
            tables_df, self.dictionary, self.dictionary_schema
        )
        tables = table_keys_df.withColumn("readiness", readiness()).collect()
        return sorted(tables, key=lambda table: (table.table_schema, table.table_name))

    def _splitter(self) -> TenantSplitter:
        return TenantSplitter(f"{self.checkpoints}/job-shared")

    def _replicate(self, splitter: TenantSplitter, table: Row) -> _ReportRow:
        schema = table.table_schema
        name = table.table_name
        raw = self.raw.locate(schema, name)
        if skip_reason := _find_replication_blocker(table, raw):
            return _ReportRow(schema, name, problem=skip_reason)

        needs_surrogate = len(table.primary) == 1 and not table.key_is_integer
        surrogate_key = table.primary[0] + SURROGATE_SUFFIX if needs_surrogate else None
        target = self.bronze.table(schema, name)
        replica = Replica(
            target,
            table.primary,
            table.foreign,
            surrogate_key,
            connector=self.connector,
        )
        checkpoint_dir = "/".join(
            [self.checkpoints, *map(safe_name, (self.raw.name, schema, name))]
        )
        tracker = KeyTracker(
            self.bronze.spark,
            f"{checkpoint_dir}/tally",
            table.primary,
            self.connector.deleted,
        )

        def process_batch(df: DataFrame, batch: Batch) -> None:
            run_in_parallel(
                df.sparkSession,
                partial(replica.apply, df, batch),
                partial(tracker.note, df, batch),
            )

        result = replica.catch_up(
            splitter.own_files(raw), checkpoint_dir, process_batch
        )
        null_metrics = dict.fromkeys(["qtd_raw", "qtd_bronze", "changed_keys"])
        metrics = (
            tracker.figures(raw, result.checkpoint, target)
            if self.count_rows
            else null_metrics
        )
        return _ReportRow(
            schema, name, replicated=True, recovery=result.recovery, **metrics
        )

    def _report(self, name: str, rows: Sequence[_ReportRow]) -> DataFrame:
        report_df = self.bronze.write_report(
            name, create_literal_df(self.bronze.spark, rows, _REPORT_SCHEMA).coalesce(1)
        )
        if self.history:
            last_run_no = (
                self.history.read().agg(F.max("run_no")).first()[0]
                if self.history.exists()
                else None
            )
            self.history.append(
                report_df.select(F.lit((last_run_no or 0) + 1).alias("run_no"), "*")
            )
        return report_df


def _find_replication_blocker(table: Row, raw: RawTable | None) -> str | None:
    if raw is None:
        return NO_DATA
    if table.readiness != "ready":
        return table.readiness
    if not set(table.primary) <= {
        name.lower() for name in raw.source.template().columns
    }:
        return "key_not_in_source"
    return None
