"""Consolidate same-named tables from multiple tenant schemas into one bronze table."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from instep.errors import ConfigurationError
from instep.functions.changes import DELETED_FLAG, SOURCE, is_change, is_clear
from instep.functions.columns import column, quote_literal
from instep.operators.dictionary import (
    SURROGATE_SUFFIX,
    get_sources_for_table,
    get_table_keys,
)
from instep.operators.frames import create_literal_df, union_all
from instep.plans.parallel import PARALLEL_JOBS, map_in_parallel, run_in_parallel
from instep.sources.catalogs import Catalog, RawCatalog, RawTable
from instep.sources.named import MergeTarget
from instep.sources.storage import safe_name
from instep.sources.tables import Table
from instep.sources.versions import Batch
from instep.streaming.recovery import follow
from instep.streaming.replica import Connector, Replica
from instep.streaming.tenants import TenantSplitter

MODES = STAGED, DIRECT = "staged", "direct"

# Destination value that marks a table definition in the data dictionary as shared by all tenants.
SHARED_DESTINATION = "NULL"


@dataclass(frozen=True)
class UnifiedTable:
    """A replica whose key includes ``_source``, so that IDs from different tenants do not collide.

    Sources are identified by their ``_source`` value. Each has its own checkpoint, so it can be added,
    dropped or reloaded without affecting the others. Each also has its own partition, and its merges and
    purges read only that partition.
    """

    replica: Replica
    checkpoints: str
    jobs: int = PARALLEL_JOBS

    def __post_init__(self) -> None:
        if SOURCE not in self.replica.keys or not self.source_keys:
            raise ConfigurationError(
                f"A unified table is keyed by {SOURCE} and at least one source column"
            )

    @property
    def source_keys(self) -> list[str]:
        """The key columns that identify a row within a single source."""
        return [key for key in self.replica.keys if key != SOURCE]

    def merge_directly(self, sources: Mapping[str, RawTable]) -> MergeTarget:
        """Merge new changes directly into the target, with a separate merge for each source."""
        write_lock = Lock()

        def merge(name: str, changes_df: DataFrame, batch: Batch) -> None:
            with write_lock:
                self.replica.apply(changes_df, batch, within=_source_filter_sql(name))

        def purge(name: str, current_df: DataFrame) -> None:
            with write_lock:
                self.replica.purge_orphans(current_df, within=_source_filter_sql(name))

        self._follow(sources, merge, purge)
        return self.replica.table

    def merge_staged(
        self, sources: Mapping[str, RawTable], staging_dir: str
    ) -> MergeTarget:
        """Stage new changes from all sources, apply them in a single merge, and truncate the staging tables.

        The merge records the version of each staging table it consumed. If the job fails before truncating them,
        the next run truncates them first to avoid merging them twice. A ``NamedTable`` does not record these
        versions, so it replays the staged changes, but any newer change takes precedence.
        """
        table, write_lock = self.replica.table, Lock()
        stages = {
            name: Table(table.spark, f"{staging_dir}/{safe_name(name)}")
            for name in sources
        }

        def stage_changes(name: str, changes_df: DataFrame, batch: Batch) -> None:
            stages[name].append(changes_df.filter(is_change()), batch)

        def purge(name: str, current_df: DataFrame) -> None:
            stages[name].clear()
            with write_lock:
                self.replica.purge_orphans(current_df, within=_source_filter_sql(name))

        for stage in stages.values():
            if table.has_written(Batch(stage.path, stage.version)):
                stage.clear()
        self._follow(sources, stage_changes, purge)
        if non_empty_stages := [
            stage for stage in stages.values() if not stage.is_blank()
        ]:
            staged_df = union_all(stage.read() for stage in non_empty_stages)
            self.replica.apply(
                staged_df,
                *[Batch(stage.path, stage.version) for stage in non_empty_stages],
            )
            for stage in non_empty_stages:
                stage.clear()
        return table

    def _follow(
        self,
        sources: Mapping[str, RawTable],
        process_batch: Callable[[str, DataFrame, Batch], None],
        purge: Callable[[str, DataFrame], None],
    ) -> None:
        splitter = TenantSplitter(f"{self.checkpoints}/job-shared")

        def stream_source(name: str) -> None:
            follow(
                splitter.own_files(sources[name]),
                self.source_keys,
                f"{self.checkpoints}/{safe_name(name)}",
                lambda changes_df, batch: process_batch(
                    name, tag_source(changes_df, name), batch
                ),
                lambda current_df: purge(name, tag_source(current_df, name)),
            )

        templates = [raw.source.template() for raw in sources.values()]
        for template in {
            template.schema.json(): template for template in templates
        }.values():
            self.replica.prepare(tag_source(template, ""))
        map_in_parallel(self.replica.table.spark, stream_source, sources, self.jobs)


def _source_filter_sql(source_name: str) -> str:
    return f"t.{SOURCE} = {quote_literal(source_name)}"


def tag_source(df: DataFrame, source_name: str) -> DataFrame:
    """Add a ``_source`` column containing the source name."""
    return df.withColumn(SOURCE, F.lit(source_name))


def count_rows_by_source(
    sources_df: DataFrame,
    raw: DataFrame,
    unified: DataFrame,
    deleted_col: str = DELETED_FLAG,
) -> DataFrame:
    """Compare non-deleted raw row counts with unified row counts for each source from ``get_sources_for_table``."""
    raw_counts_df = (
        raw.filter(is_clear(deleted_col))
        .groupBy(SOURCE)
        .agg(F.count("*").alias("qtd_raw"))
    )
    bronze_counts_df = unified.groupBy(SOURCE).agg(F.count("*").alias("qtd_bronze"))
    return (
        sources_df.join(raw_counts_df, SOURCE, "left")
        .join(bronze_counts_df, SOURCE, "left")
        .fillna(0, ["qtd_raw", "qtd_bronze"])
        .selectExpr(
            "table_schema AS nome_schema",
            "table_name AS nome_table",
            "qtd_raw",
            "qtd_bronze",
        )
        .withColumn("difference", F.col("qtd_raw") - F.col("qtd_bronze"))
    )


@dataclass(frozen=True)
class Unification:
    """Unifies a table across all schemas tagged with a product, and reports row counts per source."""

    raw: RawCatalog
    bronze: Catalog
    dictionary: DataFrame
    checkpoints: str
    dictionary_schema: str = "dbo"
    connector: Connector = Connector()
    jobs: int = PARALLEL_JOBS

    def unify(
        self, product: str, table: str, mode: str = STAGED, schema: str | None = None
    ) -> MergeTarget:
        """Update the unified table in ``schema``, which defaults to the product name.

        * staged: one merge for all sources. The key comes from the dictionary entry for the product's database,
          and a single-column, non-integer key gets a surrogate key. Prefer this mode when there are many tenants.
        * direct: one merge per source. The key comes from the table's shared dictionary entry, and a
          single-column key that is not a foreign key gets a surrogate key.

        Nothing is written if there are no sources.
        """
        if mode not in MODES:
            raise ConfigurationError(
                f"Unknown mode {mode!r}; choose one of {', '.join(MODES)}"
            )
        schema = schema or product
        checkpoint_dir = "/".join(
            [self.checkpoints, "job-unified", *map(safe_name, (schema, table))]
        )
        sources_df = get_sources_for_table(
            self.raw.listing(None), self.raw.tags, self.raw.name, product, table
        )
        build_replica = partial(self._replica, product, table, mode, schema)
        replica, tenants = run_in_parallel(
            self.bronze.spark, build_replica, lambda: sorted(sources_df.collect())
        )
        unified = UnifiedTable(replica, checkpoint_dir, self.jobs)

        sources = {
            name: raw
            for name, tenant, _ in tenants
            if (raw := self.raw.locate(tenant, table))
        }
        if mode == STAGED:
            unified.merge_staged(sources, self.bronze.stage_folder(schema, table))
        else:
            unified.merge_directly(sources)
        if sources:
            self.bronze.write_report(
                f"unified_{schema}_{table}", self._counts(unified, tenants, sources)
            )
        return unified.replica.table

    def _replica(self, product: str, table: str, mode: str, schema: str) -> Replica:
        metadata_df = self.dictionary.filter(
            (F.col("table_name") == table) & self._description(product, mode)
        )
        keys = get_table_keys(metadata_df, ["table_name"]).first()
        if not (keys and keys.primary):
            raise ConfigurationError(f"The dictionary gives {table} no primary key")
        use_natural_key = keys.key_is_integer if mode == STAGED else keys.key_is_foreign
        surrogate_key = (
            keys.primary[0] + SURROGATE_SUFFIX
            if len(keys.primary) == 1 and not use_natural_key
            else None
        )
        target = self.bronze.table(schema, table)
        return Replica(
            target,
            [SOURCE, *keys.primary],
            keys.foreign,
            surrogate_key,
            connector=self.connector,
        )

    def _description(self, product: str, mode: str) -> Column:
        if mode == DIRECT:
            return F.col("destination_schema") == SHARED_DESTINATION
        return (F.col("database_name") == product) & (
            F.col("schema_name") == self.dictionary_schema
        )

    def _counts(
        self,
        unified: UnifiedTable,
        tenants: Sequence[Row],
        sources: Mapping[str, RawTable],
    ) -> DataFrame:
        deleted_col = self.connector.deleted
        sources_df = create_literal_df(
            self.bronze.spark,
            tenants,
            f"{SOURCE} string, table_schema string, table_name string",
        )
        raw_dfs = [
            df.select(SOURCE, F.col(deleted_col).cast("int"))
            for df in _read_raw_rows(sources, unified.source_keys)
        ]
        return count_rows_by_source(
            sources_df, union_all(raw_dfs), unified.replica.table.read(), deleted_col
        )


def _read_raw_rows(
    sources: Mapping[str, RawTable], keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the sources' current rows tagged with ``_source``, reading each shared snapshot only once."""
    shared_snapshots = defaultdict(dict)
    for name, raw in sources.items():
        if raw.snapshot and raw.snapshot.tenant:
            shared_snapshots[raw.snapshot.path, raw.snapshot.tenant[0]][
                name
            ] = raw.snapshot
        else:
            yield tag_source(raw.rows(keys), name)
    for (_, tenant_col), snapshots in shared_snapshots.items():
        source_by_tenant = F.map_from_arrays(
            F.lit([snapshot.tenant[1] for snapshot in snapshots.values()]),
            F.lit([*snapshots]),
        )
        yield next(iter(snapshots.values())).unrestricted().read().withColumn(
            SOURCE, source_by_tenant[column(tenant_col)]
        )
