"""Merge targets backed by Spark catalog tables whose format supports ``MERGE INTO``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from instep.errors import ConfigurationError, MissingTable
from instep.functions.columns import (
    columns,
    quote_literal,
    quote_identifier,
    escape_braces,
)
from instep.functions.types import widen_schema
from instep.operators.frames import has_rows, is_broadcastable
from instep.operators.joins import key_filter
from instep.operators.merge import Merge, build_merge_clauses, get_merged_schema
from instep.sources.feeds import NamedSource
from instep.sources.tables import KeyedTable
from instep.sources.versions import Batch, Declaration


@dataclass(frozen=True)
class NamedTable:
    """A catalog table used as a job's target in place of a ``KeyedTable``. ``path`` is its qualified name.

    The table format handles merges and publishes the change feed. Batches are not tracked, so the last one is
    replayed after a crash. Merges must therefore be idempotent and must not increment existing target values.
    As in SQL, nothing prevents two source rows from inserting the same key, and the values of a merge that
    inserts cannot reference the target alias ``t``.

    Attributes:
        keys: The primary key columns. Required only for a staging table of pending rows.
        provider: The table format used at creation. Defaults to the catalog's format.
        properties: Table properties set at creation, such as the one that enables the change feed.
        partition_by: The partition columns. Any that are missing from the schema are ignored.
        feed_options: The reader options that return the change feed instead of the current rows.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    provider: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    feed_options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self.path)

    def is_blank(self) -> bool:
        """Return whether the table is empty."""
        return not has_rows(self.read())

    def ensure(self, declared: Declaration | None) -> Self:
        """Create the table if it does not exist. Creation raises ``MissingTable`` if no columns are declared."""
        if not self.exists():
            if declared is None or not declared.columns:
                raise MissingTable(
                    f"{self.path} does not exist and no columns are declared for it"
                )
            self.spark.sql(self._definition(declared))
        return self

    def widen(self, schema: StructType) -> Self:
        """Evolve the table schema to fit ``schema`` by adding missing columns and widening types."""
        current_schema = self.read().schema.toNullable()
        widened_schema = widen_schema(current_schema, schema)
        for old_field, new_field in zip(current_schema, widened_schema, strict=False):
            if old_field.dataType != new_field.dataType:
                data_type = new_field.dataType.simpleString()
                self.spark.sql(
                    f"ALTER TABLE {self.path} ALTER COLUMN {quote_identifier(old_field.name)} TYPE {data_type}"
                )
        if added_fields := widened_schema[len(current_schema) :]:
            self.spark.sql(
                f"ALTER TABLE {self.path} ADD COLUMNS ({added_fields.toDDL()})"
            )
        return self

    def beside(self, suffix: str) -> Self:
        """Return a table with the same configuration and ``suffix`` appended to its name."""
        stem = self.path.removesuffix("`")
        return replace(self, path=stem + suffix + self.path[len(stem) :])

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self.spark.table(self.path)

    def read_near(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Read the table, prefiltered for a join with ``rows`` on the keys ``on``. May include unmatched rows."""
        table_df = self.read()
        return (
            table_df if is_broadcastable(table_df) else key_filter(rows, on)(table_df)
        )

    def feed(self) -> NamedSource:
        """Return the table's change feed."""
        return NamedSource(self.spark, self.path, options=self.feed_options)

    def has_written(self, *batches: Batch) -> bool:
        """Always return False, since the table does not track batches."""
        return False

    def merge(
        self,
        source: DataFrame,
        spec: Merge,
        *batches: Batch,
        within: str = "true",
        at: datetime | None = None,
        like: DataFrame | None = None,
    ) -> Self:
        """Evolve the schema, then merge ``source`` into the target rows (alias ``t``) that satisfy ``within``.

        Takes the same arguments as ``KeyedTable.merge``, but ignores ``batches`` and ``like`` and rejects ``at``.
        """
        if at is not None:
            raise ConfigurationError(f"{self.path} dates its own commits")
        # A micro-batch belongs to its stream's SparkSession, and both sides of a merge must use the same session.
        table = replace(self, spark=source.sparkSession)
        table.widen(get_merged_schema(table.read(), source, spec))
        clauses = build_merge_clauses(table.read(), source, spec, within)
        table.spark.sql(
            f"MERGE INTO {escape_braces(self.path)} t USING {{rows}} s {escape_braces(clauses)}",
            rows=source,
        )
        return self

    def discard(self, processed_df: DataFrame, rest: DataFrame | None = None) -> None:
        """Delete the rows whose keys appear in ``processed_df``. ``rest`` is ignored."""
        spec = Merge("delete", self.keys)
        self.merge(processed_df.select(columns(self.keys)), spec)

    def _definition(self, declared: Declaration) -> str:
        def build_column_ddl(schema_field: StructField) -> str:
            identity_clause = (
                " GENERATED ALWAYS AS IDENTITY"
                if schema_field.name == declared.identity
                else ""
            )
            return StructType([schema_field]).toDDL() + identity_clause

        schema = declared.schema.toNullable()
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.path} ({', '.join(map(build_column_ddl, schema))})"
        ]
        if self.provider:
            clauses.append(f"USING {self.provider}")
        if partition_columns := columns(
            name for name in self.partition_by if name in schema.names
        ):
            clauses.append(f"PARTITIONED BY ({', '.join(partition_columns)})")
        if properties := [
            f"{quote_literal(name)} = {quote_literal(value)}"
            for name, value in self.properties.items()
        ]:
            clauses.append(f"TBLPROPERTIES ({', '.join(properties)})")
        return " ".join(clauses)


MergeTarget = KeyedTable | NamedTable
