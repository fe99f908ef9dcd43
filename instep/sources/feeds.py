"""Data sources that support both batch and streaming reads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property
from hashlib import sha256
from typing import ClassVar, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    FEED_COLUMNS,
    INSERT,
)
from instep.functions.columns import column, columns
from instep.functions.times import moment
from instep.operators.changes import committed, require_feed
from instep.operators.frames import create_empty_df
from instep.sources import storage

# By default a stream skips files that are a week older than the newest, such as late-arriving copies of old files.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Source:
    """A Parquet file, folder or glob containing a change feed, an append-only table or a snapshot.

    Attributes:
        known_schema: The source schema. If None, the schemas of all files are merged to pick up new columns.
        options: Spark reader options. ``maxFilesPerTrigger`` splits a backlog into batches, but orders files by
            modification time, so use it only if they land in commit order or the job does not depend on order.
        tenant: A (column, value) pair that filters a multi-tenant source to one tenant. The column is
            dropped.
    """

    spark: SparkSession
    path: str
    known_schema: StructType | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    tenant: tuple[str, str] | None = None
    first_version: int | None = None
    selected: Sequence[str] | None = None
    since: datetime | None = None
    before: datetime | None = None
    inserted_at: datetime | None = None

    RESTRICTIONS: ClassVar = ("tenant", "first_version", "selected", "since", "before")

    @property
    def is_feed(self) -> bool:
        """Whether the source is a change feed. The required feed columns are validated when it is read as one."""
        return self.inserted_at is not None or CHANGE_TYPE in self._schema.names

    def select(self, *column_names: str) -> Self:
        """Project the feed to these payload columns, since a batch handler cannot prune the scan itself."""
        return replace(
            self, selected=list(dict.fromkeys([*column_names, *FEED_COLUMNS]))
        )

    def for_tenant(self, column_name: str, value: str) -> Self:
        """Filter the source to rows where ``column_name`` equals ``value``."""
        return replace(self, known_schema=self._schema, tenant=(column_name, value))

    def from_version(self, version: int) -> Self:
        """Filter the source to commits at or after ``version``."""
        return replace(self, first_version=version)

    def committed(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> Self:
        """Filter the source to commits between ``since`` (inclusive) and ``before`` (exclusive)."""
        return replace(self, known_schema=self._schema, since=since, before=before)

    def as_inserts(self, inserted_at: datetime) -> Self:
        """Expose a plain table as a single-commit feed of inserts, read directly from the table's files."""
        return replace(self, inserted_at=inserted_at)

    def unrestricted(self) -> Self:
        """Return the source without any row filters or column projection."""
        return replace(self, **dict.fromkeys(self.RESTRICTIONS))

    def checkpoint_in(self, folder: str) -> str:
        """Return the checkpoint location. Each commit time range gets its own, as it must process every file."""
        bounds = [
            f"{bound:%Y%m%dT%H%M%S%f}" if bound else "open"
            for bound in (self.since, self.before)
        ]
        return "-".join([folder, *bounds]) if self.since or self.before else folder

    def opens_with_load(self) -> bool:
        """Return whether the feed covers the full table, meaning it still contains version 0 or is empty."""
        full_feed = replace(self, first_version=None, since=None, before=None)
        return not full_feed.read().agg(F.min(COMMIT_VERSION)).first()[0]

    def first_file(self) -> str | None:
        """Return the lexicographically first input file path, or None if there are no files."""
        return min(self._files(), default=None)

    def digest_of_files(self) -> str:
        """Return a hash for detecting changes to the input files, or an empty string if Spark lists none."""
        files = sorted(self._files())
        return (
            sha256(
                repr([storage.get_file_signature(self.spark, files[0]), files]).encode()
            ).hexdigest()
            if files
            else ""
        )

    def read(self) -> DataFrame:
        """Read the currently available rows as a batch."""
        return self._restrict(self._batch())

    def template(self) -> DataFrame:
        """Return an empty DataFrame with the same schema as ``read``, without listing files."""
        return self._restrict(create_empty_df(self.spark, self._schema))

    def stream(self) -> DataFrame:
        """Stream the rows not yet processed according to the query's checkpoint."""
        return self._restrict(self._stream())

    def change_stream(self) -> DataFrame:
        """Validate that the source is a change feed, then stream it."""
        if self.inserted_at is None:
            require_feed(self._schema.names, self.path)
        return self.stream()

    @cached_property
    def _schema(self) -> StructType:
        return self.known_schema or self._discover_schema()

    def _discover_schema(self) -> StructType:
        return (
            self.spark.read.option("mergeSchema", True)
            .options(**self.options)
            .parquet(self.path)
            .schema
        )

    def _files(self) -> list[str]:
        return list(map(unquote, self._batch().inputFiles()))

    def _batch(self) -> DataFrame:
        if not any(storage.glob_names(self.spark, self.path)):
            return create_empty_df(self.spark, self._schema)
        return (
            self.spark.read.schema(self._schema)
            .options(**self.options)
            .parquet(self.path)
        )

    def _stream(self) -> DataFrame:
        path = self.path
        if storage.is_file(self.spark, path):
            # Streaming reads require a folder or a glob, so wrap a single file in a glob that matches only that file.
            folder, separator, file_name = path.rpartition("/")
            path = f"{folder}{separator}{{{file_name}}}"
        reader = self.spark.readStream.schema(self._schema).option(
            "maxFileAge", MAX_FILE_AGE
        )
        return reader.options(**self.options).parquet(path)

    def _restrict(self, df: DataFrame) -> DataFrame:
        if self.inserted_at:
            cdc_columns = {
                CHANGE_TYPE: F.lit(INSERT),
                COMMIT_VERSION: F.lit(0).cast("long"),
            }
            df = df.withColumns(
                cdc_columns | {COMMIT_TIMESTAMP: moment(self.inserted_at)}
            )
        df = committed(df, self.since, self.before)
        if self.first_version is not None:
            df = df.filter(F.col(COMMIT_VERSION) >= self.first_version)
        if self.tenant:
            column_name, value = self.tenant
            df = df.filter(column(column_name) == value).drop(column_name)
        return df.selectExpr(*columns(self.selected)) if self.selected else df


class NamedSource(Source):
    """A source backed by a Spark catalog table, where ``path`` is the qualified table name.

    Table formats with a native change feed return it when enabled through ``options``.
    """

    def _discover_schema(self) -> StructType:
        return (self._stream() if self.options else self._batch()).schema

    def _files(self) -> list[str]:
        # Formats with a native change feed manage their own files and report table replacement themselves.
        return [] if self.options else super()._files()

    def _batch(self) -> DataFrame:
        return self.spark.read.options(**self.options).table(self.path)

    def _stream(self) -> DataFrame:
        return self.spark.readStream.options(**self.options).table(self.path)
