"""Versioned Parquet sink for the streaming jobs, safe to rewrite while it is being read or after a crash.

Spark cannot overwrite a Parquet directory from a plan that reads it. Each write therefore goes to a new version
directory, which is committed by a single rename along with metadata that locates the current data::

    <table>/0000000007/rows/         all rows, or only those of the rewritten partitions
    <table>/0000000007/changes/      change records from a merge, for the downstream layer
    <table>/0000000007/_state.json

Committed versions are never modified or deleted. A table supports one writer at a time.
"""

import json
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from instep.errors import MissingTable
from instep.functions.times import EPOCH
from instep.functions.types import widen_schema
from instep.operators.frames import estimated_bytes, create_empty_df
from instep.operators.joins import key_filter
from instep.sources import storage

VERSION_GLOB = "[0-9]" * 10

# Below this size, shuffling the whole table is cheaper than computing a filter to prune it.
LARGE_TABLE_BYTES = 64 << 20


def version_folder_name(version: int) -> str:
    """Return the directory name for a version, zero-padded so that names sort in version order."""
    return f"{version:010}"


def is_large(rows: DataFrame) -> bool:
    """Return whether a scan is large enough to be worth pruning before a join."""
    return estimated_bytes(rows) > LARGE_TABLE_BYTES


class Batch(NamedTuple):
    """Identifies an input batch by writer ID and batch number, so that it is written exactly once."""

    writer: str
    number: int

    @classmethod
    def now(cls, writer: str) -> Self:
        """Create a timestamp-numbered batch that sorts after all previous ones, for idempotent writes."""
        return cls(writer, time.time_ns())


@dataclass(frozen=True)
class Declaration:
    """The definition used to create a table that does not exist yet.

    Attributes:
        identity: Name of a bigint identity column, generated for new rows.
        partition_by: SQL expression over the key that computes each row's partition; see ``KeyedTable``.
    """

    columns: str | StructType
    keys: Sequence[str] = ()
    identity: str | None = None
    partition_by: str | None = None

    @classmethod
    def numbered(
        cls, schema: StructType, keys: Sequence[str], identity: str | None, **kwargs
    ) -> Self:
        """Create a declaration from ``schema``, prepending the ``identity`` column if one is given."""
        identity_fields = [StructField(identity, LongType())] if identity else []
        return cls(StructType([*identity_fields, *schema]), keys, identity, **kwargs)

    @property
    def schema(self) -> StructType:
        """The declared schema."""
        return (
            StructType.fromDDL(self.columns)
            if isinstance(self.columns, str)
            else self.columns
        )


@dataclass(frozen=True)
class State:
    """Table metadata as of the latest commit. ``rows`` maps each partition to its data directory."""

    version: int = -1
    fields: Sequence[dict] = ()
    keys: Sequence[str] = ()
    partition_by: str | None = None
    identity: str | None = None
    last_identity: int = 0
    last_commit_time: str = str(EPOCH)
    rows: dict[str, str] = field(default_factory=dict)
    batches: dict[str, dict[str, int]] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return StructType.fromJson({"fields": self.fields})

    def includes(self, batches: Sequence[Batch]) -> bool:
        """Return whether ``batches`` is non-empty and all of them have been committed."""
        last_committed = {
            writer: progress["number"] for writer, progress in self.batches.items()
        }
        return bool(batches) and all(
            writer in last_committed and number <= last_committed[writer]
            for writer, number in batches
        )

    def extended(self, schema: StructType) -> "State":
        """Return a copy of the state with any new columns from ``schema`` appended."""
        existing_names = {name.lower() for name in self.schema.names}
        new_fields = [
            f.jsonValue()
            for f in schema.toNullable()
            if f.name.lower() not in existing_names
        ]
        return replace(self, fields=[*self.fields, *new_fields])


class VersionedTable:
    """Base class for plain and keyed tables that versions writes and tracks committed batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def version(self) -> int:
        """The latest version, starting at 0, or -1 if the table does not exist."""
        return int(
            next(storage.glob_names(self.spark, f"{self.path}/{VERSION_GLOB}"), -1)
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.version >= 0

    def is_blank(self) -> bool:
        """Return whether the current version references no data directories."""
        return not self._state().rows

    def ensure(self, declared: Declaration | None) -> Self:
        """Create the table if it does not exist. Creation raises ``MissingTable`` if no columns are declared."""
        if not self.exists():
            if declared is None or not declared.columns:
                raise MissingTable(
                    f"{self.path} does not exist and no columns are declared for it"
                )
            self._publish(self._draft(), self._first_state(declared))
        return self

    def widen(self, schema: StructType) -> Self:
        """Evolve the table schema to fit ``schema`` by adding missing columns and widening types."""
        state = self._existing()
        if (
            widened_schema := widen_schema(state.schema, schema)
        ).simpleString() != state.schema.simpleString():
            self._publish(
                self._draft(),
                replace(state, fields=widened_schema.jsonValue()["fields"]),
            )
        return self

    def beside(self, suffix: str) -> Self:
        """Return a sibling table of the same type, at this table's path plus ``suffix``."""
        return type(self)(self.spark, self.path + suffix)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        state = self._existing()
        return self._scan(state.schema, state.rows.values())

    def read_near(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Read a superset of the records that match ``rows`` on the join keys ``on``, to reduce join input.

        Records with the same join key are either all returned or all pruned.
        """
        table_df = self.read()
        return key_filter(rows, on)(table_df) if is_large(table_df) else table_df

    def has_written(self, *batches: Batch) -> bool:
        """Return whether ``batches`` is non-empty and all of them have been committed."""
        return self._state().includes(batches)

    def version_of(self, writer: str) -> int:
        """Return the version in which the writer's latest batch was committed."""
        return self._existing().batches[writer]["version"]

    def _first_state(self, declared: Declaration) -> State:
        return State(keys=declared.keys, identity=declared.identity).extended(
            declared.schema
        )

    def _state(self) -> State:
        if (version := self.version) < 0:
            return State()
        return State(
            **json.loads(
                storage.read_text(
                    self.spark,
                    f"{self.path}/{version_folder_name(version)}/_state.json",
                )
            )
        )

    def _existing(self) -> State:
        state = self._state()
        if state.version < 0:
            raise MissingTable(f"{self.path} does not exist")
        return state

    def _scan(
        self, schema: StructType, folders: Iterable[str], **options: object
    ) -> DataFrame:
        # A closing brace is the only glob character that Spark does not escape in partition names.
        paths = [f"{self.path}/" + folder.replace("}", r"\}") for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).options(**options).parquet(*paths)

    def _draft(self) -> str:
        return f"{self.path}/draft-{uuid.uuid4().hex}"

    def _publish(
        self, staging_path: str, state: State, batches: Sequence[Batch] = ()
    ) -> None:
        version = state.version + 1
        progress = {
            writer: {"number": number, "version": version} for writer, number in batches
        }
        state = replace(state, version=version, batches=state.batches | progress)
        storage.write_text(
            self.spark, f"{staging_path}/_state.json", json.dumps(asdict(state))
        )
        storage.publish(
            self.spark, staging_path, f"{self.path}/{version_folder_name(version)}"
        )
