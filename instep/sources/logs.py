"""Append-only tables that store the events a stream has processed."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.changes import COMMIT_TIMESTAMP
from instep.functions.times import to_ordering_value
from instep.sources.tables import Table
from instep.sources.versions import Batch, Declaration, VersionedTable

_NUMERIC_TIME = "__tick"


@dataclass(frozen=True)
class EventLog:
    """A log of events with a ``time`` column, from which each batch reads only the keys and time range it needs.

    Parquet data skipping works on numeric columns but not on TIMESTAMP_NTZ, so each row also stores its
    time as a number.
    """

    table: Table
    time: str = COMMIT_TIMESTAMP

    @classmethod
    def beside(
        cls, result_table: VersionedTable, time_column: str = COMMIT_TIMESTAMP
    ) -> Self:
        """Return the event log for a stream's result table."""
        return cls(
            Table(result_table.spark, f"{result_table.path}_events"), time_column
        )

    def create(self, template_df: DataFrame) -> None:
        """Create the log with the schema of ``template_df`` if it does not exist."""
        self.table.ensure(Declaration(self._stored(template_df).schema))

    def read(self) -> DataFrame:
        """Read all logged events."""
        return self.table.read().drop(_NUMERIC_TIME)

    def read_since(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Read events matching ``df`` on ``join_keys``, from its earliest time onward. May include other keys."""
        min_time, _ = self._span(df)
        return (
            self.table.read_near(df, join_keys)
            .filter(F.col(_NUMERIC_TIME) >= min_time)
            .drop(_NUMERIC_TIME)
        )

    def read_around(
        self, df: DataFrame, join_keys: Sequence[str], margin: int = 0
    ) -> DataFrame:
        """Read events like ``read_since``, but within the time range of ``df`` padded by ``margin`` seconds."""
        min_time, max_time = self._span(df)
        in_range = F.col(_NUMERIC_TIME).between(
            min_time - margin - 1, max_time + margin + 1
        )
        return self.table.read_near(df, join_keys).filter(in_range).drop(_NUMERIC_TIME)

    def append(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Append a batch idempotently and return its rows as stored in the log."""
        return (
            self.table.append(self._stored(df), batch)
            .appended_by(batch)
            .drop(_NUMERIC_TIME)
        )

    def append_unseen(
        self, df: DataFrame, dedup_keys: Sequence[str], batch: Batch
    ) -> DataFrame:
        """Deduplicate ``df`` and ``append`` the rows not yet logged. Duplicates share ``dedup_keys`` and time."""
        new_df = df.dropDuplicates(list(dedup_keys))
        if not self.table.is_blank():
            new_df = new_df.join(
                self.read_around(df, dedup_keys), list(dedup_keys), "left_anti"
            )
        return self.append(new_df, batch)

    def _stored(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_NUMERIC_TIME, to_ordering_value(df, self.time))

    def _span(self, df: DataFrame) -> tuple[int, int]:
        return (
            self._stored(df)
            .selectExpr(
                f"zeroifnull(min({_NUMERIC_TIME}))", f"zeroifnull(max({_NUMERIC_TIME}))"
            )
            .first()
        )
