"""Plain Parquet tables for users and external tools, such as reports, optionally registered in the Spark catalog."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from instep.sources import storage


@dataclass(frozen=True)
class PlainTable:
    """A plain Parquet folder. If a qualified ``name`` is set, each write registers or refreshes it in the catalog."""

    spark: SparkSession
    path: str
    name: str | None = None

    def exists(self) -> bool:
        """Return whether any Parquet files have been written."""
        return any(storage.glob_names(self.spark, f"{self.path}/*.parquet"))

    def read(self) -> DataFrame:
        """Read the table by name if it is registered, otherwise by path."""
        is_registered = self.name and self.spark.catalog.tableExists(self.name)
        return (
            self.spark.table(self.name)
            if is_registered
            else self.spark.read.parquet(self.path)
        )

    def overwrite(self, df: DataFrame) -> Self:
        """Overwrite the table with ``df``, which must not read from this table."""
        return self._write(df, "overwrite")

    def append(self, df: DataFrame) -> Self:
        """Append ``df`` to the table."""
        return self._write(df, "append")

    def _write(self, df: DataFrame, mode: str) -> Self:
        df.write.parquet(self.path, mode)
        if self.name and self.spark.catalog.tableExists(self.name):
            self.spark.catalog.refreshTable(self.name)
        elif self.name:
            self.spark.catalog.createTable(self.name, self.path, "parquet", df.schema)
        return self
