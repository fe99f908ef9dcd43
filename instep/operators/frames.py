"""General-purpose DataFrame helpers shared by several operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from instep.functions.columns import column_list_sql, require_keys

Transform = Callable[[DataFrame], DataFrame]

# Spark estimates inputs of unknown size in exabytes, so estimates beyond this threshold are meaningless.
UNKNOWN_BYTES = 1 << 53


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by the SQL ORDER BY expressions in ``order_by``.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    require_keys(keys)
    rank_sql = f"row_number() OVER (PARTITION BY {column_list_sql(keys)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{rank_sql} AS __rank").filter("__rank = 1").drop("__rank")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    # Spark reanalyzes the plan on every union, so chaining hundreds of them would take quadratic time.
    if mid := len(dfs) // 2:
        return union_all(dfs[:mid]).unionByName(
            union_all(dfs[mid:]), allowMissingColumns=True
        )
    return dfs[0]


def union_with_label(
    label_col: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Apply ``union_all``, prepending a column with the label of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated from the plan."""
    return spark.range(0).select(F.inline(F.lit(None).cast(ArrayType(schema)))).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows of job metadata, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return (
        spark.createDataFrame(pa.Table.from_pylist(records), schema)
        if records
        else create_empty_df(spark, schema)
    )


def has_rows(df: DataFrame) -> bool:
    """Return whether ``df`` has any rows. Stops at the first non-empty partition, whereas ``isEmpty`` opens them all."""
    return bool(df.select().take(1))


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``. It is reliable for scans, but far too high after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's inputs, excluding any whose size Spark does not know."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(size for size in sizes if size < UNKNOWN_BYTES)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
