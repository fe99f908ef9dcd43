"""Generate integer keys without shuffling all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from instep.functions.columns import columns, column_list_sql, quote_identifier
from instep.operators.skew import fingerprint, get_salt_bucket_count
from instep.sources.storage import materialize

_RANGE = "__range"
_POSITION = "__position"
_SHIFT = "__shift"


def fill_surrogate_keys(
    df: DataFrame, column_name: str, keys: Sequence[str], above: int
) -> DataFrame:
    """Fill nulls in ``column_name`` with unique surrogate keys greater than ``above``.

    Rows are hashed into n buckets by their unique ``keys``, and each bucket assigns IDs with a stride of n.
    This leaves small gaps but needs no coordination between tasks and is deterministic across task retries.
    """
    num_buckets = get_salt_bucket_count(df)
    quoted_column = quote_identifier(column_name)
    bucket = f"pmod({fingerprint(keys)}, {num_buckets})"
    row_index = f"row_number() OVER (PARTITION BY {bucket}, {quoted_column} IS NULL ORDER BY {column_list_sql(keys)}) - 1L"
    return df.withColumn(
        column_name,
        F.expr(
            f"coalesce({quoted_column}, {above + 1}L + ({row_index}) * {num_buckets} + {bucket})"
        ),
    )


def with_sequential_id(
    df: DataFrame, column_name: str, order_by: Sequence[str]
) -> DataFrame:
    """Add consecutive IDs starting at 1, ordered by ``order_by``, which must uniquely identify each row.

    Rows are range-partitioned, sorted and materialized once. Only the partition statistics, one row per
    shuffle partition, are processed in a single task.
    """
    sorted_df = df.repartitionByRange(*columns(order_by)).sortWithinPartitions(
        *columns(order_by)
    )
    position_columns = {
        _RANGE: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    materialized_df = materialize(sorted_df.withColumns(position_columns))
    partition_stats_df = materialized_df.groupBy(_RANGE).agg(
        F.count("*").alias("size"), F.max(_POSITION).alias("last")
    )
    offsets_df = partition_stats_df.select(
        _RANGE,
        (F.sum("size").over(Window.orderBy(_RANGE)) - F.col("last")).alias(_SHIFT),
    )
    joined_df = materialized_df.join(F.broadcast(offsets_df), _RANGE)
    return joined_df.select(
        *columns(df.columns), (F.col(_POSITION) + F.col(_SHIFT)).alias(column_name)
    )
