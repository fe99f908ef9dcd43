"""Utilities for distributing this package and its models to executors and processing text in size-limited batches."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.functions.columns import column
from instep.operators.frames import estimated_bytes, estimate_input_bytes
from instep.sources.storage import materialize, new_temp_path, write_bytes

# Intermediate arrays are about 20 times the size of the input, so a task processes this much text at a time.
BATCH_BYTES = 2 << 20

# For operations that have smaller intermediate arrays and benefit from larger batches.
LARGE_BATCH_BYTES = 4 << 20

# Maximum size of a materialized key table that is broadcast to avoid shuffling the texts.
BROADCAST_THRESHOLD_BYTES = 8 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_package_shipped_to = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it was already submitted as an archive.
    if sc in _package_shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_temp_path(spark, package_dir.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _package_shipped_to.add(sc)


def iter_batch_slices(
    strings: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized string gets its own slice and is never split."""
    ends = np.cumsum(pc.binary_length(strings).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, (ends[start - 1] if start else 0) + max_bytes, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_text_column(name: str) -> Column:
    """Cast a column to string, turning nulls into empty strings and invalid UTF-8 into replacement characters."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def make_batched_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    result: str,
    max_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF with return type ``result`` that applies ``compute`` to batches of non-null strings.

    ``compute`` is broadcast together with the model it is bound to, so each worker deserializes the model once
    and reuses its caches across tasks.
    """
    ship_package(spark)
    broadcast_compute = spark.sparkContext.broadcast(compute)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for strings in batches:
            for batch_slice in iter_batch_slices(strings, max_bytes):
                yield broadcast_compute.value(strings[batch_slice])

    apply.__name__ = getattr(compute, "__name__", apply.__name__)
    return F.arrow_udf(apply, result)


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with the DataFrame's existing columns."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(rows, "fields")
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in rows.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def materialize_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark clean up its upstream shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if its files fit ``BROADCAST_THRESHOLD_BYTES``; a larger one is shuffled."""
    return F.broadcast(df) if estimated_bytes(df) <= BROADCAST_THRESHOLD_BYTES else df


def estimate_num_partitions(rows: DataFrame, bytes_per_partition: int) -> int:
    """Return the partition count for the input files at the target size, at least the session's shuffle partitions."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, math.ceil(estimate_input_bytes(rows) / bytes_per_partition)
    )
