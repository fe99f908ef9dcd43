"""Approximate statistics for sizing jobs. Each takes one pass and shuffles fixed-size sketches instead of rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from instep.functions.changes import (
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    INSERT,
    POSTIMAGE,
    commit_day,
    is_change,
    is_type,
)
from instep.functions.columns import column, columns, quote_identifier, total
from instep.functions.times import month_of, whole_seconds_between

# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Per-partition sketches are pre-aggregated into this many buckets before the final single-task merge.
MERGE_BUCKETS = 64


def _group_by_bucket(df: DataFrame) -> GroupedData:
    return df.withColumn("__lane", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        "__lane"
    )


def _distinct_sketch(value_hash: Column) -> Column:
    return F.hll_sketch_agg(value_hash, SKETCH_BITS)


def count_changed_keys_per_day(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each day with changes, count them and estimate the distinct keys for that day and the trailing 7 days."""
    daily_df = (
        feed.filter(is_change())
        .groupBy(commit_day().alias("day"))
        .agg(
            F.count("*").alias("changes"),
            _distinct_sketch(F.xxhash64(*columns(keys))).alias("sketch"),
        )
    )
    is_same_day = F.col("day") == F.col("commit_date")
    return (
        daily_df.withColumn(
            "commit_date", F.explode(F.sequence("day", F.date_add("day", 6)))
        )
        .groupBy("commit_date")
        .agg(
            F.max(F.when(is_same_day, F.col("changes"))).alias("change_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "keys_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("keys_week"),
        )
        .filter("change_rows IS NOT NULL")
    )


def compute_lag_percentiles(
    feed: DataFrame, edited_at: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named percentiles of replication lag, in seconds from edit to commit, per commit month.

    The initial load is excluded because its rows were edited before replication began.
    """
    edits_df = feed.filter(
        is_type(INSERT, POSTIMAGE)
        & (F.col(COMMIT_VERSION) >= 1)
        & column(edited_at).isNotNull()
    )
    lag = whole_seconds_between(column(edited_at), F.col(COMMIT_TIMESTAMP))
    percentiles = F.percentile_approx(
        lag, list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        edits_df.groupBy(month_of(F.col(COMMIT_TIMESTAMP)).alias("commit_month"))
        .agg(F.count("*").alias("change_rows"), percentiles.alias("lags"))
        .withColumns(
            {name: F.col("lags")[index] for index, name in enumerate(quantiles)}
        )
        .drop("lags")
    )


def find_frequent_values(df: DataFrame, col_name: str, min_support: float) -> DataFrame:
    """Find the values that occur in at least a ``min_support`` fraction of a column's non-null rows.

    No value below half that frequency is returned. ``total_rows`` is exact, and the error in ``row_estimate``
    is less than ``min_support * total_rows / 4``.
    """
    # The sketch's error is at most 3.5 * total_rows / max_tracked.
    max_tracked = math.ceil(16 / min_support)
    k = math.ceil(2 / min_support)
    sketch = F.expr(
        f"approx_top_k_accumulate({quote_identifier(col_name)}, {max_tracked}) AS sketch"
    )
    buckets_df = _group_by_bucket(df.filter(column(col_name).isNotNull())).agg(
        F.count("*").alias("rows"), sketch
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k}) AS top"
    )
    # Spark cannot combine zero sketches. Grouping by a constant skips the aggregation on empty input.
    summary_df = buckets_df.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"), top_k
    )
    return (
        summary_df.select("total_rows", F.inline("top"))
        .filter(F.col("count") >= 0.75 * min_support * F.col("total_rows"))
        .select(
            F.col("item").alias(col_name),
            "total_rows",
            F.col("count").alias("row_estimate"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with the total row count, null count and approximate distinct count."""

    def build_partial_stats(index: int, value: Column) -> Column:
        # Hash first to support all data types and to count empty strings, which the sketch would skip.
        sketch = _distinct_sketch(F.when(value.isNotNull(), F.xxhash64(value)))
        return F.struct(
            F.count_if(value.isNull()).alias("nulls"), sketch.alias("sketch")
        ).alias(f"column_{index}")

    def build_profile(index: int, name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            total("rows").alias("table_rows"),
            total(f"column_{index}.nulls").alias("null_rows"),
            F.hll_sketch_estimate(
                F.hll_union_agg(f"column_{index}.sketch", True)
            ).alias("distinct_estimate"),
        )

    partial_stats = [
        build_partial_stats(index, column(name))
        for index, name in enumerate(df.columns)
    ]
    buckets_df = _group_by_bucket(df).agg(F.count("*").alias("rows"), *partial_stats)
    profiles = [build_profile(index, name) for index, name in enumerate(df.columns)]
    return buckets_df.agg(F.array(profiles).alias("profiles")).select(
        F.inline("profiles")
    )
