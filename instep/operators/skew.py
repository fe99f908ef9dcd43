"""Data skew detection: find hot keys that have too many rows for a single task.

Detection only affects partitioning. Results are the same regardless of which keys are classified as hot.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.columns import columns, column_list_sql
from instep.operators.frames import Transform, is_broadcastable

# Approximate minimum row count for a hot key, equivalent to HOT_KEY_MIN_SAMPLES rows in the sample.
HOT_ROWS = 25_000
HOT_KEY_MIN_SAMPLES = 25

# Keys beyond this limit each have under 0.01% of the rows and are treated as regular keys.
MAX_HOT_KEYS = 10_000

# Salt buckets are hashed to partitions, so an even distribution needs several buckets per partition.
LANES_PER_PARTITION = 8


def get_salt_bucket_count(rows: DataFrame) -> int:
    """Return the number of salt buckets needed to distribute rows evenly across all shuffle partitions."""
    return LANES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def fingerprint(keys: Sequence[str]) -> str:
    """Build a SQL expression that hashes the key columns into a single 64-bit integer."""
    return f"xxhash64({column_list_sql(keys)})"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of ``keys``, grouped by the number of salt buckets each needs."""

    keys: Sequence[str]
    by_lanes: Mapping[int, Sequence[int]]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by sampling the key columns in one pass. Input small enough to broadcast has none.

        A key is hot if it has more rows than an average salt bucket, so the threshold scales with input size.
        """
        if is_broadcastable(rows):
            return cls(keys, {})
        fraction = min(1.0, HOT_KEY_MIN_SAMPLES / HOT_ROWS)
        counts_df = (
            rows.selectExpr(f"{fingerprint(keys)} AS key")
            .sample(fraction, seed=0)
            .rollup("key")
            .count()
        )
        # The rollup's grand total has a null key and sorts first.
        candidates_df = counts_df.filter(f"count > {fraction * HOT_ROWS}").orderBy(
            F.desc("count"), "key"
        )
        top_counts = dict(candidates_df.take(MAX_HOT_KEYS + 1))
        samples_per_bucket = max(
            fraction * HOT_ROWS, top_counts.pop(None, 0) / get_salt_bucket_count(rows)
        )
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, sample_count in top_counts.items():
            if sample_count > samples_per_bucket:
                hashes_by_bucket_count[
                    2 ** math.ceil(math.log2(sample_count / samples_per_bucket))
                ].append(key_hash)
        return cls(keys, dict(hashes_by_bucket_count))

    def __bool__(self) -> bool:
        return bool(self.by_lanes)

    @property
    def lanes(self) -> Column:
        """The number of salt buckets for each row's key, which is 1 unless the key is hot."""
        cases = [
            f"WHEN {fingerprint(self.keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)}) THEN {num_buckets}"
            for num_buckets, hashes in self.by_lanes.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into rows with regular keys and rows with hot keys."""
        is_hot = self.lanes > 1
        return rows.filter(~is_hot), rows.filter(is_hot)


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    fast_path: Transform | None = None,
) -> DataFrame:
    """Apply ``transform``, which processes each key independently, in steps that each see a subset of its rows.

    Each step would need its own shuffle, which only hot keys require. Regular keys are repartitioned by key once,
    and every step reuses that partitioning. If ``fast_path`` is given, it replaces ``transform`` for regular keys.
    """
    hot_keys = HotKeys.of(rows, keys)
    regular_df, hot_df = hot_keys.split(rows) if hot_keys else (rows, None)
    result_df = (fast_path or transform)(regular_df.repartition(*columns(keys)))
    return result_df.unionByName(transform(hot_df)) if hot_keys else result_df
