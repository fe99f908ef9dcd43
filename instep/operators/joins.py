"""Join helpers that handle key skew and reduce the cost of highly selective joins.

Adaptive query execution (AQE) only splits a skewed partition when both sides of the join come directly from a
shuffle. A parent side that was just deduplicated by key does not, so hot keys are salted here.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.columns import column, columns, quote_identifier
from instep.operators.frames import Transform, is_broadcastable
from instep.operators.skew import HotKeys, fingerprint

SALT = "__lane"

# Limits on the number and total size of keys broadcast to prefilter a large table before it is shuffled.
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_BYTES = 64 << 20

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def _get_key_types(rows: DataFrame, keys: Sequence[str]) -> list[str | None]:
    dtypes = {name.lower(): data_type for name, data_type in rows.dtypes}
    return [dtypes.get(key.lower()) for key in keys]


def _are_hash_compatible(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> bool:
    """Return whether matching join keys always hash equally, which requires identical types and no string collations."""
    key_types = _get_key_types(left_df, on)
    return key_types == _get_key_types(right_df, on) and not any(
        dtype is None or "collate" in dtype for dtype in key_types
    )


def align_join_keys(
    target: DataFrame, source: DataFrame, key_mapping: Mapping[str, str]
) -> dict[str, Column]:
    """Map each target join key in ``key_mapping`` to its source column expression.

    Integers are cast to the target type so that equal values hash equally. Values that overflow could not match anyway.
    """
    type_pairs = zip(
        _get_key_types(target, list(key_mapping)),
        _get_key_types(source, list(key_mapping.values())),
        strict=True,
    )
    return {
        target_key: (
            column(source_key).try_cast(target_type)
            if target_type in _INTEGER_TYPES and source_type in _INTEGER_TYPES
            else column(source_key)
        )
        for (target_key, source_key), (target_type, source_type) in zip(
            key_mapping.items(), type_pairs, strict=True
        )
    }


def salt_join_inputs(
    rows: DataFrame,
    parents: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a many-to-one join, salted if needed, and their join keys; see ``lookup``.

    Rows with a hot key are salted with a hash of ``spread_by``, which is deterministic across task
    retries. Only the parent rows of hot keys are replicated for each salt value.
    """
    # Spark broadcasts a small parent table, so there is no shuffle to skew.
    if is_broadcastable(parents):
        return rows, parents, list(on)
    parents = parents.withColumns(
        align_join_keys(rows, parents, {key: key for key in on})
    )
    if not _are_hash_compatible(rows, parents, on):
        return rows, parents, list(on)
    hot_keys = HotKeys.of(rows if like is None else like, on)
    if not hot_keys:
        return rows, parents, list(on)
    return (
        rows.withColumn(
            SALT, F.pmod(F.expr(fingerprint(spread_by)), hot_keys.lanes).cast("int")
        ),
        parents.withColumn(SALT, F.explode(F.sequence(F.lit(0), hot_keys.lanes - 1))),
        [*on, SALT],
    )


def lookup(
    rows: DataFrame,
    parents: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a parent table with one or a few rows per key, salting hot keys if needed.

    Args:
        spread_by: Columns that distinguish rows with the same join key, such as their primary key.
        how: Join type: left, inner, left_semi or left_anti.
        like: A DataFrame with the same hot keys that is cheaper to scan, such as the feed ``rows`` is derived from.
    """
    rows, parents, on = salt_join_inputs(rows, parents, on, spread_by, like)
    return rows.join(parents, on, how).drop(SALT)


def key_filter(rows: DataFrame, on: Sequence[str]) -> Transform:
    """Return a transform that drops most rows of a large DataFrame that cannot join to ``rows``, without shuffling it.

    Each integer key's range is pushed down to the Parquet scan for data skipping. If the keys are small enough to
    broadcast, a semi join drops the remaining unmatched rows. A DataFrame without the key columns is returned unchanged.
    """
    keys_df = rows.select(columns(on)).distinct()
    integer_keys = [
        quote_identifier(key)
        for key, dtype in zip(on, _get_key_types(rows, on), strict=True)
        if dtype in _INTEGER_TYPES
    ]
    bounds_sql = [
        f"array(zeroifnull(min({key})), zeroifnull(max({key})))" for key in integer_keys
    ]
    key_count, key_bytes, *key_ranges = keys_df.selectExpr(
        "count(*)", "zeroifnull(sum(len(string(struct(*)))))", *bounds_sql
    ).first()
    can_broadcast = key_count <= MAX_BROADCAST_KEYS and key_bytes <= MAX_BROADCAST_BYTES

    def prefilter(df: DataFrame) -> DataFrame:
        if not _are_hash_compatible(rows, df, on):
            return df
        for key, (min_key, max_key) in zip(integer_keys, key_ranges, strict=True):
            df = df.filter(f"{key} BETWEEN {min_key} AND {max_key}")
        return (
            df.join(F.broadcast(keys_df), list(on), "left_semi").select(
                columns(df.columns)
            )
            if can_broadcast
            else df
        )

    return prefilter
