"""Operators that compare two states of a keyed table. Value comparisons are null-safe."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETED_FLAG,
    POSTIMAGE,
    PREIMAGE,
    is_hard_or_soft_delete,
    is_type,
)
from instep.functions.columns import (
    column,
    columns,
    any_differ_sql,
    concat_matching_labels,
    quote_identifier,
)
from instep.operators.changes import committed, get_live_rows, get_latest_changes
from instep.operators.frames import union_all, union_with_label
from instep.operators.merge import Merge, merge_images


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the row images that turn ``old_df`` into ``new_df``. Added columns are treated as previously null."""
    return merge_images(
        old_df,
        new_df,
        Merge("full_sync", keys, skip_unchanged=True, unique_source=True),
        keys,
    )


def _pack_columns(
    df: DataFrame, keys: Sequence[str], compare_cols: Sequence[str], struct_name: str
) -> DataFrame:
    return df.select(*columns(keys), F.struct(columns(compare_cols)).alias(struct_name))


def find_row_drift(
    source: DataFrame,
    replica: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the keys whose rows differ between a source and its replica.

    ``finding`` is missing, orphan or changed, and ``differing_columns`` lists the changed columns.
    """
    source = _pack_columns(source, keys, compare_cols, "__source")
    replica = _pack_columns(replica, keys, compare_cols, "__replica")
    joined_df = source.join(replica, list(keys), "full")
    unmatched_finding = F.when(F.col("__replica").isNull(), "missing").when(
        F.col("__source").isNull(), "orphan"
    )
    differing_cols = concat_matching_labels(
        {name: any_differ_sql([name], "__source", "__replica") for name in compare_cols}
    )
    return joined_df.filter("__source IS DISTINCT FROM __replica").select(
        *columns(keys),
        F.coalesce(unmatched_finding, F.lit("changed")).alias("finding"),
        F.when(unmatched_finding.isNull(), differing_cols).alias("differing_columns"),
    )


def _row_hash(df: DataFrame, column_names: Sequence[str]) -> str:
    """Return SQL that hashes the columns. Spark's hash skips nulls, even nested ones, so they are encoded explicitly."""
    hash_inputs = [
        f"{quote_identifier(name)} IS NULL, "
        + (
            f"to_json({quote_identifier(name)})"
            if "<" in data_type
            else quote_identifier(name)
        )
        for name, data_type in df.select(columns(column_names)).dtypes
    ]
    return f"xxhash64({', '.join(hash_inputs)})"


def find_drifted_keys(
    source: DataFrame,
    replica: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return only the keys that ``find_row_drift`` reports, shuffling row hashes instead of full rows."""
    hashed_dfs = [
        df.selectExpr(*columns(keys), f"{_row_hash(df, compare_cols)} __hash")
        for df in (source, replica)
    ]
    hashes_match = F.expr("count(*) = 2 AND min(__hash) = max(__hash) AS __in_step")
    return (
        union_all(hashed_dfs)
        .groupBy(columns(keys))
        .agg(hashes_match)
        .filter("NOT __in_step")
        .drop("__in_step")
    )


def compare_range_checksums(
    source: DataFrame,
    replica: DataFrame,
    key: str,
    compare_cols: Sequence[str],
    ranges: int,
) -> DataFrame:
    """Compare checksums over at most ``ranges`` equal-width ranges of an integer key; ``in_step`` marks a match.

    ``find_row_drift`` shuffles both tables in full. This shuffles one checksum per range and input partition, and
    identifies the ranges that need a row-level comparison.
    """
    row_hash = _row_hash(source, [key, *compare_cols])
    keys_df = (
        source.select(quote_identifier(key))
        .union(replica.select(quote_identifier(key)))
        .toDF("key")
    )
    min_key, max_key = keys_df.selectExpr(
        "zeroifnull(min(key))", "zeroifnull(max(key))"
    ).first()
    range_start = f"{quote_identifier(key)} - ({quote_identifier(key)} - {min_key}L) % {(max_key - min_key) // ranges + 1}L AS range_start"
    input_dfs = {True: source, False: replica}
    hashed_dfs = {
        is_source: df.selectExpr(range_start, f"{row_hash} AS hash")
        for is_source, df in input_dfs.items()
    }
    return (
        union_with_label("is_source", hashed_dfs)
        .groupBy("range_start")
        .agg(
            F.count_if("is_source").alias("source_rows"),
            F.count_if(~F.col("is_source")).alias("replica_rows"),
            F.expr(
                "sum(CAST(hash AS decimal(20)) * IF(is_source, 1, -1)) = 0 AS in_step"
            ),
        )
    )


def compute_net_changes(
    feed: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    since: datetime,
    before: datetime,
    flag: str | None = DELETED_FLAG,
) -> DataFrame:
    """Collapse a time range of a feed to at most one ``net_change`` per key, with ``old_`` and ``new_`` values."""
    old_df = _pack_columns(
        get_live_rows(committed(feed, before=since), keys, flag),
        keys,
        compare_cols,
        "__old",
    )
    new_df = get_latest_changes(committed(feed, since, before), keys).select(
        *columns(keys),
        F.when(~is_hard_or_soft_delete(flag), F.struct(columns(compare_cols))).alias(
            "__new"
        ),
    )
    change_type = (
        F.when(F.col("__old").isNull(), "insert")
        .when(F.col("__new").isNull(), "delete")
        .otherwise("update")
    )
    value_cols = [
        column(name, f"__{side}").alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in compare_cols
    ]
    return (
        new_df.join(old_df, list(keys), "left")
        .filter("__old IS DISTINCT FROM __new")
        .select(*columns(keys), change_type.alias("net_change"), *value_cols)
    )


def pair_row_images(
    feed: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per distinct change, with the ``compare_cols`` values of its two images as structs.

    ``after`` is the change's own image and ``before`` is the pre-image of an update; either is null if
    that image is missing. An unpaired pre-image gets the post-image change type.
    """
    image = F.struct(columns(compare_cols))
    is_preimage = is_type(PREIMAGE)
    change_type = F.when(is_preimage, POSTIMAGE).otherwise(F.col(CHANGE_TYPE))
    commit_time = F.col(COMMIT_TIMESTAMP)
    return feed.groupBy(
        *columns(keys), COMMIT_VERSION, change_type.alias(CHANGE_TYPE)
    ).agg(
        F.first(F.when(is_preimage, image), True).alias("before"),
        F.first(F.when(~is_preimage, image), True).alias("after"),
        F.coalesce(F.max(F.when(~is_preimage, commit_time)), F.max(commit_time)).alias(
            COMMIT_TIMESTAMP
        ),
    )


def _get_paired_updates(
    feed: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return the ``pair_row_images`` rows for updates that have both a pre-image and a post-image."""
    return pair_row_images(
        feed.filter(is_type(PREIMAGE, POSTIMAGE)), keys, compare_cols
    ).dropna(subset=["before", "after"])


def get_column_changes(
    feed: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""
    change_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            column(name, "before").cast("string").alias("old_value"),
            column(name, "after").cast("string").alias("new_value"),
        )
        for name in compare_cols
    ]
    return (
        _get_paired_updates(feed, keys, compare_cols)
        .select(
            *columns(keys),
            COMMIT_VERSION,
            F.inline(F.array(*change_structs)),
            F.col(COMMIT_TIMESTAMP).alias("changed_at"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def compute_column_churn(
    feed: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """For each column, count all ``updates``, those that ``changed`` it, and those that changed only that column."""
    change_flags = F.array(
        *[F.expr(any_differ_sql([name], "before", "after")) for name in compare_cols]
    )
    updates_df = _get_paired_updates(feed, keys, compare_cols).select(
        change_flags.alias("flags")
    )
    exploded_df = updates_df.selectExpr(
        "size(array_remove(flags, false)) AS width",
        "posexplode(flags) AS (place, changed)",
    )
    return exploded_df.groupBy(
        F.lit(list(compare_cols))[F.col("place")].alias("column_name")
    ).agg(
        F.count("*").alias("updates"),
        F.count_if("changed").alias("changed"),
        F.count_if(F.expr("changed AND width = 1")).alias("changed_alone"),
    )
