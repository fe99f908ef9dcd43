"""Load Data Vault hubs and links, which hold every business key and key combination seen in any source.

Rows are never deleted, and loads may overlap or arrive out of order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.changes import COMMIT_TIMESTAMP
from instep.functions.columns import columns, column_list_sql, all_not_null_sql
from instep.operators.merge import Merge, copy_assignments
from instep.sources.storage import cached
from instep.sources.tables import KeyedTable
from instep.sources.versions import Declaration


def load_hub(hub: KeyedTable, df: DataFrame, keys: Sequence[str]) -> KeyedTable:
    """Upsert business keys into a hub. ``df`` must have the key columns, ``record_source`` and ``seen_at``.

    The hub stores each key's ``first_seen``, the ``record_source`` it first appeared in, and its ``source_count``.
    These are derived from an auxiliary table that tracks the key's first occurrence in each source.
    """
    group_cols = [*keys, "record_source"]
    first_seen_df = (
        df.filter(all_not_null_sql(keys))
        .groupBy(columns(group_cols))
        .agg(F.min("seen_at").alias("first_seen"))
    )
    sources_table = KeyedTable(hub.spark, f"{hub.path}_sources").ensure(
        Declaration(first_seen_df.schema, group_cols)
    )
    first_seen_merge = Merge(
        "update_insert",
        group_cols,
        update_if="s.first_seen < t.first_seen",
        unique_source=True,
    )
    with cached(first_seen_df):
        updates_df = (
            sources_table.merge(first_seen_df, first_seen_merge)
            .read_near(first_seen_df, keys)
            .groupBy(columns(keys))
            .agg(
                F.min(F.struct("first_seen", "record_source")).alias("first"),
                F.count("*").alias("source_count"),
            )
            .select(*columns(keys), "first.*", "source_count")
        )
        hub_merge = Merge(
            "update_insert", keys, skip_unchanged=True, unique_source=True
        )
        return hub.ensure(Declaration(updates_df.schema, keys)).merge(
            updates_df, hub_merge
        )


def load_link(link: KeyedTable, feed_df: DataFrame, keys: Sequence[str]) -> KeyedTable:
    """Upsert each combination of ``keys`` in a change feed's row images into a link, skipping any with a null key.

    Each combination has a ``first_seen``, a ``last_seen`` and a ``link_key``. The ``link_key`` is a hash of the
    keys alone, so other loads can compute it without a lookup.
    """
    timestamp_aggs = F.min(COMMIT_TIMESTAMP).alias("first_seen"), F.max(
        COMMIT_TIMESTAMP
    ).alias("last_seen")
    updates_df = (
        feed_df.filter(all_not_null_sql(keys))
        .groupBy(columns(keys))
        .agg(*timestamp_aggs)
    )
    updates_df = updates_df.selectExpr(
        f"md5(to_json(struct({column_list_sql(keys)}))) AS link_key", "*"
    )
    timestamp_assignments = {
        "first_seen": "least(t.first_seen, s.first_seen)",
        "last_seen": "greatest(t.last_seen, s.last_seen)",
    }
    merge_spec = Merge(
        "update_insert",
        keys,
        copy_assignments("link_key", *keys) | timestamp_assignments,
        skip_unchanged=True,
        unique_source=True,
    )
    return link.ensure(Declaration(updates_df.schema, keys)).merge(
        updates_df, merge_spec
    )
