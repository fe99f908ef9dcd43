"""Gold layer: incremental aggregates that update only the groups affected by each batch of changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.changes import (
    COMMIT_TIMESTAMP,
    COUNTED_TYPES,
    INSERT,
    POSTIMAGE,
    is_change,
    is_type,
    change_type_counts,
)
from instep.functions.columns import (
    Expression,
    column,
    columns,
    expression,
    all_not_null_sql,
    quote_identifier,
    total,
)
from instep.operators.diff import diff_snapshots
from instep.operators.joins import lookup
from instep.operators.merge import Merge, increment_assignments, copy_assignments
from instep.sources.feeds import Source
from instep.sources.storage import cached
from instep.sources.tables import KeyedTable
from instep.sources.versions import Batch, Declaration
from instep.streaming.drain import drain
from instep.streaming.state import IS_DELETED, LatestState


def maintain_totals(
    state: LatestState,
    totals: KeyedTable,
    groups: Sequence[str],
    count: str,
    sums: Mapping[str, str],
) -> KeyedTable:
    """Maintain the active row count and ``sums`` (output column to source column) for each non-null group.

    Retractions come from ``state`` rather than the feed's pre-images, so missing or duplicate row images are
    harmless. Each batch updates only the groups whose totals change and deletes groups that become empty.
    """

    def compute_deltas(changes: DataFrame) -> DataFrame:
        def signed_sum(value: Column) -> Column:
            return total(F.when(is_type(INSERT, POSTIMAGE), value).otherwise(-value))

        active_df = changes.filter(f"NOT {IS_DELETED} AND {all_not_null_sql(groups)}")
        measures = {count: F.lit(1)} | {
            name: column(source) for name, source in sums.items()
        }
        deltas_df = active_df.groupBy(columns(groups)).agg(
            *[signed_sum(value).alias(name) for name, value in measures.items()]
        )
        return deltas_df.filter(
            " OR ".join(f"{name} != 0" for name in columns(measures))
        )

    assignments = copy_assignments(*groups) | increment_assignments(count, *sums)
    is_empty = f"{quote_identifier(count, 't')} + {quote_identifier(count, 's')} = 0"
    merge_spec = Merge(
        "delete_update_insert",
        groups,
        assignments,
        delete_if=is_empty,
        unique_source=True,
    )
    totals.ensure(
        Declaration(
            compute_deltas(
                state.source.template().withColumn(IS_DELETED, F.lit(False))
            ).schema,
            groups,
        )
    )
    state.run(
        lambda changes, batch: totals.merge(compute_deltas(changes), merge_spec, batch)
    )
    return totals


def aggregate_groups(
    df: DataFrame, groups: Sequence[str], figures: Mapping[str, Expression]
) -> DataFrame:
    """Compute the aggregate expressions in ``figures`` for each non-null group."""
    grouped = df.filter(all_not_null_sql(groups)).groupBy(columns(groups))
    return grouped.agg(
        *[expression(agg_expr).alias(name) for name, agg_expr in figures.items()]
    )


def refresh_groups(
    table: KeyedTable,
    checkpoint: str,
    mart: KeyedTable,
    groups: Sequence[str],
    figures: Mapping[str, Expression],
    first_version: int = 0,
) -> KeyedTable:
    """Incrementally refresh a table's ``aggregate_groups`` result, including non-retractable aggregates.

    The table's change feed, read from ``first_version``, identifies the groups that gained or lost rows. Only those
    groups are recomputed.
    """

    def process_batch(changes: DataFrame, batch: Batch) -> None:
        with cached(changes.distinct()) as affected_groups:
            group_rows = lookup(
                table.read_near(affected_groups, groups),
                affected_groups,
                groups,
                table.keys,
                "left_semi",
            )
            updated_df = aggregate_groups(group_rows, groups, figures)
            existing_df = mart.read_near(affected_groups, groups).join(
                affected_groups, list(groups), "left_semi"
            )
            mart.commit(diff_snapshots(existing_df, updated_df, groups), batch)

    mart.ensure(
        Declaration(aggregate_groups(table.read(), groups, figures).schema, groups)
    )
    drain(
        table.feed()
        .from_version(first_version)
        .change_stream()
        .select(columns(groups)),
        checkpoint,
        process_batch,
    )
    return mart


def count_changes(
    source: Source, checkpoint: str, counters: KeyedTable, keys: Sequence[str]
) -> KeyedTable:
    """Maintain per-key counts of delivered inserts, updates and deletes, plus the latest commit timestamp."""

    def count_by_key(changes: DataFrame) -> DataFrame:
        return changes.groupBy(columns(keys)).agg(
            *change_type_counts(), F.max(COMMIT_TIMESTAMP).alias("last_commit")
        )

    assignments = (
        copy_assignments(*keys)
        | increment_assignments(*COUNTED_TYPES)
        | {"last_commit": "greatest(t.last_commit, s.last_commit)"}
    )
    merge_spec = Merge("update_insert", keys, assignments, unique_source=True)
    changes = source.select(*keys).change_stream().filter(is_change())
    counters.ensure(Declaration(count_by_key(changes).schema, keys))
    drain(
        changes,
        checkpoint,
        lambda batch_df, batch: counters.merge(
            count_by_key(batch_df), merge_spec, batch
        ),
    )
    return counters
