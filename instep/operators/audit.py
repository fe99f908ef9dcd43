"""Data quality checks for change feeds, replicas and reconciliation reports."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    commit_day,
    is_change,
    is_type,
)
from instep.functions.columns import column, columns, all_not_null_sql, total
from instep.functions.times import whole_seconds_between
from instep.operators.changes import IS_LIVE, get_known_keys
from instep.operators.diff import pair_row_images
from instep.operators.frames import get_first_per_key, create_literal_df, union_all
from instep.operators.joins import lookup
from instep.operators.skew import apply_per_key
from instep.operators.timeline import Timeline
from instep.sources.storage import materialize

REPORT_SERIES_KEYS = ("catalog_name", "report_name", "nome_schema", "nome_table")


def detect_lost_changes(
    feed: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return the commits at which a key's change history is inconsistent, each with a ``finding``.

    * no_preimage, no_postimage: an update is missing its pre-image or post-image.
    * row_absent, row_present: an update or delete targets a missing row, or an insert targets an existing one.
    * stale_preimage: an update's pre-image differs in ``compare_cols`` from the result of the previous change.
    """
    is_unpaired = F.col("lone")
    had_row = F.col("previous").isNotNull()
    has_preimage = F.col("before").isNotNull()
    checks = {
        "no_postimage": is_unpaired,
        "no_preimage": is_type(POSTIMAGE) & ~has_preimage,
        "row_absent": ~is_unpaired & ~is_type(INSERT) & ~had_row,
        "row_present": is_type(INSERT) & had_row,
        "stale_preimage": had_row
        & has_preimage
        & (F.col("before") != F.col("previous")),
    }
    finding = F.explode(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )

    def find_inconsistencies(images: DataFrame, timeline: Timeline) -> DataFrame:
        changes = pair_row_images(images, keys, compare_cols).withColumn(
            "lone", F.col("after").isNull()
        )
        # Unpaired pre-images are not changes, so they go in a separate window partition.
        return (
            replace(timeline, keys=[*keys, "lone"])
            .with_previous(
                changes, {"previous": F.when(~is_type(DELETE), F.col("after"))}
            )
            .select(*columns(keys), COMMIT_VERSION, finding.alias("finding"))
            .filter("finding IS NOT NULL")
            .distinct()
        )

    return Timeline(keys, COMMIT_TIMESTAMP, [COMMIT_VERSION, CHANGE_TYPE]).apply(
        feed, find_inconsistencies
    )


def find_version_gaps(feed: DataFrame, tenant_col: str) -> DataFrame:
    """Return the commit version ranges missing from each tenant's feed, with the adjacent commit timestamps."""
    commits = materialize(
        feed.groupBy(tenant_col, COMMIT_VERSION).agg(
            F.min(COMMIT_TIMESTAMP).alias("missing_after")
        )
    )
    lead_exprs = {
        "last_missing": F.col(COMMIT_VERSION) - 1,
        "missing_before": F.col("missing_after"),
    }
    return (
        Timeline([tenant_col], COMMIT_VERSION)
        .apply(commits, lambda df, timeline: timeline.with_next(df, lead_exprs))
        .withColumn("first_missing", F.col(COMMIT_VERSION) + 1)
        .filter("first_missing <= last_missing")
        .select(
            tenant_col,
            "first_missing",
            "last_missing",
            "missing_after",
            "missing_before",
        )
    )


def detect_fill_rate_shifts(
    feed: DataFrame, monitored_cols: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Count the ``written`` rows and non-null (``filled``) values for each column and commit week.

    ``shifted`` is true if the fill rate differs by more than ``threshold`` from the previous week with data. This
    detects schema drift that a merge accepts silently, such as a source adding, renaming or dropping a column.
    """
    counts = [
        F.struct(
            F.lit(name).alias("column_name"), F.count(column(name)).alias("filled")
        )
        for name in monitored_cols
    ]
    weekly_counts = (
        feed.filter(is_type(INSERT, POSTIMAGE))
        .groupBy(F.trunc(commit_day(), "week").alias("week_start"))
        .agg(F.count("*").alias("written"), F.array(*counts).alias("counts"))
        .select("week_start", "written", F.inline("counts"))
    )
    fill_rate = F.col("filled") / F.col("written")
    previous_fill_rate = F.lag(fill_rate).over(
        Window.partitionBy("column_name").orderBy("week_start")
    )
    has_shifted = (F.abs(fill_rate - previous_fill_rate) > threshold).eqNullSafe(True)
    return weekly_counts.select(
        "column_name", "week_start", "written", "filled", has_shifted.alias("shifted")
    )


def find_ambiguous_matches(
    feed: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target keys that have multiple changes tied at their latest commit timestamp."""

    def count_latest_changes(changes: DataFrame) -> DataFrame:
        counts_by_timestamp = changes.groupBy(*columns(keys), COMMIT_TIMESTAMP).agg(
            F.count("*").alias("source_rows"),
            F.count_distinct(COMMIT_VERSION, CHANGE_TYPE).alias("distinct_changes"),
        )
        return get_first_per_key(
            counts_by_timestamp, keys, [f"{COMMIT_TIMESTAMP} DESC"]
        ).drop(COMMIT_TIMESTAMP)

    return (
        apply_per_key(feed.filter(is_change()), keys, count_latest_changes)
        .filter("source_rows > 1")
        .join(target, list(keys), "left_semi")
        .withColumn("conflicting", F.col("distinct_changes") > 1)
    )


class ForeignKey(NamedTuple):
    """A child table column that references the single-column key of a parent table."""

    child: str
    column: str
    parent: str

    @property
    def name(self) -> str:
        """The name used in reports."""
        return f"{self.child}.{self.column}"


def _key_reference(parent_index: int, key_column: str, fk_index: int | None) -> Column:
    """Build a struct of parent table index, key and foreign key index. ``fk_index`` is None for a parent's own key."""
    return F.struct(
        F.lit(parent_index).alias("parent"),
        column(key_column).cast("string").alias("key"),
        F.lit(fk_index).cast("int").alias("place"),
    )


def check_foreign_keys(
    feeds: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """For each foreign key, count live child rows with a null reference or a live, deleted or unknown parent.

    Each feed is read once. Its rows are exploded into primary and foreign key references, which are pre-aggregated
    per key before the shuffle, so a parent with many children causes no skew. Each key has one row, with a count
    for each foreign key to its table, so a single shuffle both counts the children and matches them to their parent.
    """
    tables = list(
        dict.fromkeys(table for fk in foreign_keys for table in (fk.child, fk.parent))
    )
    # Foreign keys are indexed per parent, so that a key carries no counts for other tables.
    fk_indices = {
        fk: [other for other in foreign_keys if other.parent == fk.parent].index(fk)
        for fk in foreign_keys
    }

    def extract_key_references(table: str) -> DataFrame:
        outgoing_fks = [fk for fk in foreign_keys if fk.child == table]
        reference_structs = [
            _key_reference(tables.index(fk.parent), fk.column, fk_indices[fk])
            for fk in outgoing_fks
        ]
        if any(fk.parent == table for fk in foreign_keys):
            (primary_key,) = keys[table]
            reference_structs.append(
                _key_reference(tables.index(table), primary_key, None)
            )
        references = get_known_keys(feeds[table], keys[table]).select(
            F.inline(F.array(*reference_structs)), IS_LIVE
        )
        return references.filter(f"{IS_LIVE} OR place IS NULL")

    def get_child_count(fk: ForeignKey) -> Column:
        return F.when(
            F.col("parent") == tables.index(fk.parent), F.col(f"count_{fk_indices[fk]}")
        ).alias(fk.name)

    parent_is_live = F.max(F.when(F.col("place").isNull(), F.col(IS_LIVE)))
    count_exprs = [
        F.count_if(F.col("place") == index).alias(f"count_{index}")
        for index in set(fk_indices.values())
    ]
    child_counts = (
        union_all(map(extract_key_references, tables))
        .groupBy("parent", "key")
        .agg(parent_is_live.alias("found"), *count_exprs)
        .unpivot(
            ["key", "found"],
            list(map(get_child_count, fk_indices)),
            "relation",
            "count",
        )
        .filter("count > 0")
    )
    all_relations = create_literal_df(
        child_counts.sparkSession, [[fk.name] for fk in foreign_keys], "relation string"
    )
    metrics = {
        "child_rows": "true",
        "null_refs": "key IS NULL",
        "resolved": "found",
        "parent_deleted": "NOT found",
        "parent_unknown": "key IS NOT NULL AND found IS NULL",
    }
    return (
        union_all([child_counts, all_relations])
        .groupBy("relation")
        .agg(
            *[
                total(F.when(F.expr(condition), F.col("count"))).alias(name)
                for name, condition in metrics.items()
            ]
        )
    )


def find_late_arriving_parents(
    children: DataFrame,
    child_keys: Sequence[str],
    parents: DataFrame,
    on: Sequence[str],
) -> DataFrame:
    """Return parent keys referenced before they arrived, with the number of ``waiting`` children and the wait time."""
    is_upsert = is_type(INSERT, POSTIMAGE)
    first_commit = F.min(COMMIT_TIMESTAMP)
    child_references = children.filter(is_upsert).filter(all_not_null_sql(on))
    first_references = child_references.groupBy(
        columns(dict.fromkeys([*child_keys, *on]))
    ).agg(first_commit.alias("needed_at"))
    parent_arrivals = (
        parents.filter(is_upsert)
        .groupBy(columns(on))
        .agg(first_commit.alias("arrived_at"))
    )
    return (
        lookup(first_references, parent_arrivals, on, child_keys, like=child_references)
        .filter("arrived_at IS NULL OR arrived_at > needed_at")
        .groupBy(columns(on))
        .agg(
            F.count("*").alias("waiting"),
            F.min("needed_at").alias("first_needed"),
            F.min("arrived_at").alias("arrived_at"),
        )
        .withColumn(
            "wait_seconds",
            whole_seconds_between(F.col("first_needed"), F.col("arrived_at")),
        )
    )


def find_drift_streaks(reports: DataFrame) -> DataFrame:
    """Return runs of consecutive reports in which a table's raw and bronze counts differ. Failed counts are skipped."""
    count_diff = F.abs(F.col("qtd_raw").cast("long") - F.col("qtd_bronze").cast("long"))
    audits = reports.filter(
        count_diff.isNotNull() & F.expr("qtd_raw != 0 OR qtd_bronze != 0")
    )
    audits = audits.select(*REPORT_SERIES_KEYS, "written_at", count_diff.alias("gap"))
    # Each streak is identified by the timestamp of the next audit with matching counts.
    reconciled_at = F.when(F.col("gap") == 0, F.col("written_at"))
    return (
        Timeline(REPORT_SERIES_KEYS, "written_at", backward=True)
        .apply(
            audits,
            lambda df, timeline: timeline.with_last_known(
                df, "healed_at", reconciled_at
            ),
        )
        .filter("gap > 0")
        .groupBy(*REPORT_SERIES_KEYS, "healed_at")
        .agg(
            F.min("written_at").alias("first_seen"),
            F.max("written_at").alias("last_seen"),
            F.count("*").alias("audits"),
            F.max("gap").alias("worst_gap"),
        )
        .select(
            *REPORT_SERIES_KEYS,
            "first_seen",
            "last_seen",
            "audits",
            "worst_gap",
            "healed_at",
        )
    )
