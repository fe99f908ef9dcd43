"""SCD Type 2 history: one row per version of a key, valid from ``__START_AT`` (inclusive) to ``__END_AT`` (exclusive)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    DELETE,
    FEED_COLUMNS,
    is_change,
)
from instep.functions.columns import (
    Expression,
    column,
    columns,
    expression,
    all_not_null_sql,
    require_keys,
)
from instep.operators.changes import require_feed
from instep.operators.frames import get_first_per_key, has_rows
from instep.operators.joins import lookup
from instep.operators.timeline import Timeline, as_of_join
from instep.sources.storage import materialize

START_AT = "__START_AT"
END = "__END_AT"
IS_TOMBSTONE = "__ends_key"

# In an overlap join, non-matching comparisons per child version are limited to two blocks of parent versions.
VERSIONS_PER_BLOCK = 256


@dataclass(frozen=True)
class Versioning:
    """Configuration for building SCD Type 2 versions from a change feed.

    Attributes:
        values: Columns stored in each version. If None, all columns except feed metadata and ``excluded``.
        sequence_by: Effective time of a change. Ties within a key are resolved in favor of the latest commit.
        delete_if: Condition for changes that close a key's version without opening a new one.
    """

    keys: Sequence[str]
    values: Sequence[str] | None = None
    excluded: Sequence[str] = ()
    sequence_by: Expression = COMMIT_TIMESTAMP
    delete_if: Expression = f"{CHANGE_TYPE} = '{DELETE}'"

    def __post_init__(self) -> None:
        require_keys(self.keys)

    @property
    def timeline(self) -> Timeline:
        """The timeline that orders each key's versions by start time."""
        return Timeline(self.keys, START_AT)

    def events(self, feed: DataFrame) -> DataFrame:
        """Return a feed's changes with only the columns needed to build versions. Supports streaming input."""
        require_feed(feed.columns)
        value_cols = (
            feed.drop(*self.keys, *self.excluded, *FEED_COLUMNS).columns
            if self.values is None
            else self.values
        )
        return feed.filter(is_change()).select(
            *columns([*self.keys, *value_cols]),
            expression(self.sequence_by).alias(START_AT),
            F.coalesce(expression(self.delete_if), F.lit(False)).alias(IS_TOMBSTONE),
            *FEED_COLUMNS,
        )

    def versions_of(self, events: DataFrame) -> DataFrame:
        """Build versions from ``events``."""
        return self.timeline.apply(
            events,
            lambda df, timeline: _close_versions(_counted(df, self.keys), timeline),
        )


def _counted(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate events by key and effective time, keeping the latest commit."""
    return get_first_per_key(
        events, [*keys, START_AT], [f"{name} DESC" for name in FEED_COLUMNS]
    ).drop(*FEED_COLUMNS)


def _close_versions(deduped_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Convert deduplicated events to versions, each ending at its key's next event."""
    return (
        timeline.with_next(deduped_df, {END: F.col(START_AT)})
        .filter(f"NOT {IS_TOMBSTONE}")
        .drop(IS_TOMBSTONE)
    )


def build_versions(feed: DataFrame, rule: Versioning) -> DataFrame:
    """Build the full history of a feed. Every non-delete change starts a version, even if no values differ."""
    return rule.versions_of(rule.events(feed))


def build_numbered_versions(feed: DataFrame, rule: Versioning) -> DataFrame:
    """Build the same history as ``build_versions``, adding ``version_no`` (1-based per key) and ``is_current``."""

    def number_versions(events: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_position(
            _close_versions(_counted(events, rule.keys), timeline), "version_no"
        )

    history_df = rule.timeline.apply(rule.events(feed), number_versions)
    return history_df.withColumns(
        {
            "version_no": F.col("version_no").cast("int"),
            "is_current": F.col(END).isNull(),
        }
    )


def build_tracked_versions(
    feed: DataFrame, rule: Versioning, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build a history in which only changes to ``tracked_cols`` start a new version.

    The rule's other value columns are SCD Type 1: every version of a key carries their latest values.
    """
    events = rule.events(feed)
    untracked_cols = events.drop(
        *rule.keys, *tracked_cols, START_AT, IS_TOMBSTONE, *FEED_COLUMNS
    ).columns
    tracked_state, untracked_state = (
        F.when(~F.col(IS_TOMBSTONE), F.struct(columns(names)))
        for names in (tracked_cols, untracked_cols)
    )

    def collapse_unchanged_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduped_df = _counted(df, rule.keys).withColumn("__state", tracked_state)
        deduped_df = replace(timeline, backward=True).with_first_known(
            deduped_df, "__latest", untracked_state
        )
        lagged_df = timeline.with_previous(deduped_df, {"__before": F.col("__state")})
        return _close_versions(
            lagged_df.filter("__state IS DISTINCT FROM __before"), timeline
        )

    history_df = rule.timeline.apply(events, collapse_unchanged_versions)
    return history_df.select(
        *columns([*rule.keys, *tracked_cols]),
        *columns(untracked_cols, "__latest"),
        START_AT,
        END,
    )


def with_version_as_of(
    facts_df: DataFrame,
    fact_keys: Sequence[str],
    time_col: str,
    feed: DataFrame,
    rule: Versioning,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the start time and values of the version valid at each fact's ``time_col``, or nulls if there is none.

    See ``lookup`` for the ``like`` parameter.
    """
    joined_df = as_of_join(
        facts_df,
        time_col,
        rule.events(feed),
        Timeline(rule.keys, START_AT, FEED_COLUMNS),
        fact_keys,
        like,
    )
    version_cols = [
        F.when(~F.col(IS_TOMBSTONE), column(name)).alias(name)
        for name in joined_df.drop(*facts_df.columns, IS_TOMBSTONE).columns
    ]
    return joined_df.select(*columns(facts_df.columns), *version_cols)


def overlap_join(
    children: DataFrame,
    child_keys: Sequence[str],
    parents: DataFrame,
    on: Sequence[str],
) -> DataFrame:
    """Join two timestamp-based histories, returning one row per overlapping pair of child and parent versions.

    Each result row is valid for the intersection of the two intervals. Comparing every pair would be quadratic
    for a frequently updated parent. Instead, parent versions are grouped into consecutive blocks, and a child
    version joins only the blocks from the one in effect at its start to the one in effect at its end.
    """
    version_keys = [*child_keys, START_AT]
    numbered_df = Timeline(on, START_AT).apply(
        parents, lambda df, timeline: timeline.with_position(df, "__no")
    )
    blocks_df = materialize(
        numbered_df.withColumn("__block", F.expr(f"__no DIV {VERSIONS_PER_BLOCK}"))
    )
    block_starts_df = blocks_df.filter(f"__no = __block * {VERSIONS_PER_BLOCK}").select(
        *columns(on), START_AT, "__block"
    )
    candidates_df = _explode_by_block(
        children.filter(all_not_null_sql(on)), version_keys, block_starts_df, on
    )

    value_cols = parents.drop(*on, START_AT, END).columns
    packed_df = blocks_df.select(
        *columns(on),
        "__block",
        F.struct(*columns(value_cols), START_AT, END).alias("__parent"),
    )
    overlaps_df = lookup(
        candidates_df, packed_df, [*on, "__block"], version_keys, "inner"
    ).select(
        *columns(children.drop(START_AT, END).columns),
        *columns(value_cols, "__parent"),
        F.greatest(START_AT, f"__parent.{START_AT}").alias(START_AT),
        F.least(END, f"__parent.{END}").alias(END),
    )
    return overlaps_df.filter(f"{END} IS NULL OR {START_AT} < {END}")


def _explode_by_block(
    children: DataFrame,
    version: Sequence[str],
    block_starts_df: DataFrame,
    on: Sequence[str],
) -> DataFrame:
    """Emit each child version once per ``__block`` it spans. ``block_starts_df`` has the start of each block after 0."""
    if not has_rows(block_starts_df):
        return children.withColumn("__block", F.lit(0).cast("long"))
    max_end_time = F.lit("9999-12-31").cast(children.schema[END].dataType)
    intervals_df = materialize(
        children.withColumn("__until", F.coalesce(END, max_end_time))
    )
    for time_col, block_col in ((START_AT, "__from_block"), ("__until", "__to_block")):
        joined_df = as_of_join(
            intervals_df,
            time_col,
            block_starts_df.toDF(*on, "__opened", block_col),
            Timeline(on, "__opened"),
            version,
        )
        intervals_df = materialize(joined_df.drop("__opened").fillna({block_col: 0}))
    return intervals_df.selectExpr(
        "*", "explode(sequence(__from_block, __to_block)) AS __block"
    )
