"""Skew-resistant window functions over each key's history.

A standard window sorts all rows of a key in one task, so a frequently changing key causes a straggler. This
module splits such histories into time slices, processes each slice independently, and combines only the boundary
rows across slices. A window partition holds at most one slice of one key, or two rows per slice. Slices are
narrow where data is dense and wide where it is sparse, so neither a burst nor a long tail overloads a task.
When many rows have the same time, they are split further by the first tiebreaker column.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType

from instep.functions.columns import column, columns, all_not_null_sql
from instep.functions.times import SECONDS_PER_HOUR, to_ordering_value
from instep.operators.frames import get_first_per_key, union_all
from instep.operators.joins import lookup
from instep.operators.skew import HotKeys, get_salt_bucket_count, apply_per_key

_INSTANT = "__instant"
_SLICE = "__slice"
_FIRST = "__first"
_LAST = "__last"
_EARLIER = "__earlier"
_AT = "__at"
_IS_PROBE = "__is_probe"
_TIE = "__tie"
_EVENT = "__event"

# A fitted timeline has this many ranges with similar row counts, each split into equal-width slices.
NUM_TIME_RANGES = 64


@dataclass(frozen=True)
class Timeline:
    """Per-key row ordering: by ``time``, then by the tiebreaker columns ``ties``, which together must be unique.

    ``time`` is a timestamp, date or sequence number. ``backward`` sorts it in descending order, and null
    times sort first in both directions. Until the timeline is ``fitted``, slices have a fixed ``slice_width``,
    in seconds or sequence number units.
    """

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    backward: bool = False
    slice_width: int = SECONDS_PER_HOUR
    quantiles: Sequence[float] = ()
    tie_quantiles: Sequence[float] = ()

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame, "Timeline"], DataFrame]
    ) -> DataFrame:
        """Apply ``transform``, which processes each key independently, with a timeline that slices only hot keys.

        Regular keys need a single shuffle, regardless of how many steps the transform has.
        """
        return apply_per_key(
            df,
            self.keys,
            lambda hot_df: transform(hot_df, self.fitted(hot_df)),
            lambda regular_df: transform(regular_df, self.unsliced),
        )

    def fitted(self, df: DataFrame) -> "Timeline":
        """Return a copy whose slices have similar row counts, using quantiles estimated in one pass over ``df``."""
        probabilities = [
            index / NUM_TIME_RANGES for index in range(NUM_TIME_RANGES + 1)
        ]
        time_bounds, tie_bounds = df.select(
            [F.percentile_approx(value, probabilities) for value in self._places(df)]
        ).first()
        return replace(
            self,
            quantiles=sorted(set(time_bounds or ())),
            tie_quantiles=sorted(set(tie_bounds or ())),
        )

    @property
    def unsliced(self) -> "Timeline":
        """An equivalent timeline that uses standard windows, for keys known to have few rows."""
        return _UnslicedTimeline(self.keys, self.time, self.ties, self.backward)

    def with_previous(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add the named values from the previous row of the same key (lag), or null for the first row."""
        return self._with_neighbour(df, values, F.lag, _FIRST)

    def with_next(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add the named values from the next row of the same key (lead), or null for the last row."""
        return self._with_neighbour(df, values, F.lead, _LAST)

    def with_position(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self._accumulate(
            df,
            name,
            F.lit(1),
            F.sum,
            lambda preceding, current: F.zeroifnull(preceding) + current,
        )

    def with_first_known(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the key's first non-null value up to and including the current row."""
        return self._accumulate(
            df, name, value, lambda col: F.first(col, True), F.coalesce
        )

    def with_last_known(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the key's last non-null value up to and including the current row (forward fill)."""
        return self._accumulate(
            df,
            name,
            value,
            lambda col: F.last(col, True),
            lambda preceding, current: F.coalesce(current, preceding),
        )

    def _window(self, *partition_cols: Column) -> WindowSpec:
        time = column(self.time)
        order_by = [
            time.desc_nulls_first() if self.backward else time,
            *columns(self.ties),
        ]
        return Window.partitionBy(*columns(self.keys), *partition_cols).orderBy(
            *order_by
        )

    def _places(self, df: DataFrame) -> tuple[Column, Column]:
        """Return the time and first tiebreaker as doubles. The tiebreaker is null unless it is temporal or numeric."""
        ordinal_cols = {
            field.name
            for field in df.schema
            if isinstance(field.dataType, DatetimeType | NumericType)
        }
        tie_cols = ordinal_cols.intersection(self.ties[:1])
        time_value, *tie_values = (
            to_ordering_value(df, name, "decimal(38,6)").cast("double")
            for name in (self.time, *tie_cols)
        )
        return time_value, tie_values[0] if tie_values else F.lit(None).cast("double")

    def _sliced(self, df: DataFrame) -> DataFrame:
        (time_value, tie_value), slice_number = self._places(df), self._slice_number(
            get_salt_bucket_count(df) // NUM_TIME_RANGES + 1
        )
        # A time shared by many rows is one of the quantiles, so it falls exactly on a slice's lower bound.
        is_hot_time = F.col(_INSTANT).isNull() | F.col(_INSTANT).isin(*self.quantiles)
        tie_bucket = F.size(
            F.filter(
                F.lit([*self.tie_quantiles]).cast("array<double>"),
                lambda bound: bound <= tie_value,
            )
        )
        slice_id = F.struct(
            slice_number, F.when(is_hot_time, F.struct(column(self.time), tie_bucket))
        )
        return (
            df.withColumn(_INSTANT, time_value)
            .withColumn(_SLICE, slice_id)
            .drop(_INSTANT)
        )

    def _slice_number(self, slices_per_range: int) -> Column:
        if len(self.quantiles) < 2:
            return F.floor((F.col(_INSTANT) - sum(self.quantiles)) / self.slice_width)
        # Each range reserves two extra numbers for the underflow and overflow buckets of width_bucket.
        slice_exprs = {
            end: f"{index * (slices_per_range + 2)} + width_bucket({_INSTANT}, {start!r}D, {end!r}D, {slices_per_range})"
            for index, (start, end) in enumerate(pairwise(self.quantiles))
        }
        cases = " ".join(
            f"WHEN {_INSTANT} < {end!r}D THEN {expr}"
            for end, expr in slice_exprs.items()
        )
        return F.expr(f"CASE {cases} ELSE {slice_exprs[self.quantiles[-1]]} END")

    def _with_neighbour(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        offset_fn: Callable,
        boundary_col: str,
    ) -> DataFrame:
        slice_window = self._window(F.col(_SLICE))
        # Boundary rows of all slices share one window partition; interior rows stay partitioned by slice.
        boundary_window = self._window(
            F.when(~F.col(_FIRST) & ~F.col(_LAST), F.col(_SLICE))
        )
        boundary_flags = {
            _FIRST: F.lag(_SLICE).over(slice_window).isNull(),
            _LAST: F.lead(_SLICE).over(slice_window).isNull(),
        }
        slice_values = {
            name: offset_fn(value).over(slice_window) for name, value in values.items()
        }
        final_values = {
            name: F.when(
                F.col(boundary_col), offset_fn(value).over(boundary_window)
            ).otherwise(column(name))
            for name, value in values.items()
        }
        return (
            self._sliced(df)
            .withColumns(boundary_flags | slice_values)
            .withColumns(final_values)
            .drop(_SLICE, _FIRST, _LAST)
        )

    def _accumulate(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        agg_fn: Callable,
        combine_fn: Callable,
    ) -> DataFrame:
        slice_window = self._window(F.col(_SLICE))
        boundary_window = self._window(F.when(~F.col(_LAST), F.col(_SLICE)))
        fill_window = Window.partitionBy(*columns(self.keys), _SLICE).orderBy(
            F.desc(_LAST)
        )
        slice_agg = agg_fn(value).over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        # A slice's last row holds its total. Aggregate the preceding totals there, then copy that to the whole slice.
        preceding_agg = agg_fn(column(name)).over(
            boundary_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        propagated_agg = F.first(_EARLIER).over(
            fill_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            self._sliced(df)
            .withColumns(
                {name: slice_agg, _LAST: F.lead(_SLICE).over(slice_window).isNull()}
            )
            .withColumn(_EARLIER, preceding_agg)
            .withColumn(_EARLIER, propagated_agg)
            .withColumn(name, combine_fn(F.col(_EARLIER), column(name)))
            .drop(_SLICE, _LAST, _EARLIER)
        )


class _UnslicedTimeline(Timeline):
    def _with_neighbour(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        offset_fn: Callable,
        boundary_col: str,
    ) -> DataFrame:
        window = self._window()
        return df.withColumns(
            {name: offset_fn(value).over(window) for name, value in values.items()}
        )

    def _accumulate(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        agg_fn: Callable,
        combine_fn: Callable,
    ) -> DataFrame:
        return df.withColumn(
            name,
            agg_fn(value).over(
                self._window().rowsBetween(Window.unboundedPreceding, 0)
            ),
        )


def as_of_join(
    df: DataFrame,
    time_col: str,
    events_df: DataFrame,
    event_timeline: Timeline,
    spread_by: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the time and values of its key's latest event at or before ``time_col``, or nulls if none.

    ``event_timeline`` defines the event order and the join keys. If it is backward, each row gets the first
    event at or after its time. Rows and events are unioned and sorted together, so the cost scales with the sum
    of the input sizes rather than their product. See ``lookup`` for ``spread_by`` and ``like``.
    """
    join_keys = event_timeline.keys
    union_timeline = Timeline(
        join_keys,
        _AT,
        [_IS_PROBE, _TIE],
        event_timeline.backward,
        event_timeline.slice_width,
    )
    right_df = events_df.filter(
        all_not_null_sql([*join_keys, event_timeline.time])
    ).select(
        *columns(join_keys),
        column(event_timeline.time).alias(_AT),
        F.lit(False).alias(_IS_PROBE),
        F.struct(columns(event_timeline.ties)).alias(_TIE),
        F.struct(
            columns(events_df.drop(*join_keys, *event_timeline.ties).columns)
        ).alias(_EVENT),
    )

    def attach_events(
        left: DataFrame, right: DataFrame, timeline: Timeline
    ) -> DataFrame:
        probe_df = left.withColumns({_AT: column(time_col), _IS_PROBE: F.lit(True)})
        filled_df = timeline.with_last_known(
            union_all([probe_df, right]), _EVENT, F.col(_EVENT)
        )
        return filled_df.filter(_IS_PROBE).select(*columns(left.columns), f"{_EVENT}.*")

    hot_keys = HotKeys.of(
        union_all(
            side.select(columns(join_keys))
            for side in (df if like is None else like, events_df)
        ),
        join_keys,
    )
    if not hot_keys:
        return attach_events(df, right_df, union_timeline.unsliced)
    (df, hot_df), (right_df, hot_right_df) = hot_keys.split(df), hot_keys.split(
        right_df
    )
    # Rows with the same time would land in the same slice, so look up each distinct time once per hot key.
    hot_probe_df = hot_df.select(columns([*join_keys, time_col])).distinct()
    # For the same reason, keep only the last event per key and time.
    hot_right_df = get_first_per_key(hot_right_df, [*join_keys, _AT], [f"{_TIE} DESC"])
    times_df = hot_probe_df.select(column(time_col).alias(_AT)).union(
        hot_right_df.select(_AT)
    )
    lookup_df = attach_events(
        hot_probe_df, hot_right_df, union_timeline.fitted(times_df)
    )
    return attach_events(df, right_df, union_timeline.unsliced).unionByName(
        lookup(hot_df, lookup_df, [*join_keys, time_col], spread_by)
    )
