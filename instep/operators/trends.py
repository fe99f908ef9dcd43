"""Time series metrics from a change feed: daily balances, state transitions and expected change volumes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETED_FLAG,
    FEED_COLUMNS,
    commit_day,
    is_change,
)
from instep.functions.columns import Expression, column, columns, expression, total
from instep.functions.times import SECONDS_PER_HOUR, seconds_between
from instep.operators.changes import NEXT_PERIOD, PERIOD, get_live_rows_by_period
from instep.operators.timeline import Timeline


def compute_group_deltas(
    feed: DataFrame,
    keys: Sequence[str],
    period: Column,
    group_col: str,
    amount_col: str,
    deleted_col: str | None = DELETED_FLAG,
) -> DataFrame:
    """Compute the net change in row count (``rows``) and amount (``total``) per group and commit ``period``."""
    row_deltas = F.expr(f"stack(2, {PERIOD}, 1, {NEXT_PERIOD}, -1) AS (period, step)")
    signed_amount = F.when(F.col("step") > 0, column(amount_col)).otherwise(
        -column(amount_col)
    )
    return (
        get_live_rows_by_period(feed, keys, period, deleted_col)
        .select(column(group_col), column(amount_col), row_deltas)
        .filter("period IS NOT NULL")
        .groupBy(column(group_col), "period")
        .agg(F.sum("step").alias("rows"), total(signed_amount).alias("total"))
    )


def compute_daily_balances(
    feed: DataFrame,
    keys: Sequence[str],
    group_col: str,
    amount_col: str,
    deleted_col: str | None = DELETED_FLAG,
) -> DataFrame:
    """Compute each group's live row count (``rows``) and amount (``total``) at the end of every day in the feed.

    Rows are not exploded across every day they are live. Each is added on one day and subtracted on another,
    and only the net deltas, one per group and day, are accumulated into running totals.
    """
    deltas_df = compute_group_deltas(
        feed, keys, commit_day(), group_col, amount_col, deleted_col
    ).withColumnRenamed("period", "day")
    running_window = Window.partitionBy(column(group_col)).orderBy("day")
    last_day = feed.agg(F.max(commit_day())).scalar()
    balances_df = deltas_df.withColumns(
        {
            "rows": F.sum("rows").over(running_window),
            "total": F.sum("total")
            .over(running_window)
            .cast(deltas_df.schema["total"].dataType),
            "until": F.date_sub(F.lead("day").over(running_window), 1),
        }
    )
    days = F.explode(F.sequence("day", F.coalesce("until", last_day)))
    return balances_df.filter("rows > 0").select(
        days.alias("snapshot_date"), column(group_col), "rows", "total"
    )


def summarize_state_transitions(
    feed: DataFrame, keys: Sequence[str], state: Column
) -> DataFrame:
    """Return each transition's count (``moves``), distinct keys (``movers``) and mean hours in the prior state."""

    def build_state_intervals(changes_df: DataFrame, timeline: Timeline) -> DataFrame:
        lagged_df = timeline.with_previous(
            changes_df.distinct(), {"before": F.col("from_state")}
        )
        transitions_df = lagged_df.filter("before IS DISTINCT FROM from_state")
        return timeline.with_next(
            transitions_df,
            {"to_state": F.col("from_state"), "left_at": F.col(COMMIT_TIMESTAMP)},
        )

    states_df = feed.filter(is_change()).select(
        *columns(keys), *FEED_COLUMNS, state.alias("from_state")
    )
    seconds_in_state = seconds_between(F.col(COMMIT_TIMESTAMP), F.col("left_at"))
    return (
        Timeline(keys, COMMIT_TIMESTAMP, [COMMIT_VERSION, CHANGE_TYPE])
        .apply(states_df, build_state_intervals)
        .filter("left_at IS NOT NULL")
        .groupBy("from_state", "to_state")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct(*columns(keys)).alias("movers"),
            (
                F.sum(seconds_in_state).cast("double") / F.count("*") / SECONDS_PER_HOUR
            ).alias("mean_hours"),
        )
    )


def get_milestone_times(
    feed: DataFrame, keys: Sequence[str], milestones: Mapping[str, Expression]
) -> DataFrame:
    """Return one row per key with the commit timestamp at which each named condition was first met."""
    first_times = [
        F.min(F.when(expression(condition), F.col(COMMIT_TIMESTAMP))).alias(name)
        for name, condition in milestones.items()
    ]
    return feed.filter(is_change()).groupBy(columns(keys)).agg(*first_times)


def count_daily_changes(
    feed: DataFrame, keys: Sequence[str], tenant_col: str
) -> DataFrame:
    """Count distinct ``changes`` per tenant and ``commit_date``, filling gaps between active days with zeros."""
    dedup_cols = columns(
        dict.fromkeys([tenant_col, *keys, COMMIT_VERSION, CHANGE_TYPE])
    )
    changes_df = (
        feed.filter(is_change())
        .select(*dedup_cols, commit_day().alias("day"))
        .distinct()
    )
    counts_df = changes_df.groupBy(tenant_col, "day").count()
    end_date = F.date_sub(
        F.lead("day").over(Window.partitionBy(tenant_col).orderBy("day")), 1
    )
    return (
        counts_df.withColumn("until", F.coalesce(end_date, "day"))
        .withColumn("commit_date", F.explode(F.sequence("day", "until")))
        .select(
            tenant_col,
            "commit_date",
            F.expr("IF(commit_date = day, count, 0) AS changes"),
        )
    )


def with_expected_volume(
    daily_df: DataFrame, tenant_col: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Add the ``expected`` volume and an ``unusual`` anomaly flag to the output of ``count_daily_changes``.

    Fits a least-squares regression per tenant, with one intercept per weekday and a shared slope. Centring
    dates and volumes on their weekday means gives a closed-form solution. A day is flagged if its absolute
    residual exceeds 1 plus ``num_stddevs`` times the tenant's root mean squared error (RMSE).
    """
    tenant_window = Window.partitionBy(tenant_col)
    weekday_window = Window.partitionBy(tenant_col, F.dayofweek("commit_date"))
    day = F.unix_date("commit_date")
    weekday_mean = F.col("level")
    day_offset = F.col("offset")
    covariance = F.sum(day_offset * (F.col("changes") - weekday_mean)).over(
        tenant_window
    )
    slope = F.zeroifnull(
        F.try_divide(covariance, F.sum(day_offset * day_offset).over(tenant_window))
    )
    residual = F.col("changes") - F.col("expected")
    return (
        daily_df.withColumns(
            {
                "level": F.avg("changes").over(weekday_window),
                "offset": day - F.avg(day).over(weekday_window),
            }
        )
        .withColumn("expected", weekday_mean + slope * day_offset)
        .withColumn(
            "unusual",
            F.abs(residual)
            > 1 + num_stddevs * F.sqrt(F.avg(residual * residual).over(tenant_window)),
        )
        .drop("level", "offset")
    )
