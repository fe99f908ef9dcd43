"""Tests for timelines whose slice boundaries are fitted to the data distribution."""

import pytest
from pyspark.sql import functions as F

from instep.operators.timeline import Timeline
from tests.support import collect_sorted

NUM_ROWS = 3_000

# SQL expressions over ``id`` that generate time distributions poorly suited to fixed-width slices.
TIMES = {
    "burst": "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(IF(id % 100 = 0, id, 0), 0, 0, id / 1000000)",
    "sparse numbers": "id * 1000000007 - 999999999999",
    "placeholders": "CASE id WHEN 0 THEN DATE '1970' WHEN 1 THEN DATE '9999' ELSE DATE '2020' + int(id) END",
}


def collect_last_known(df, timeline):
    df = timeline.with_position(df, "position")
    df = timeline.with_next(df, {"next": F.col("id")})
    return collect_sorted(
        timeline.with_last_known(df, "marked", F.expr("IF(id % 500 = 7, id, NULL)"))
    )


@pytest.mark.parametrize("times", TIMES)
def test_slice_count_and_size_are_bounded_across_time_distributions(spark, times):
    df = spark.range(NUM_ROWS).selectExpr("id", "1 AS key", f"{TIMES[times]} AS at")
    slice_sizes_df = (
        Timeline(["key"], "at").fitted(df)._sliced(df).groupBy("__slice").count()
    )
    num_slices, max_slice_size = slice_sizes_df.selectExpr(
        "count(*)", "max(count)"
    ).first()
    assert num_slices < NUM_ROWS / 10
    assert max_slice_size < NUM_ROWS / 30


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("times", TIMES)
def test_sliced_results_match_single_window_including_null_times(
    spark, times, backward
):
    df = spark.range(NUM_ROWS).selectExpr(
        "id", "id % 2 AS key", f"IF(id % 301 = 5, NULL, {TIMES[times]}) AS at"
    )
    timeline = Timeline(["key"], "at", ["id"], backward)
    subset_df = df.filter(f"id BETWEEN 200 AND {NUM_ROWS - 200}")
    assert (
        collect_last_known(df, timeline.fitted(subset_df))
        == collect_last_known(df, timeline)
        == collect_last_known(df, timeline.unsliced)
    )


@pytest.mark.parametrize(
    "times", ["7", "CASE id DIV 1000 WHEN 0 THEN NULL WHEN 1 THEN 2500 ELSE id END"]
)
def test_rows_with_equal_times_are_sliced_by_tiebreaker(spark, times):
    df = spark.range(NUM_ROWS).selectExpr("id", "1 AS key", f"{times} AS at")
    timeline = Timeline(["key"], "at", ["id"])
    fitted_timeline = timeline.fitted(df)
    assert (
        fitted_timeline._sliced(df)
        .groupBy("__slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < NUM_ROWS / 30
    )
    assert collect_last_known(df, fitted_timeline) == collect_last_known(
        df, timeline.unsliced
    )
