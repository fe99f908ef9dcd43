import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from instep.operators.timeline import Timeline, as_of_join
from tests.support import sort_rows, get_query_plan, collect_sorted

EVENTS_SCHEMA = "key int, time int, tie int, value int"


def random_events(seed):
    """Generate skewed events (a hot key, null keys and many sparse keys) with time gaps and duplicate timestamps."""
    rng = random.Random(seed)
    keys = [0] * 90 + [None] * 20 + rng.choices(range(1, 20), k=30)
    sort_keys = dict.fromkeys(
        (key, rng.choice([*range(-9, 20), 50, 95]), rng.randrange(3)) for key in keys
    )
    return [
        (*sort_key, rng.choice([None, None, index]))
        for index, sort_key in enumerate(sort_keys)
    ]


def all_steps(rows, timeline):
    value = F.col("value")
    rows = timeline.with_next(
        timeline.with_previous(rows, {"previous": value}), {"next": value}
    )
    rows = timeline.with_last_known(
        timeline.with_first_known(rows, "first", value), "last", value
    )
    return timeline.with_position(rows, "position")


@pytest.mark.parametrize("backward", [False, True])
def test_window_steps_match_python_reference(space, backward, at_any_size):
    events, expected = random_events(1), []
    sorted_events = sorted(
        events, key=lambda row: (str(row[0]), -row[1] if backward else row[1], row[2])
    )
    for _, group in groupby(sorted_events, lambda row: row[0]):
        rows = list(group)
        values = [None, *(row[3] for row in rows), None]
        for position, row in enumerate(rows, 1):
            non_null = [
                value for value in values[: position + 1] if value is not None
            ] or [None]
            expected.append(
                (
                    *row,
                    values[position - 1],
                    values[position + 1],
                    non_null[0],
                    non_null[-1],
                    position,
                )
            )
    timeline = Timeline(["key"], "time", ["tie"], backward, slice_width=4)
    assert collect_sorted(
        timeline.apply(space.frame(EVENTS_SCHEMA, *events), all_steps)
    ) == sort_rows(expected)


def test_window_steps_share_one_shuffle_without_skew(space):
    result_df = Timeline(["key"], "time", ["tie"]).apply(
        space.frame(EVENTS_SCHEMA, *random_events(1)), all_steps
    )
    assert get_query_plan(result_df).count("Exchange") == 1


@pytest.mark.parametrize("backward", [False, True])
def test_as_of_join_matches_brute_force_search(space, backward, at_any_size):
    rng = random.Random(2)
    events = random_events(2)
    sign = -1 if backward else 1
    keys = [0, 0, 0, None, 99, *range(8)]
    times = [None, -20, 200, *range(-10, 22, 2)]
    lookups = [(row_id, rng.choice(keys), rng.choice(times)) for row_id in range(150)]

    def find_expected_match(key, as_of):
        if key is None or as_of is None:
            return None, None
        eligible = [
            event
            for event in events
            if event[0] == key and sign * event[1] <= sign * as_of
        ]
        _, time, _, value = max(
            eligible, key=lambda event: (sign * event[1], event[2]), default=[None] * 4
        )
        return time, value

    timeline = Timeline(["key"], "time", ["tie"], backward, slice_width=4)
    left_df = space.frame("id int, key int, at int", *lookups)
    duplicated_events_df = space.frame(EVENTS_SCHEMA, *events, *events[:30])
    joined_df = as_of_join(left_df, "at", duplicated_events_df, timeline, ["id"])
    assert collect_sorted(joined_df, "id", "time", "value") == [
        (row_id, *find_expected_match(key, as_of)) for row_id, key, as_of in lookups
    ]
