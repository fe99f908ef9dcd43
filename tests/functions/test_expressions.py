from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from instep.functions.changes import DELETE, INSERT, POSTIMAGE, is_clear, operation_code
from instep.functions.columns import column, concat_matching_labels
from instep.functions.text import (
    code_or_unknown,
    date_or_null,
    email_or_null,
    tidy_spaces,
)
from instep.functions.times import month_of, to_ordering_value, whole_seconds_between
from tests.support import configured


@pytest.mark.parametrize(
    ("clean", "expected"),
    [
        (
            tidy_spaces,
            {"  Ana   Rosa ": "Ana Rosa", "\tZoë": "\tZoë", "   ": None, None: None},
        ),
        (code_or_unknown, {" PAID ": "paid", " ": "unknown", None: "unknown"}),
        (
            email_or_null,
            {
                " A@X.test ": "a@x.test",
                "a@@x": None,
                "a b@x": None,
                "@x": None,
                "a@": None,
            },
        ),
        (
            date_or_null,
            {
                "1980-02-29": date(1980, 2, 29),
                "31/12/1999": date(1999, 12, 31),
                "1981-02-29": None,
            },
        ),
        (
            date_or_null,
            {
                "1/2/2000": None,
                "1899-12-31": None,
                "1990-01-01\n": None,
                "0000-00-00": None,
            },
        ),
    ],
)
def test_text_is_cleaned_without_errors(space, clean, expected):
    texts_df = space.frame("text string", *[(text,) for text in expected])
    assert dict(texts_df.select("text", clean(F.col("text"))).collect()) == expected


@pytest.mark.parametrize(
    ("flag_type", "clear", "flagged"), [("boolean", False, True), ("tinyint", 0, 1)]
)
def test_operation_codes_for_boolean_and_tinyint_delete_flags(
    space, flag_type, clear, flagged
):
    expected = {
        (INSERT, clear): ("I", True),
        (INSERT, None): ("I", False),
        (INSERT, flagged): ("D", False),
        (POSTIMAGE, clear): ("U", True),
        (POSTIMAGE, None): ("NULL", False),
        (POSTIMAGE, flagged): ("D", False),
        (DELETE, clear): ("D", True),
    }
    changes_df = space.frame(f"_change_type string, _deleted {flag_type}", *expected)
    assert {
        row[:2]: row[2:]
        for row in changes_df.select("*", operation_code(), is_clear()).collect()
    } == expected


def test_time_arithmetic_ignores_dst_in_session_time_zone(space):
    early = datetime(2024, 3, 10, 1, 30)
    late = datetime(2024, 3, 10, 3, 30, 0, 1)
    df = space.frame("early timestamp_ntz, late timestamp_ntz", (early, late))
    start, end = F.col("early"), F.col("late")
    with configured(space.spark, {"spark.sql.session.timeZone": "America/New_York"}):
        durations = whole_seconds_between(start, end), whole_seconds_between(end, start)
        actual = df.select(
            *durations,
            to_ordering_value(df, "late") - to_ordering_value(df, "early"),
            month_of(start),
        ).first()
    assert tuple(actual) == (7200, -7201, 7200, "2024-03")


def test_concat_matching_labels_handles_special_characters_in_column_names(space):
    df = space.frame("`a.b c` int", (1,), (5,), (None,))
    labels = concat_matching_labels(
        {"positive": column("a.b c") > 0, "large": "`a.b c` > 2"}
    )
    assert [label for (label,) in df.select(labels).collect()] == [
        "positive",
        "positive,large",
        None,
    ]
