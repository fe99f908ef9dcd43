import re

import pytest

from instep.functions.changes import DELETE, INSERT, POSTIMAGE, PREIMAGE
from instep.operators.audit import ForeignKey, check_foreign_keys
from tests.support import FEED_SCHEMA, change, get_query_plan, collect_sorted

FOREIGN_KEYS = [
    ForeignKey("child", "owner", "parent"),
    ForeignKey("parent", "owner", "parent"),
]


def health(space, parents, children, fk_type="bigint"):
    schema = FEED_SCHEMA.replace("name string", f"owner {fk_type}")
    feeds = {
        "parent": space.frame(schema, *parents),
        "child": space.frame(schema, *children),
    }
    return check_foreign_keys(feeds, dict.fromkeys(feeds, ["id"]), FOREIGN_KEYS)


def test_child_counts_and_parent_matching_share_one_shuffle(space):
    plan = get_query_plan(
        health(space, [change(1, 1, INSERT, 0)], [change(2, 1, INSERT, 0)])
    )
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == [
        "id",
        "id",
        "parent",
        "relation",
    ]


@pytest.mark.parametrize(
    ("kind", "as_kind"), [("bigint", int), ("int", int), ("string", str)]
)
def test_classifies_live_children_by_parent_status(space, kind, as_kind):
    def cast_and_duplicate(changes):
        return [
            row._replace(name=row.name and as_kind(row.name)) for row in changes
        ] * 2

    parents = [
        change(1, 1, INSERT, 0),
        change(2, 1, INSERT, 0),
        change(2, 1, DELETE, 1),
        change(3, 1, PREIMAGE, 1),
    ]
    parents += [
        change(4, 1, POSTIMAGE, 1, flag=True),
        change(5, None, INSERT, 0, flag=None),
        change(5, 1, PREIMAGE, 2),
    ]
    children = [
        change(key, owner, INSERT, 0)
        for key, owner in enumerate([9, 9, 1, 5, 2, 3, 4, 9, None])
    ]
    children += [change(0, 9, DELETE, 1), change(1, 1, POSTIMAGE, 1)]
    expected = [("child.owner", 8, 1, 3, 3, 1), ("parent.owner", 2, 1, 1, 0, 0)]
    assert (
        collect_sorted(
            health(
                space, cast_and_duplicate(parents), cast_and_duplicate(children), kind
            )
        )
        == expected
    )


def test_string_foreign_key_matches_integer_key_only_in_canonical_form(space):
    children = [
        change(key, owner, INSERT, 0)
        for key, owner in enumerate(["1", "01", "one", ""])
    ]
    assert collect_sorted(
        health(space, [change(1, None, INSERT, 0)], children, "string")
    )[0] == ("child.owner", 4, 0, 1, 0, 3)


def test_null_foreign_key_matches_null_parent_key(space):
    counts_df = health(
        space, [change(None, 1, INSERT, 0)], [change(1, None, INSERT, 0)]
    )
    assert collect_sorted(counts_df) == [
        ("child.owner", 1, 1, 1, 0, 0),
        ("parent.owner", 1, 0, 0, 0, 1),
    ]


def test_empty_tables_report_zero_counts(space):
    assert collect_sorted(health(space, [], [])) == [
        (foreign_key.name, 0, 0, 0, 0, 0) for foreign_key in FOREIGN_KEYS
    ]
