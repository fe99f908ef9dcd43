import random
from decimal import Decimal

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from instep.errors import ConfigurationError
from instep.operators.joins import SALT
from instep.operators.merge import MERGE_KINDS, Merge, merge, merge_images
from tests.support import sort_rows, get_query_plan, collect_sorted

ID = ["id"]
IS_DELETE = "s.op = 'delete'"
NO_DELETE = "s.op != 'delete'"

parametrize_match_conditions = pytest.mark.parametrize(
    "on",
    [ID, "t.id = s.id", "t.id = abs(s.id)"],
    ids=["columns", "equality", "condition"],
)


@pytest.fixture
def target(space):
    return space.frame("id int, v string", (1, "a"), (2, "b"), (3, "c"))


@pytest.fixture
def source(space):
    changes = (
        (1, "A", "update"),
        (2, "B", "delete"),
        (4, "D", "insert"),
        (5, "E", "delete"),
    )
    return space.frame("id int, v string, op string", *changes)


@parametrize_match_conditions
@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("update", "1A 2b 3c"),
        ("delete_update", "1A 3c"),
        ("update_insert", "1A 2b 3c 4D"),
        ("delete_update_insert", "1A 3c 4D"),
        ("full_sync", "1A 2b 4D"),
        ("delete", "1a 3c"),
    ],
)
def test_each_merge_kind_applies_only_its_own_clauses(
    target, source, kind, on, expected
):
    spec = Merge(
        kind,
        on,
        ["id", "v"],
        delete_if=IS_DELETE,
        update_if=NO_DELETE,
        insert_if=NO_DELETE,
    )
    assert (
        " ".join(
            f"{key}{value}"
            for key, value in collect_sorted(merge(target, source, spec, ID))
        )
        == expected
    )


def run_reference_merge(target, source, spec):
    """Run the equivalent SQL MERGE in DuckDB as an independent reference and return the sorted rows."""
    clauses = {
        "delete": f"WHEN MATCHED AND {spec.delete_if} THEN DELETE",
        "update": f"WHEN MATCHED AND {spec.update_if} THEN UPDATE SET n = s.n",
        "insert": f"WHEN NOT MATCHED AND {spec.insert_if} THEN INSERT (id, n) VALUES (s.id, s.n)",
        "prune": "WHEN NOT MATCHED BY SOURCE THEN DELETE",
    }
    with duckdb.connect() as connection:
        for table_name, rows in {"t": target, "s": source}.items():
            connection.execute(f"CREATE TABLE {table_name} (id INT, n INT, m INT)")
            connection.executemany(f"INSERT INTO {table_name} VALUES (?, ?, ?)", rows)
        enabled_clauses = " ".join(
            sql for name, sql in clauses.items() if getattr(spec.clauses, name)
        )
        connection.execute(f"MERGE INTO t USING s ON t.id = s.id {enabled_clauses}")
        return sort_rows(connection.sql("SELECT * FROM t").fetchall())


@pytest.mark.parametrize("kind", MERGE_KINDS)
def test_result_and_change_images_match_sql_merge_with_nulls(space, kind):
    rng = random.Random(kind)
    target_rows, source_rows = (
        [
            (key, *rng.choices([0, 1, 2, None], k=2))
            for key in rng.sample(range(150), 100)
        ]
        for _ in range(2)
    )
    spec = Merge(
        kind,
        ID,
        ["id", "n"],
        delete_if="s.m = t.m",
        update_if="s.m >= t.n",
        insert_if="s.m > 0",
    )
    input_dfs = [
        space.frame("id int, n int, m int", *rows)
        for rows in (target_rows, source_rows)
    ]
    expected = run_reference_merge(target_rows, source_rows, spec)
    assert collect_sorted(merge(*input_dfs, spec, ID)) == expected

    change_images = collect_sorted(merge_images(*input_dfs, spec, ID))
    removed_rows = {
        row[:3] for row in change_images if row[3] in ("delete", "update_preimage")
    }
    added_rows = {
        row[:3] for row in change_images if row[3] in ("insert", "update_postimage")
    }
    assert removed_rows <= set(target_rows)
    assert sort_rows(set(target_rows) - removed_rows | added_rows) == expected


@pytest.mark.parametrize(
    ("on", "equated", "nothing_else"),
    [
        ("t.id = s.id", {"id": "id"}, True),
        (
            " S.brand=T.brand\n and t._source = s._source",
            {"brand": "brand", "_source": "_source"},
            True,
        ),
        ("t.id = s.id2", {"id": "id2"}, True),
        ("s.id2 = t.id", {"id": "id2"}, True),
        ({"id": "id2"}, {"id": "id2"}, True),
        ("t.id = t.id", {}, False),
        ("t.id = s.id OR t.v = s.v", {}, False),
        ("t.id = s.id AND t.v > s.v OR t.n = 1", {}, False),
        ("t.id = s.id AND t.v > s.v", {"id": "id"}, False),
        ("t.id = s.id AND t.id = s.id2", {"id": "id2"}, False),
        ("t.n BETWEEN 1 AND t.id = s.id", {}, False),
        ("NOT t.id = s.id", {}, False),
        ("t.`a b` = s.`c.d` AND t.v = ' OR '", {"a b": "c.d"}, False),
    ],
)
def test_extracts_equi_join_keys_only_from_required_equalities(
    spark, on, equated, nothing_else
):
    spec = Merge("update", on)
    assert (spec.equated, spec.only_equates) == (equated, nothing_else)


def test_accepts_column_expressions_as_conditions_and_values(space, as_if_large):
    children_df = space.frame(
        "id int, parent int, v string", *[(key, 7, "old") for key in range(20)]
    )
    on = (F.col("t.id") >= 0) & (F.col("s.id") == F.col("t.parent"))
    value = F.concat(F.upper("s.v"), F.lit("'s"))
    spec = Merge(
        "delete_update",
        on,
        {"v": value},
        delete_if=F.col("t.id").isin(0, 1),
        where=F.col("t.id") < 3,
    )
    merged_df = merge(
        children_df, space.frame("id int, v string", (7, "new")), spec, ID
    )
    assert SALT in get_query_plan(merged_df)
    assert collect_sorted(merged_df) == [
        (2, 7, "NEW's"),
        *[(key, 7, "old") for key in range(3, 20)],
    ]


def test_warns_when_condition_has_no_equi_join_keys(spark, caplog):
    Merge("update", "t.id > s.id")
    assert "equates no columns" in caplog.text


@pytest.mark.parametrize(
    "on",
    [
        {"parent": "id"},
        "t.parent = s.id AND t.id < 99",
        "(t.parent = s.id)",
        "t.`parent` = `s`.`id`",
        "t.id >= 0 AND t.parent = s.id",
        "t.parent = s.id AND (t.id < 99 OR s.v = '')",
    ],
)
def test_salts_skewed_join_key_when_source_name_and_type_differ(space, as_if_large, on):
    children_df = space.frame(
        "id int, parent int, v string",
        *[(key, 7, "old") for key in range(20)],
        (20, None, "old"),
    )
    parents_df = space.frame(
        "id bigint, v string", (7, "new"), (7 + 2**32, "never"), (None, "never")
    )
    merged_df = merge(children_df, parents_df, Merge("update", on, ["v"]), ID)
    assert SALT in get_query_plan(merged_df)
    assert collect_sorted(merged_df) == [
        *[(key, 7, "new") for key in range(20)],
        (20, None, "old"),
    ]
    assert collect_sorted(merge(children_df, parents_df, Merge("delete", on), ID)) == [
        (20, None, "old")
    ]


@pytest.mark.parametrize("kind", ["update_insert", "full_sync"])
@pytest.mark.parametrize("apply", [merge, merge_images])
def test_salting_does_not_insert_duplicate_or_matched_rows(space, request, apply, kind):
    schema = "id int, parent int, v string"
    children_df = space.frame(
        schema, *[(key, [7, None, 8][key % 3], "old") for key in range(30)]
    )
    parents_df = space.frame(
        schema, (100, 7, "matched"), (101, None, "no parent"), (102, 9, "new parent")
    )
    spec = Merge(
        kind,
        ["parent"],
        {"id": "coalesce(t.id, s.id)", "parent": "s.parent", "v": "s.v"},
    )
    unsalted_rows = collect_sorted(apply(children_df, parents_df, spec, ID))
    assert [row[0] for row in unsalted_rows if row[0] >= 100] == [101, 102]
    request.getfixturevalue("as_if_large")
    salted_df = apply(children_df, parents_df, spec, ID)
    assert SALT in get_query_plan(salted_df)
    assert collect_sorted(salted_df) == unsalted_rows


def test_extra_predicate_disambiguates_source_rows_with_same_join_key(
    space, at_any_size
):
    children_df = space.frame(
        "id int, parent int, v string", *[(key, 7, None) for key in range(8)]
    )
    parents_df = space.frame(
        "parent int, half int, v string", (7, 0, "even"), (7, 1, "odd")
    )
    merged_df = merge(
        children_df,
        parents_df,
        Merge("update", "t.parent = s.parent AND t.id % 2 = s.half", ["v"]),
        ID,
    )
    assert collect_sorted(merged_df, "id", "v") == [
        (key, "odd" if key % 2 else "even") for key in range(8)
    ]


def test_detects_duplicate_inserts_by_assigned_key_not_join_key(space, target):
    spec = Merge("update_insert", ID, {"id": "s.new_id"})
    schema = "id int, new_id int"
    assert (
        merge(target, space.frame(schema, (None, 8), (None, 9)), spec, ID).count() == 5
    )
    with pytest.raises(SparkRuntimeException, match="Several source rows .* key 9"):
        merge(
            target,
            space.frame(schema, (6, 9), (7, 9)),
            spec.for_source_keyed_by(ID),
            ID,
        ).count()


def test_omitted_delete_condition_deletes_every_match(target, source):
    for kind in ("delete", "delete_update"):
        assert collect_sorted(merge(target, source, Merge(kind, ID, ["v"]), ID)) == [
            (3, "c")
        ]


def test_empty_source_is_noop_except_in_full_sync(target, source):
    assert collect_sorted(
        merge(target, source.limit(0), Merge("update_insert", ID, ["id", "v"]), ID)
    ) == collect_sorted(target)
    assert (
        collect_sorted(
            merge(target, source.limit(0), Merge("full_sync", ID, ["id", "v"]), ID)
        )
        == []
    )


def test_source_row_updates_all_matches_and_null_keys_never_match(space, at_any_size):
    children_df = space.frame(
        "id int, parent int, v string",
        *[(key, 7, "old") for key in range(9)],
        (9, None, "old"),
    )
    parents_df = space.frame(
        "parent int, v string", (7, "new"), (None, "never"), (None, "never")
    )
    merged_df = merge(children_df, parents_df, Merge("update", ["parent"], ["v"]), ID)
    assert collect_sorted(merged_df) == [
        *[(key, 7, "new") for key in range(9)],
        (9, None, "old"),
    ]


@parametrize_match_conditions
@pytest.mark.parametrize("key", [1, 9], ids=["update", "insert"])
def test_upsert_fails_on_duplicate_source_keys_despite_column_pruning(
    space, target, on, key
):
    duplicates_df = space.frame("id int, v string", (key, "x"), (key, "y"))
    with pytest.raises(
        SparkRuntimeException, match=f"Several source rows .* key {key}"
    ):
        merge(target, duplicates_df, Merge("update_insert", on), ID).count()
    assert (
        merge(target, duplicates_df, Merge("delete", on), ID)
        .filter(f"id = {key}")
        .count()
        == 0
    )


def test_inserts_unmatched_rows_with_same_join_key_and_distinct_primary_keys(
    space, target
):
    source_df = space.frame("id int, v string", (8, "z"), (9, "z"))
    assert collect_sorted(
        merge(target, source_df, Merge("update_insert", ["v"]), ID).filter("v = 'z'")
    ) == [(8, "z"), (9, "z")]


def test_casts_values_to_target_types_and_appends_new_columns(space):
    target_df = space.frame(
        "id int, price decimal(9,3), kept string",
        (1, Decimal(1), "x"),
        (2, Decimal(2), "y"),
    )
    source_df = space.frame(
        "ID bigint, PRICE string, tags array<string>", (1, "1.5", ["a"]), (3, None, [])
    )
    merged_df = merge(
        target_df, source_df, Merge("update_insert", ID), ID, outcome="outcome"
    )
    assert merged_df.dtypes[:4] == [*target_df.dtypes, ("tags", "array<string>")]
    assert collect_sorted(merged_df) == [
        (1, Decimal("1.5"), "x", ["a"], "updated"),
        (2, Decimal(2), "y", None, "kept"),
        (3, None, None, [], "inserted"),
    ]


def test_skip_unchanged_ignores_noop_updates(space):
    target_df = space.frame(
        "id int, v string", (1, "a"), (2, None), (3, None), (4, "d")
    )
    source_df = space.frame(
        "id int, v string, extra int",
        (1, "A", None),
        (2, None, None),
        (3, "c", None),
        (4, "D", 0),
    )
    spec = Merge(
        "update", ID, {"v": "lower(s.v)", "extra": "s.extra"}, skip_unchanged=True
    )
    outcomes = collect_sorted(
        merge(target_df, source_df, spec, ID, outcome="outcome"), "id", "outcome"
    )
    assert outcomes == [(1, "kept"), (2, "kept"), (3, "updated"), (4, "updated")]


def test_delete_groups_source_by_referenced_columns_only(space, target):
    source = space.frame(
        "id int, op string, payload string", (1, "delete", "x"), (2, "update", "y")
    )
    merged_df = merge(
        target, source, Merge("delete", ID, delete_if="s.OP = 'delete'"), ID
    )
    assert "payload" not in get_query_plan(merged_df)
    assert collect_sorted(merged_df, "id") == [(2,), (3,)]


def test_assignments_can_reference_target_and_source_columns(target, source):
    spec = Merge("update", ID, {"t.v": "t.v || s.v"})
    assert collect_sorted(merge(target, source, spec, ID)) == [
        (1, "aA"),
        (2, "bB"),
        (3, "c"),
    ]


@pytest.mark.parametrize(
    ("kind", "on"), [("upsert", ID), ("update", []), ("update", "")]
)
def test_rejects_invalid_merge_spec_on_construction(kind, on):
    with pytest.raises(ConfigurationError):
        Merge(kind, on)
