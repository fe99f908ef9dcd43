from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from instep import Declaration, LookupStep, Merge, StagedJoin
from instep.plans.members import InferredMemberDimension
from instep.plans.staging import route_rows
from tests.support import run_with_crashes, get_query_plan, collect_sorted

ID = ["id"]


def staged_join(space, stage, join, **options):
    is_delete = "s._operation = 'delete'"
    conditions = {
        "delete_if": is_delete,
        "update_if": "s.flag",
        "insert_if": f"s.flag AND NOT {is_delete}",
    }
    merge = Merge("delete_update_insert", ID, ID, **conditions)
    declaration = Declaration("id int", ID)
    return StagedJoin(
        stage=stage,
        target=space.keyed(),
        declared=declaration,
        join=join,
        merge=merge,
        **options,
    )


@pytest.mark.parametrize("keeps_rows", [False, True])
def test_removes_resolved_rows_and_deletes_needing_no_parent_from_stage(
    space, keeps_rows
):
    cases = [
        (True, "insert"),
        (True, "delete"),
        (False, "delete"),
        (False, "insert"),
        (None, "delete"),
    ]
    staged_df = space.frame(
        "id int, flag boolean, _operation string",
        *[(key, *case) for key, case in enumerate(cases)],
    )
    stage = space.keyed("stage").load(staged_df, ID)
    assert collect_sorted(
        staged_join(space, stage, lambda df: df, keeps_rows=keeps_rows).run().read()
    ) == [(0,)]
    assert collect_sorted(stage.read(), "id") == [(3,), (4,)]


def test_rows_with_late_arriving_parent_merge_exactly_once_despite_crashes(space):
    staged_df = space.frame(
        "id int, parent int, _operation string", (1, 10, "insert"), (2, 20, "insert")
    )
    stage = space.keyed("stage").load(staged_df, ID)

    def run_with_parent(parent_id):
        parents_df = space.frame("parent int, flag boolean", (parent_id, True))
        run_with_crashes(
            staged_join(
                space, stage, lambda df: df.join(parents_df, "parent"), flag=None
            ).run
        )
        return collect_sorted(space.keyed().read()), collect_sorted(stage.read(), "id")

    assert run_with_parent(10) == ([(1,)], [(2,)])
    assert run_with_parent(20) == ([(1,), (2,)], [])


def test_row_preserving_join_keeps_unmatched_rows_staged_without_rescanning(
    space, at_any_size
):
    late_row = (2, 20, "insert")
    orphan_row = (3, None, "insert")
    staged_df = space.frame(
        "id int, parent int, _operation string",
        (0, 10, "insert"),
        (1, 10, "insert"),
        late_row,
        orphan_row,
    )
    stage = space.keyed("stage").ensure(
        Declaration(staged_df.schema, ID, partition_by="id % 2")
    )
    stage.merge(staged_df, Merge("update_insert", ID))

    def run_with_parent(parent_id):
        parents = space.keyed(f"parent_{parent_id}").load(
            space.frame("parent int", (parent_id,)), ["parent"]
        )
        join = LookupStep(parents, ["parent", "true AS flag"], ["parent"], ID)
        with patch.object(stage, "_write", wraps=stage._write) as write_spy:
            run_with_crashes(staged_join(space, stage, join, keeps_rows=True).run)
        assert get_query_plan(write_spy.call_args.args[0]).count("FileScan") == 1
        return collect_sorted(space.keyed().read()), collect_sorted(stage.read())

    assert run_with_parent(10) == ([(0,), (1,)], [late_row, orphan_row])
    assert run_with_parent(20) == ([(0,), (1,), (2,)], [orphan_row])
    stage.merge(space.frame("id int, parent int", (3, 30)), Merge("update", ID))
    assert run_with_parent(30) == ([(0,), (1,), (2,), (3,)], [])
    assert stage.is_blank()


def test_route_rows_treats_null_condition_as_invalid(space):
    valid_table = space.table("good")
    invalid_table = space.table("bad")
    route_rows(
        space.frame("n int", (1,), (-1,), (None,)),
        F.col("n") > 0,
        valid_table,
        invalid_table,
    )
    assert (
        collect_sorted(valid_table.read()),
        collect_sorted(invalid_table.read()),
    ) == ([(1,)], [(None,), (-1,)])


def test_inferred_member_keeps_surrogate_key_when_dimension_row_arrives(space):
    dimension = InferredMemberDimension(space.keyed(), ID, "no")
    facts_df = space.frame("id int", (1,), (2,), (2,), (None,))
    initial_keys = collect_sorted(
        dimension.load(
            space.frame("id int, name string", (1, "early")), facts_df
        ).read(),
        "id",
        "no",
    )
    updated_df = dimension.load(
        space.frame("id int, name string", (2, "late")), facts_df
    ).read()
    assert collect_sorted(updated_df, "id", "no") == initial_keys
    assert collect_sorted(updated_df.drop("no")) == [
        (1, "early", False, False),
        (2, "late", False, True),
    ]
