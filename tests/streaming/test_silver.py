from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException

from instep import (
    Cascade,
    ConfigurationError,
    Declaration,
    ImageStage,
    ImageStream,
    LookupStep,
    Merge,
    MissingTable,
    SilverStream,
    SqlStep,
)
from instep.functions.changes import DELETE, INSERT, POSTIMAGE, PREIMAGE
from instep.operators.skew import HotKeys
from instep.streaming.enrichment import chain_transforms
from instep.streaming.entities import JoinedEntity
from tests.support import (
    FEED_SCHEMA,
    change,
    configured,
    run_with_crashes,
    in_commit_order,
    live,
    get_query_plan,
    random_feed,
    collect_sorted,
)

ID = ["id"]
NAMES_DECLARATION = Declaration("id bigint, name string", ID)
UPSERT = Merge("update_insert", ID, ["id", "name"])


def stream(space, *changes, **overrides):
    defaults = {
        "checkpoint": space.checkpoint,
        "keys": ID,
        "target": space.keyed(),
        "declared": NAMES_DECLARATION,
        "merge": UPSERT,
    }
    return SilverStream(source=space.land(*changes), **defaults | overrides)


def test_filter_is_applied_before_selecting_latest_change(space):
    job = stream(
        space,
        change(1, "kept", INSERT, 1),
        change(1, "filtered", POSTIMAGE, 2),
        where="name = 'kept'",
    )
    assert collect_sorted(job.run().read()) == [(1, "kept")]


def test_non_idempotent_merge_is_applied_exactly_once_despite_crashes(space):
    concat_merge = Merge(
        "update_insert",
        "t.id = s.id",
        {"id": "s.id", "name": "concat_ws('+', t.name, s.name)"},
    )
    for version, name in enumerate("ab"):
        run_with_crashes(
            stream(
                space,
                change(1, name, POSTIMAGE, version),
                merge=concat_merge,
                name="appending",
            ).run
        )
    assert collect_sorted(space.keyed().read()) == [(1, "a+b")]


def test_deletes_cascade_to_staging_table_despite_crash_between_writes(
    space, at_any_size
):
    children_df = space.frame(
        "child int, id bigint, name string",
        *[(key, 1 + key // 5, "old") for key in range(6)],
    )
    target, stage = (
        space.keyed(name).load(children_df, ["child"]) for name in ("target", "stage")
    )
    is_delete = "s._operation = 'delete'"
    settings = {
        "merge": Merge("delete_update", ID, ["name"], delete_if=is_delete),
        "cascade": Cascade(stage, ID, is_delete),
    }
    assert (
        run_with_crashes(
            stream(
                space,
                change(1, "x", DELETE, 1),
                change(2, "new", INSERT, 1),
                **settings,
            ).run
        )
        == 2
    )
    assert (collect_sorted(target.read()), collect_sorted(stage.read())) == (
        [(5, 2, "new")],
        [(5, 2, "old")],
    )


@pytest.mark.parametrize(
    ("delete_if", "left"),
    [
        ("s.name = 'gone'", [2, 3, 4]),
        ("s.name != 'gone'", [0, 1, 3, 4]),
        ("s.name = 'never'", [0, 1, 2, 3, 4]),
        ("s.name = 'gone' AND t.child > 0", [0, 2, 3, 4]),
        ("s.name = 'gone' OR child = 3", [2, 4]),
        (None, [4]),
    ],
)
def test_cascade_deletes_matched_rows_that_satisfy_condition(space, delete_if, left):
    stage = space.keyed("stage").load(
        space.frame("child int, id bigint", *enumerate([1, 1, 2, 3, None])), ["child"]
    )
    changes = [
        change(key, name, INSERT, 1)
        for key, name in [(1, "gone"), (2, "kept"), (3, None), (None, "gone")]
    ]
    stream(
        space,
        *changes * 2,
        merge=Merge("update", ID, ["name"]),
        cascade=Cascade(stage, ID, delete_if),
    ).run()
    assert [child for child, _ in collect_sorted(stage.read())] == left


def test_cascade_skips_hot_key_sampling_when_large_batch_has_few_deletes(spark, space):
    stage = space.keyed("stage").load(
        spark.range(2000).selectExpr("id AS child", "id"), ["child"]
    )
    changes = [change(key, "a", INSERT if key else DELETE, 1) for key in range(2000)]
    job = stream(space, *changes, cascade=Cascade(stage, ID, "s._operation = 'delete'"))
    with (
        configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 200}),
        patch.object(HotKeys, "of", wraps=HotKeys.of) as sampling_spy,
    ):
        job.run()
    assert not sampling_spy.called
    assert collect_sorted(stage.read(), "id") == [(key,) for key in range(1, 2000)]


def test_lookup_samples_join_keys_without_recomputing_unrelated_left_joins(
    space, as_if_large
):
    def create_lookup(join_key, value_column, *rows):
        table = space.keyed(value_column).load(
            space.frame(f"{join_key} int, {value_column} int", *rows), [join_key]
        )
        return LookupStep(table, [join_key, value_column], [join_key], ID)

    source_df = space.frame(
        "id int, a int, b int",
        *[(key, 1, 2) for key in range(9)],
        (9, None, 2),
        (9, 7, None),
    )
    steps = (
        create_lookup("a", "c", (1, 3)),
        create_lookup("b", "d", (2, 4)),
        create_lookup("c", "e", (3, 5)),
    )
    with patch.object(HotKeys, "of", wraps=HotKeys.of) as sampling_spy:
        joined_df = chain_transforms(*steps)(source_df)
    # Only the last lookup's join key comes from a previously joined parent table.
    assert [
        "Join" in get_query_plan(call.args[0]) for call in sampling_spy.call_args_list
    ] == [False, False, True]
    unmatched = [(9, None, None, None), (9, None, 4, None)]
    assert (
        collect_sorted(joined_df, "id", "c", "d", "e")
        == [(key, 3, 4, 5) for key in range(9)] + unmatched
    )


@pytest.mark.parametrize("kind", ["lookup", "sql"])
def test_changes_are_enriched_before_merge(space, kind):
    labels = space.keyed("labels").load(
        space.frame("code string, label string", ("a", "{Apple}")), ["code"]
    )
    query = "WITH known AS (SELECT * FROM labels) SELECT changes.*, label FROM changes LEFT JOIN known ON code = name;"
    steps = {
        "lookup": LookupStep(
            labels, ["code AS name", "label"], on=["name"], spread_by=ID
        ),
        "sql": SqlStep(query, "changes", {"labels": labels}),
    }
    label_merge = Merge("update_insert", ID, {"id": "s.id", "name": "s.label"})
    job = stream(
        space,
        change(1, "a", INSERT, 1),
        change(2, "z", INSERT, 1),
        enrich=steps[kind],
        merge=label_merge,
    )
    assert collect_sorted(job.run().read()) == [(1, "{Apple}"), (2, None)]


def test_large_parent_table_is_filtered_to_batch_key_range_before_shuffle(
    space, as_if_large
):
    labels = space.keyed("labels").load(
        space.frame("id bigint, label string", (1, "a"), (5, "b"), (9, "c")), ID
    )
    enriched_df = LookupStep(labels, ["id", "label"], on=ID, spread_by=ID)(
        space.frame("id bigint", (4,), (5,))
    )
    assert "GreaterThanOrEqual(id,4), LessThanOrEqual(id,5)" in get_query_plan(
        enriched_df
    )
    assert collect_sorted(enriched_df) == [(4, None), (5, "b")]


def test_enrichment_that_duplicates_rows_fails_without_writing(space):
    with pytest.raises(SparkRuntimeException, match="Several source rows"):
        stream(space, change(1, "a", INSERT, 1), enrich=lambda df: df.union(df)).run()
    assert space.keyed().is_blank()


def test_invalid_job_is_rejected_before_stream_starts(space):
    for settings in (
        {"merge": Merge("full_sync", ID)},
        {"enrich": "SELECT 1"},
        {"keys": "id"},
    ):
        with pytest.raises(ConfigurationError):
            stream(space, **settings)
    with pytest.raises(MissingTable):
        stream(space, declared=None).run()
    with pytest.raises(ConfigurationError):
        SqlStep("SELECT 1", view="")
    with pytest.raises(ConfigurationError):
        ImageStage(NAMES_DECLARATION, Merge("delete_update_insert", ID))


def test_image_stream_stages_preimages_and_postimages_and_skips_empty_writes(space):
    def stage_changes(*changes):
        image_stages = dict.fromkeys(
            ["postimage", "preimage"], ImageStage(NAMES_DECLARATION, UPSERT)
        )
        stream_options = {
            "source": space.land(*changes),
            "checkpoint": space.checkpoint,
            "target": space.keyed(),
        }
        return ImageStream(
            keys=ID, compared=["name"], **stream_options, **image_stages
        ).run()

    stage_changes(change(1, "a", PREIMAGE, 1), change(1, "b", POSTIMAGE, 1))
    stage_changes(change(2, "gone", DELETE, 2))
    job = stage_changes(change(3, "alone", PREIMAGE, 3))
    assert collect_sorted(space.keyed("target_postimage").read()) == [
        (1, "b"),
        (2, "gone"),
    ]
    assert collect_sorted(space.keyed("target_preimage").read()) == [
        (1, "a"),
        (3, "alone"),
    ]
    assert job.postimages.version == job.preimages.version == 2


@pytest.mark.parametrize(
    "order",
    [("follow_parents", "follow_children"), ("follow_children", "follow_parents")],
)
def test_joined_entity_matches_full_rebuild_regardless_of_feed_order(space, order):
    children, parents = [], []
    parent_feed = [
        row._replace(id="abc"[row.id]) for row in random_feed(2, keys=3, size=30)
    ]
    parent_schema = FEED_SCHEMA.replace(
        "id bigint, name string", "name string, title string"
    )
    for child_batch, parent_batch in zip(
        *map(in_commit_order, (random_feed(1, keys=15), parent_feed)), strict=True
    ):
        children, parents = children + child_batch, parents + parent_batch
        entity = JoinedEntity(
            table=space.keyed(),
            checkpoints=space.checkpoint,
            children=space.land(*child_batch),
            keys=ID,
            values=["name"],
            parents=space.land(*parent_batch, folder="parents", columns=parent_schema),
            on=["name"],
            parent_values={"parent_title": "title"},
        )
        for method_name in order:
            getattr(entity, method_name)()
        titles = dict(live(parents))
        assert collect_sorted(entity.table.read()) == [
            (key, name, titles.get(name)) for key, name in live(children)
        ]
