from instep import Layers, Merge, RawTable, RuledMart
from instep.functions.changes import INSERT, POSTIMAGE
from instep.plans.vault import load_hub
from tests.support import change, run_with_crashes, hour, collect_sorted


def test_changes_reach_gold_exactly_once_after_crash_in_any_layer(space):
    tables = {name: space.keyed(name) for name in ("bronze", "silver", "gold")}
    entity_config = {
        "keys": ["id"],
        "entity": {"label": "upper(name)"},
        "where": "name != 'hidden'",
    }
    batches = [
        [change(key, "a", INSERT, 0) for key in (1, 2, 3)],
        [
            change(1, "A", POSTIMAGE, 1),
            change(2, "b", POSTIMAGE, 1),
            change(3, "hidden", POSTIMAGE, 1),
        ],
    ]
    for batch_index, batch in enumerate(batches):
        layers = Layers(
            raw=RawTable(space.land(*batch)),
            checkpoints=space.checkpoint,
            **tables,
            **entity_config
        )
        assert run_with_crashes(layers.run, hour(batch_index)) >= 4
    assert collect_sorted(tables["gold"].read()) == [
        (1, "A", hour(0), None),
        (2, "A", hour(0), hour(1)),
        (2, "B", hour(1), None),
        (3, "A", hour(0), hour(1)),
    ]
    assert tables["silver"].feed().read().count() == 6


def test_load_hub_handles_overlapping_and_out_of_order_loads(space):
    schema = "id int, record_source string, seen_at timestamp_ntz"
    load_hub(
        space.keyed(),
        space.frame(schema, (1, "shop", hour(5)), (None, "shop", hour(0))),
        ["id"],
    )
    hub = load_hub(
        space.keyed(),
        space.frame(schema, (1, "shop", hour(5)), (1, "web", hour(2))),
        ["id"],
    )
    assert collect_sorted(hub.read()) == [(1, hour(2), "web", 2)]


def test_rebuild_recovers_from_crashes_and_resumes_incremental_loads(space):
    bronze = space.keyed("bronze").load(
        space.frame("id int, n int", (1, 1), (2, 2), (3, 3)), ["id"]
    )
    tables = {name: space.keyed(name) for name in ("bronze", "silver", "gold")}
    mart_config = {
        "entity": {"odd": "id % 2", "n": "n"},
        "groups": ["odd"],
        "figures": {"total": "sum(n)"},
    }
    mart = RuledMart(checkpoints=space.checkpoint, **tables, **mart_config)
    assert collect_sorted(mart.run("n > 1").read()) == [(0, 2), (1, 3)]

    assert run_with_crashes(mart.run, "n != 2") >= 4
    assert (collect_sorted(mart.gold.read()), bronze.version) == ([(1, 4)], 0)
    bronze.merge(space.frame("id int, n int", (2, 5), (3, 2)), Merge("update", ["id"]))
    rebuilt_version = mart.silver.version
    assert collect_sorted(mart.run("n != 2").read()) == [(0, 5), (1, 1)]
    assert mart.silver.version == rebuilt_version + 1
