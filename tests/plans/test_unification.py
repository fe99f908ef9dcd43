from pathlib import Path
from unittest.mock import patch

import pytest

from instep import ConfigurationError, Merge, RawTable, Replica, Table, Unification
from instep.functions.changes import DELETE, INSERT
from instep.plans.unification import MODES, UnifiedTable
from instep.sources import tables
from instep.streaming.tenants import TenantSplitter
from tests.support import change, run_with_crashes, get_query_plan, collect_sorted


@pytest.mark.parametrize("mode", MODES)
def test_tenants_with_overlapping_ids_update_and_reload_independently(
    space, shop, mode
):
    def unify_and_collect():
        run_with_crashes(Unification(**shop).unify, "shop", "item", mode)
        return collect_sorted(
            shop["bronze"].table("shop", "item").read(), "_source", "id"
        )

    for schema in ("north", "other"):
        space.land(
            change(1, "a", INSERT, 0),
            change(2, "b", INSERT, 0),
            folder=f"raw/{schema}/item",
        )
    assert unify_and_collect() == [("raw.north", 1), ("raw.north", 2)]

    space.land(
        change(1, "a", INSERT, 0), change(2, "b", INSERT, 0), folder="raw/south/item"
    )
    space.land(change(1, "a", DELETE, 1), folder="raw/north/item")
    assert unify_and_collect() == [("raw.north", 2), ("raw.south", 1), ("raw.south", 2)]

    space.land(change(3, "c", INSERT, 0), folder="raw/south/item", mode="overwrite")
    assert unify_and_collect() == [("raw.north", 2), ("raw.south", 3)]

    report_df = shop["bronze"].report("unified_shop_item").read()
    assert collect_sorted(report_df, "nome_schema", "qtd_raw", "qtd_bronze") == [
        ("north", 1, 1),
        ("south", 1, 1),
    ]
    stage_paths = Path(shop["bronze"].stage_folder("shop", "item")).glob("*")
    assert all(Table(space.spark, str(path)).is_blank() for path in stage_paths)


@pytest.mark.parametrize(
    ("table", "mode"),
    [("item", "sideways"), ("loose", "staged"), ("unlanded", "direct")],
)
def test_rejects_unknown_mode_or_table_without_primary_key(shop, table, mode):
    with pytest.raises(ConfigurationError):
        Unification(**shop).unify("shop", table, mode)


def test_shared_feed_is_split_once_and_merges_prune_partitions_by_tenant(space):
    def build_tenant_tables(feed):
        return {name: RawTable(feed.for_tenant("name", name)) for name in "ab"}

    unified_table = UnifiedTable(
        Replica(space.keyed(), ["_source", "id"]), space.checkpoint
    )
    initial_tables = build_tenant_tables(
        space.land(change(1, "a", INSERT, 0), change(1, "b", INSERT, 0))
    )
    tenant_source = (
        TenantSplitter(f"{space.root}/split").own_files(initial_tables["a"]).source
    )
    assert "PartitionFilters: [isnotnull(name" in get_query_plan(tenant_source.read())
    unified_table.merge_directly(initial_tables)
    space.keyed().merge(
        space.frame("_source string, id bigint", ("c", 1)),
        Merge("update_insert", ["_source", "id"]),
    )

    with patch.object(tables, "merge_images", wraps=tables.merge_images) as merge_spy:
        unified_table.merge_directly(
            build_tenant_tables(space.land(change(2, "a", INSERT, 0), mode="overwrite"))
        )
    assert collect_sorted(space.keyed().read(), "_source", "id") == [("a", 2), ("c", 1)]
    assert sorted(call.args[2].kind for call in merge_spy.call_args_list) == [
        "delete",
        "delete",
        "delete_update_insert",
    ]
    assert all(
        "PartitionFilters: [(coalesce(_partition" in get_query_plan(call.args[0])
        for call in merge_spy.call_args_list
    )
