from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException

from instep import Replication, Source
from instep.functions.changes import DELETE, INSERT, POSTIMAGE
from tests.support import change, collect_sorted


def test_replicate_schema_uses_dictionary_keys_and_reports_every_table(space, shop):
    space.land(
        change(1, "a", INSERT, 0),
        change(2, "b", POSTIMAGE, 4, flag=None),
        folder="raw/north/item",
    )
    snapshot_schema = "id int, name string, _deleted boolean"
    space.land(
        (1, "a", False),
        (2, "b", True),
        folder="raw/north/code",
        columns=snapshot_schema,
    )
    space.land(change(1, "a", INSERT, 0), folder="raw/north/loose")
    for _ in range(2):
        report_df = Replication(**shop).replicate_schema("north")
        assert collect_sorted(
            report_df,
            "nome_table",
            "qtd_raw",
            "qtd_bronze",
            "replicated",
            "last_version",
            "problem",
        ) == [
            ("code", 1, 1, True, None, None),
            ("item", 1, 2, True, 4, None),
            ("loose", 0, 0, False, None, "no_key"),
            ("unlanded", 0, 0, False, None, "no_data"),
        ]
    assert shop["bronze"].table("north", "code").read().columns[:3] == [
        "name_cloud",
        "name",
        "id",
    ]


def test_new_load_marker_triggers_table_repair(space, shop):
    space.land(change(1, "old", INSERT, 0), folder="raw/north/item")
    Replication(**shop).replicate_schema("north")
    space.land(change(2, "new", INSERT, 0), folder="raw/north/item", mode="overwrite")
    Path(space.root, "raw/north/item/_load").write_text("second\n")
    Replication(**shop).replicate_schema("north")
    assert collect_sorted(
        shop["bronze"].table("north", "item").read(), "id", "name"
    ) == [(2, "new")]


def test_table_failure_raises_in_schema_run_but_is_only_reported_in_catalog_run(
    space, shop
):
    space.land(change(1, None, INSERT, 0), folder="raw/north/code")
    space.land(change(1, "a", INSERT, 0), folder="raw/south/item")
    report_df = (
        Replication(**shop)
        .replicate_catalog()
        .filter("problem IS DISTINCT FROM 'no_data'")
    )
    expected = [("north", 0, "failed: SparkRuntimeException"), ("south", 1, None)]
    assert collect_sorted(report_df, "nome_schema", "qtd_bronze", "problem") == expected
    with pytest.raises(SparkRuntimeException, match="null in its key"):
        Replication(**shop).replicate_schema("north")


def test_replicates_with_row_counts_disabled(space, shop):
    space.land(change(1, "a", INSERT, 0), folder="raw/south/item")
    report_df = Replication(**shop, count_rows=False).replicate_schema("south")
    assert collect_sorted(report_df, "qtd_raw", "qtd_bronze", "replicated") == [
        (None, None, True)
    ]
    assert shop["bronze"].table("south", "item").read().count() == 1


def test_row_counts_update_incrementally_without_rescanning_source(space, shop):
    def replicate_and_collect_metrics():
        report_df = Replication(**shop).replicate_schema("south")
        return collect_sorted(
            report_df, "qtd_raw", "qtd_bronze", "last_version", "changed_keys"
        )

    space.land(
        *[change(key, "a", INSERT, 0) for key in range(4)], folder="raw/south/item"
    )
    with patch.object(Source, "read", side_effect=AssertionError):
        assert replicate_and_collect_metrics() + replicate_and_collect_metrics() == [
            (4, 4, 0, 4),
            (4, 4, 0, 0),
        ]
        space.land(
            change(0, "a", DELETE, 1),
            change(1, "b", POSTIMAGE, 2, flag=None),
            folder="raw/south/item",
        )
        assert replicate_and_collect_metrics() == [(2, 3, 2, 2)]
