"""Tests for jobs that write to catalog tables using Spark's native MERGE INTO."""

import os
import random
import shutil
import subprocess
import uuid
from functools import partial
from pathlib import Path

import pyspark
import pytest

from instep import (
    Catalog,
    Declaration,
    DimensionStream,
    ImageStage,
    ImageStream,
    LookupStep,
    Merge,
    MissingTable,
    NamedTable,
    RawCatalog,
    RawTable,
    Replica,
    Replication,
    StagedJoin,
    Versioning,
)
from instep.cli import main
from instep.functions.changes import DELETE, INSERT, POSTIMAGE, is_hard_or_soft_delete
from instep.operators.merge import MERGE_KINDS, merge
from instep.plans.configuration import load_job
from instep.plans.unification import MODES
from tests.support import (
    DICTIONARY_SCHEMA,
    FEED_SCHEMA,
    LISTING_SCHEMA,
    TAGS_SCHEMA,
    SimulatedCrash,
    change,
    class_folder,
    history,
    in_parts,
    random_feed,
    collect_sorted,
)

pytestmark = pytest.mark.skipif(
    not shutil.which("javac"), reason="the stand-in catalog needs a Java compiler"
)

ID, ROWS = ["id"], "id bigint, name string"


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    classpath = Path(os.environ.get("SPARK_HOME") or pyspark.__path__[0], "jars", "*")
    java_source = Path(__file__).with_name("MemoryCatalog.java")
    subprocess.run(
        [
            "javac",
            "-proc:none",
            "-cp",
            classpath,
            "-d",
            class_folder(tmp_path_factory),
            java_source,
        ],
        check=True,
    )
    spark.conf.set("spark.sql.catalog.memory", "MemoryCatalog")
    return "memory"


@pytest.fixture
def schema(spark, catalog):
    name = f"{catalog}.s{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name}")
    return name


def load_table(name, df):
    table = NamedTable(df.sparkSession, name, ID).ensure(Declaration(df.schema))
    return table.merge(df, Merge("update_insert", ID))


@pytest.mark.parametrize("kind", MERGE_KINDS)
def test_merge_into_matches_merge_operator(space, schema, kind):
    rng = random.Random(kind)
    target_rows, source_rows = (
        [(key, *rng.choices([0, 1, 2, None], k=2)) for key in rng.sample(range(90), 60)]
        for _ in range(2)
    )
    target_df = space.frame("id int, n int, m int", *target_rows)
    source_df = space.frame("no bigint, n bigint, m int", *source_rows)
    assignments = {
        "id": "s.no",
        "n": "s.n + zeroifnull(t.n)",
        "new note": "'{' || s.m || '}'",
    }
    conditions = {
        "delete_if": "s.m = t.m",
        "update_if": "s.m >= t.n",
        "insert_if": "s.m > 0",
    }
    if MERGE_KINDS[kind].insert:
        assignments["n"] = "s.n"
    spec = Merge(kind, {"id": "no"}, assignments, skip_unchanged=True, **conditions)
    assert collect_sorted(
        load_table(f"{schema}.t", target_df).merge(source_df, spec).read()
    ) == collect_sorted(merge(target_df, source_df, spec, ID))


def test_delete_allows_multiple_source_rows_per_target_row(space, schema):
    table = load_table(f"{schema}.t", space.frame(ROWS, (1, "a"), (2, "b")))
    table.merge(
        space.frame(ROWS, (1, "x"), (1, "y"), (2, None)),
        Merge("delete", ID, delete_if="s.name > ''"),
    )
    assert collect_sorted(table.read()) == [(2, "b")]


def test_full_sync_deletes_unmatched_rows_only_within_scope(space, schema):
    table = load_table(f"{schema}.t", space.frame(ROWS, (1, "a"), (2, "a"), (3, "b")))
    table.merge(
        space.frame(ROWS, (1, "a")), Merge("full_sync", ID), within="t.name = 'a'"
    )
    assert collect_sorted(table.read(), "id") == [(1,), (3,)]


def test_ensure_raises_for_missing_table_without_declaration(spark, schema):
    with pytest.raises(MissingTable):
        NamedTable(spark, f"{schema}.t").ensure(None)


def test_replica_handles_changes_schema_evolution_and_reload(space, schema):
    replica = Replica(NamedTable(space.spark, f"{schema}.t"), ID)
    replica.follow(
        RawTable(space.land(*[change(key, "a", INSERT, 0) for key in (1, 2, 3)])),
        space.checkpoint,
    )
    new_changes = (*change(1, "b", POSTIMAGE, 1), 5), (*change(2, "a", DELETE, 1), 6)
    replica.follow(
        RawTable(space.land(*new_changes, columns=f"{FEED_SCHEMA}, extra int")),
        space.checkpoint,
    )
    assert collect_sorted(replica.table.read(), "id", "name", "extra") == [
        (1, "b", 5),
        (3, "a", None),
    ]
    replica.follow(
        RawTable(space.land(change(3, "c", INSERT, 0), folder="again"), load="again"),
        space.checkpoint,
    )
    assert collect_sorted(replica.table.read(), "id", "name") == [(3, "c")]


@pytest.mark.parametrize("mode", MODES)
def test_unifies_tenants_into_partitioned_table_in_new_schema(space, catalog, mode):
    tenants = ["north", "o'hare"]
    for tenant in tenants:
        space.land(change(1, tenant, INSERT, 0), folder=f"raw/{tenant}/item")
    space.land(
        *[(tenant, "item") for tenant in tenants],
        folder="listing",
        columns=LISTING_SCHEMA,
    )
    space.land(
        *[(tenant, "product", "shop") for tenant in tenants],
        folder="tags",
        columns=TAGS_SCHEMA,
    )
    space.land(
        ("shop", "dbo", "item", "id", 1, "text", "PK", None, "NULL"),
        folder="dictionary",
        columns=DICTIONARY_SCHEMA,
    )
    path_args = [
        f"--{name}={space.root}/{name}"
        for name in "raw bronze checkpoints listing tags dictionary".split()
    ]
    catalog_args = [
        f"--bronze-catalog={catalog}",
        "--table-property=feed=on",
        f"--schema={mode}",
    ]
    command = [
        "unify",
        *path_args,
        *catalog_args,
        "--product=shop",
        "--table=item",
        f"--mode={mode}",
    ]
    main(command)
    space.land(change(1, "moved", POSTIMAGE, 1), folder="raw/o'hare/item")
    main(command)

    name = f"{catalog}.{mode}.item"
    assert collect_sorted(space.spark.table(name), "_source", "name") == [
        ("raw.north", "north"),
        ("raw.o'hare", "moved"),
    ]
    properties = dict(space.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    assert properties == {"feed": "on", "partition": "_source", "identity": "id_cloud"}


def test_replicates_raw_catalog_tables_and_detects_reload_from_table_property(space):
    spark = space.spark
    schema_name = f"s{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {schema_name} LOCATION '{space.root}/raw'")
    listing_df = space.frame(
        LISTING_SCHEMA, (schema_name, "item"), (schema_name, "absent")
    )
    tags_df = space.frame(TAGS_SCHEMA, (schema_name, "product", "shop"))
    dictionary_df = space.frame(
        DICTIONARY_SCHEMA, ("shop", "dbo", "item", "id", 1, "int", "PK", None, None)
    )
    bronze = Catalog(spark, f"{space.root}/bronze")
    job = Replication(
        RawCatalog.in_catalog("spark_catalog", listing_df, tags_df, {}),
        bronze,
        dictionary_df,
        space.checkpoint,
    )
    for load_id, keys in {"first": [1, 2], "second": [2, 3]}.items():
        changes_df = space.frame(
            FEED_SCHEMA, *[change(key, load_id, INSERT, 0) for key in keys]
        )
        changes_df.write.saveAsTable(f"{schema_name}.item", mode="overwrite")
        spark.sql(
            f"ALTER TABLE {schema_name}.item SET TBLPROPERTIES (load = '{load_id}')"
        )
        report_df = job.replicate_schema(schema_name)
        assert collect_sorted(report_df, "nome_table", "qtd_raw", "problem") == [
            ("absent", 0, "no_data"),
            ("item", 2, None),
        ]
        assert collect_sorted(
            bronze.table(schema_name, "item").read(), "id", "name"
        ) == [(key, load_id) for key in keys]


def test_job_config_accepts_catalog_names_for_target_and_lookup_tables(
    space, schema, tmp_path
):
    space.land(change(1, "a", INSERT, 0))
    load_table(f"{schema}.labels", space.frame("id bigint, label string", (1, "Apple")))
    (tmp_path / "job.toml").write_text("""
        job = "silver_stream"
        source = "${root}/feed"
        checkpoint = "${root}/checkpoint"
        keys = ["id"]
        target = { table = "${schema}.t" }
        declared = { columns = "id int, label string" }
        merge = { kind = "update_insert", on = ["id"] }
        [enrich]
        view = "changes"
        query = "SELECT id, label FROM changes JOIN labels USING (id)"
        tables = { labels = { table = "${schema}.labels" } }
    """)
    target = load_job(
        space.spark, tmp_path / "job.toml", {"root": space.root, "schema": schema}
    ).run()
    assert collect_sorted(target.read()) == [(1, "Apple")]


def test_dimension_handles_out_of_order_changes_and_batch_replays(space, schema):
    class CrashAfterMergeTable(NamedTable):
        def merge(self, source, spec):
            super().merge(source, spec)
            raise SimulatedCrash

    changes = random_feed(3)
    versioning = Versioning(ID, ["name"], delete_if=is_hard_or_soft_delete())
    for batch in in_parts(changes):
        build_job = partial(
            DimensionStream,
            source=space.land(*batch),
            checkpoint=space.checkpoint,
            rule=versioning,
            surrogate="sk",
        )
        with pytest.raises(SimulatedCrash):
            build_job(dimension=CrashAfterMergeTable(space.spark, f"{schema}.t")).run()
        dimension = build_job(dimension=NamedTable(space.spark, f"{schema}.t")).run()
    assert collect_sorted(dimension.read().drop("sk")) == history(changes)


def test_delete_arriving_before_insert_in_empty_dimension_closes_version(space, schema):
    changes = [change(1, "a", DELETE, 2), change(1, "a", INSERT, 1)]
    dimension = NamedTable(space.spark, f"{schema}.t")
    versioning = Versioning(ID, ["name"])
    for event in changes:
        DimensionStream(
            source=space.land(event),
            checkpoint=space.checkpoint,
            dimension=dimension,
            rule=versioning,
        ).run()
    assert collect_sorted(dimension.read()) == history(changes)


def test_replica_falls_back_to_snapshot_when_change_feed_is_unavailable(
    space, catalog, schema
):
    load_table(
        f"{schema}.item",
        space.frame(f"{ROWS}, _deleted boolean", (1, "a", False), (2, "b", True)),
    )
    raw_table = RawCatalog.in_catalog(
        catalog, feed_options={"readChangeFeed": "true"}
    ).locate(schema.split(".")[1], "item")
    replica = Replica(space.keyed(), ID)
    assert replica.catch_up(raw_table, space.checkpoint).recovery == "missing_feed"
    assert collect_sorted(replica.table.read(), "id", "name") == [(1, "a")]


def test_image_stages_are_named_after_their_target(space, schema):
    ImageStream(
        source=space.land(change(1, "a", DELETE, 1)),
        checkpoint=space.checkpoint,
        keys=ID,
        target=NamedTable(space.spark, f"{schema}.`my items`"),
        postimage=ImageStage(
            Declaration(ROWS), Merge("update_insert", ID, ["id", "name"])
        ),
    ).run()
    assert collect_sorted(space.spark.table(f"{schema}.`my items_postimage`")) == [
        (1, "a")
    ]


def test_staged_join_loses_no_rows_on_concurrent_parent_insert(space, schema):
    stage = load_table(
        f"{schema}.stage", space.frame("id bigint, parent bigint", (1, 7), (2, 8))
    )
    parents = load_table(f"{schema}.parents", space.frame(ROWS, (7, "early")))

    class InsertParentAfterMergeTable(NamedTable):
        def merge(self, source, spec, **options):
            super().merge(source, spec, **options)
            parents.merge(space.frame(ROWS, (8, "late")), Merge("update_insert", ID))

    job = StagedJoin(
        stage=stage,
        target=InsertParentAfterMergeTable(space.spark, f"{schema}.t"),
        declared=Declaration(ROWS),
        join=LookupStep(
            parents,
            ["id AS parent", "name", "NULL AS untyped"],
            ["parent"],
            ID,
            "inner",
        ),
        merge=Merge("update_insert", ID, ["id", "name"]),
        flag=None,
    )
    assert (collect_sorted(job.run().read()), collect_sorted(stage.read())) == (
        [(1, "early")],
        [(2, 8)],
    )
    assert (collect_sorted(job.run().read()), collect_sorted(stage.read())) == (
        [(1, "early"), (2, "late")],
        [],
    )
