"""Test the CLI using the job files in ``examples``."""

from pathlib import Path

import pytest

from instep import ConfigurationError
from instep.bookkeeping.jobs import discover_jobs
from instep.cli import main
from instep.functions.changes import DELETE, INSERT, POSTIMAGE
from tests.bookkeeping.odd_books import write_edge_case_tables
from tests.support import (
    DICTIONARY_SCHEMA,
    FEED_SCHEMA,
    LISTING_SCHEMA,
    TAGS_SCHEMA,
    change,
    collect_sorted,
)

EXAMPLES = sorted(map(str, Path(__file__).parents[1].glob("examples/*.toml")))
PERSON_FEED_SCHEMA = FEED_SCHEMA.replace("id bigint, name", "person_id bigint, surname")
INVOICE_FEED_SCHEMA = FEED_SCHEMA.replace(
    "id bigint, name string", "invoice_id bigint, person_id bigint"
)


@pytest.fixture
def bronze_options(space):
    tables = ("invoice", "person")
    dictionary_rows = [
        ("ledger", "dbo", name, f"{name}_id", 1, "bigint", "PK", None, "NULL")
        for name in tables
    ]
    space.land(*dictionary_rows, folder="dictionary", columns=DICTIONARY_SCHEMA)
    space.land(
        *[("ledger_dbo", name) for name in tables],
        folder="listing",
        columns=LISTING_SCHEMA,
    )
    space.land(("ledger_dbo", "product", "ledger"), folder="tags", columns=TAGS_SCHEMA)
    space.land(
        change(7, "Ash", INSERT, 0),
        folder="raw/ledger_dbo/person",
        columns=PERSON_FEED_SCHEMA,
    )
    invoices = change(1, 7, INSERT, 0), change(2, 8, INSERT, 0), change(3, 7, INSERT, 0)
    space.land(*invoices, folder="raw/ledger_dbo/invoice", columns=INVOICE_FEED_SCHEMA)
    path_options = ("raw", "bronze", "checkpoints", "listing", "tags", "dictionary")
    return [f"--{name}={space.root}/{name}" for name in path_options]


def test_example_jobs_propagate_changes_from_raw_to_gold(space, bronze_options):
    def run_pipeline():
        assert main(["replicate", *bronze_options]) == 0
        assert main(["run", *EXAMPLES, "--set", f"lake={space.root}"]) == 0
        return collect_sorted(
            space.keyed("silver/invoice").read(), "invoice_id", "surname"
        )

    assert run_pipeline() == [(1, "Ash"), (3, "Ash")]
    assert collect_sorted(
        space.keyed("silver/invoice_pending").read(), "invoice_id"
    ) == [(2,)]

    persons = change(7, "Elm", POSTIMAGE, 1), change(8, "Oak", INSERT, 1)
    space.land(*persons, folder="raw/ledger_dbo/person", columns=PERSON_FEED_SCHEMA)
    space.land(
        change(3, 7, DELETE, 1),
        folder="raw/ledger_dbo/invoice",
        columns=INVOICE_FEED_SCHEMA,
    )
    assert run_pipeline() == [(1, "Elm"), (2, "Oak")]
    assert space.keyed("silver/invoice_pending").read().count() == 0
    versions_df = (
        space.keyed("gold/invoice")
        .read()
        .selectExpr("invoice_id", "surname", "__END_AT IS NULL")
    )
    assert collect_sorted(versions_df) == [
        (1, "Ash", False),
        (1, "Elm", True),
        (2, "Oak", True),
        (3, "Ash", False),
    ]


def test_reports_are_collected_once_per_timestamp(space, bronze_options):
    main(["unify", *bronze_options, "--product=ledger", "--table=invoice"])
    for day in ("2999-01-01", "2999-01-01", "2999-01-02"):
        main(
            [
                "collect-reports",
                f"area={space.root}/bronze",
                f"--history={space.table().path}",
                f"--at={day}",
            ]
        )
    history_df = space.spark.read.parquet(space.table().path)
    assert (
        collect_sorted(history_df, "nome_catalog", "nome_table", "qtd_bronze")
        == [("area", "invoice", 3)] * 2
    )


def test_replica_is_repaired_from_snapshot(space, bronze_options):
    main(["replicate", *bronze_options, "--schema=ledger_dbo"])
    persons = space.keyed("bronze/ledger_dbo/person")
    snapshot = space.land(
        (7, "Ash", 1),
        (8, "Oak", 0),
        columns="person_id bigint, surname string, gone tinyint",
    )
    main(["repair", persons.path, snapshot.path, "--deleted-column=gone"])
    assert collect_sorted(persons.read(), "person_id", "surname") == [(8, "Oak")]


def test_new_table_is_discovered_without_listing_and_reported_in_catalog_tables(
    space, bronze_options
):
    options = [
        option for option in bronze_options if not option.startswith("--listing")
    ]
    space.spark.sql(f"CREATE SCHEMA cli_audit LOCATION '{space.root}/audit'")
    report_options = [
        "--report-schema=cli_audit",
        f"--history={space.root}/history",
        "--history-table=cli_audit.history",
    ]
    main(["replicate", *options, *report_options])
    space.land(
        ("ledger", "dbo", "item", "id", 1, "int", "PK", None, None),
        folder="dictionary",
        columns=DICTIONARY_SCHEMA,
    )
    for table in ("item", "connector_log"):
        space.land(change(1, "a", INSERT, 0), folder=f"raw/ledger_dbo/{table}")
    main(["replicate", *options, *report_options])
    history = collect_sorted(
        space.spark.table("cli_audit.history"),
        "run_no",
        "nome_table",
        "qtd_bronze",
        "changed_keys",
    )
    assert history[2:] == [(2, "invoice", 3, 0), (2, "item", 1, 1), (2, "person", 1, 0)]
    assert history[:2] == [(1, "invoice", 3, 3), (1, "person", 1, 1)]
    assert space.spark.table("cli_audit.catalog_raw").count() == 3


def test_all_bookkeeping_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert dict(listed_jobs).keys() == discover_jobs().keys()


def test_runs_bookkeeping_job_by_name(space, tmp_path):
    main(
        [
            "bookkeeping",
            "dictionary_keys",
            f"--data={write_edge_case_tables(tmp_path, seed=1)}",
            f"--save={space.root}/keys",
        ]
    )
    assert (
        space.spark.read.parquet(f"{space.root}/keys")
        .filter("table_name = 'installment'")
        .count()
        == 2
    )


@pytest.mark.parametrize(
    ("right", "wrong"),
    [
        ("silver_stream", "bronze_stream"),
        ("update_insert", "upsert"),
        ("checkpoint =", "chekpoint ="),
        ("${lake}", "${sea}"),
    ],
)
def test_invalid_job_file_fails_before_any_job_starts(space, tmp_path, right, wrong):
    (tmp_path / "wrong.toml").write_text(
        Path(EXAMPLES[0]).read_text().replace(right, wrong)
    )
    with pytest.raises(ConfigurationError):
        main(
            [
                "run",
                EXAMPLES[0],
                f"{tmp_path}/wrong.toml",
                "--set",
                f"lake={space.root}",
            ]
        )
    assert not (tmp_path / "silver").exists()
