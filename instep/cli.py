"""Command-line interface with one subcommand per job type."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime
from itertools import groupby

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from instep.bookkeeping.jobs import discover_jobs, takes_output_dir
from instep.functions.times import utc_now
from instep.operators.dictionary import CONNECTOR_TABLES
from instep.plans.audit_trail import read_catalog_reports, collect_reports
from instep.plans.configuration import load_job
from instep.plans.parallel import PARALLEL_JOBS
from instep.plans.replication import FAILED, Replication
from instep.plans.unification import MODES, STAGED, Unification
from instep.session import build_session
from instep.sources.catalogs import Catalog, NamedCatalog, RawCatalog
from instep.sources.plain import PlainTable
from instep.sources.tables import KeyedTable
from instep.streaming.replica import Connector, Replica


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("instep").setLevel(logging.INFO)
    if args.command is _list_jobs:
        return _list_jobs()
    return args.command(build_session(cores=args.local), args) or 0


def _build_connector(given: argparse.Namespace) -> Connector:
    return Connector(given.deleted_column, given.synced_column)


def _build_raw_catalog(spark: SparkSession, given: argparse.Namespace) -> RawCatalog:
    listing_df, tags_df = (
        spark.read.parquet(path) if path else None
        for path in (given.listing, given.tags)
    )
    if given.raw_catalog:
        return RawCatalog.in_catalog(
            given.raw_catalog, listing_df, tags_df, dict(given.feed_option)
        )
    return RawCatalog.in_folder(given.raw_name, given.raw, listing_df, tags_df)


def _build_bronze_catalog(spark: SparkSession, given: argparse.Namespace) -> Catalog:
    if given.bronze_catalog:
        catalog_args = (
            given.bronze_catalog,
            given.table_format,
            dict(given.table_property),
        )
        return NamedCatalog(
            spark, given.bronze, *catalog_args, report_schema=given.report_schema
        )
    return Catalog(spark, given.bronze, report_schema=given.report_schema)


def _build_bronze_settings(spark: SparkSession, given: argparse.Namespace) -> dict:
    return {
        "raw": _build_raw_catalog(spark, given),
        "bronze": _build_bronze_catalog(spark, given),
        "dictionary": spark.read.parquet(given.dictionary),
        "checkpoints": given.checkpoints,
        "dictionary_schema": given.dictionary_schema,
        "connector": _build_connector(given),
        "jobs": given.jobs,
    }


def _build_history_table(
    spark: SparkSession, given: argparse.Namespace
) -> PlainTable | None:
    return given.history and PlainTable(spark, given.history, given.history_table)


def _replicate(spark: SparkSession, given: argparse.Namespace) -> int:
    """Replicate the tables in one schema or all schemas. Exits with 1 if any table failed."""
    settings = {
        "ignore": given.ignore,
        "count_rows": not given.no_counts,
        "history": _build_history_table(spark, given),
    }
    job = Replication(**_build_bronze_settings(spark, given), **settings)
    report_df = (
        job.replicate_schema(given.schema, given.database)
        if given.schema
        else job.replicate_catalog()
    )
    report_df.groupBy("replicated", "problem").count().show(truncate=False)
    return 0 if report_df.filter(F.col("problem").startswith(FAILED)).isEmpty() else 1


def _unify(spark: SparkSession, given: argparse.Namespace) -> None:
    """Unify one table across the tenant schemas of a product."""
    Unification(**_build_bronze_settings(spark, given)).unify(
        given.product, given.table, given.mode, given.schema
    )


def _run(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run the silver and gold jobs defined in TOML files, in order. All are validated before the first starts."""
    for path in given.files:
        load_job(spark, path, dict(given.set))
    # Reload each job just before it runs, since an earlier job may create its source table or evolve its schema.
    for path in given.files:
        load_job(spark, path, dict(given.set)).run()


def _collect(spark: SparkSession, given: argparse.Namespace) -> None:
    """Append the current row-count reports of the given catalogs to the history table."""
    catalogs = {name: Catalog(spark, root) for name, root in given.catalogs}
    collect_reports(
        read_catalog_reports(catalogs),
        list(catalogs),
        given.at or utc_now(),
        _build_history_table(spark, given),
    )


def _repair(spark: SparkSession, given: argparse.Namespace) -> None:
    """Repair replica rows that differ from a snapshot of the raw table."""
    table = KeyedTable(spark, given.table)
    Replica(table, table.keys, connector=_build_connector(given)).repair(
        spark.read.parquet(given.snapshot)
    )


def _bookkeeping(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a bookkeeping job and show the first rows of its result, or save the full result."""
    job = discover_jobs()[given.job]
    result_df = (
        job(spark, given.data, given.out)
        if takes_output_dir(job)
        else job(spark, given.data)
    )
    if given.save:
        result_df.write.parquet(given.save)
    else:
        result_df.show()


def _list_jobs() -> int:
    """List the bookkeeping jobs and their descriptions."""
    for module, jobs in groupby(discover_jobs().values(), lambda job: job.__module__):
        print(module)
        for job in jobs:
            print(f"  {job.__name__:<30}{job.__doc__.splitlines()[0]}")
    return 0


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, option: str, help_text: str
) -> None:
    parser.add_argument(
        option,
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_connector_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--deleted-column",
        default=Connector.deleted,
        help="the connector's soft-delete flag",
    )
    parser.add_argument(
        "--synced-column", default=Connector.synced, help="the connector's write time"
    )


def _add_history_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--history",
        required=required,
        help="folder of the table that reports are appended to",
    )
    parser.add_argument(
        "--history-table", help="qualified name to register that table under"
    )


def _add_bronze_options(parser: argparse.ArgumentParser) -> None:
    raw_group = parser.add_mutually_exclusive_group(required=True)
    raw_group.add_argument(
        "--raw", help="folder of the raw catalog, laid out as SCHEMA/TABLE"
    )
    raw_group.add_argument(
        "--raw-catalog", help="Spark catalog that holds the raw tables"
    )
    parser.add_argument(
        "--raw-name", default="raw", help="name of a raw folder in _source"
    )
    _add_key_value_option(
        parser,
        "--feed-option",
        "reader option that makes a catalog's table deliver its changes",
    )
    parser.add_argument("--bronze", required=True, help="folder of the bronze catalog")
    parser.add_argument(
        "--bronze-catalog",
        help="Spark catalog to keep the replicas in, instead of that folder",
    )
    parser.add_argument(
        "--table-format", help="format of new tables there (default: the catalog's own)"
    )
    _add_key_value_option(parser, "--table-property", "property of new tables there")
    parser.add_argument(
        "--checkpoints", required=True, help="folder for the streams' checkpoints"
    )
    parser.add_argument(
        "--listing",
        help="Parquet listing of the raw tables (default: those that are there)",
    )
    parser.add_argument("--tags", help="Parquet table of schema tags")
    parser.add_argument(
        "--report-schema", help="schema of Spark's catalog to register the reports in"
    )
    parser.add_argument("--dictionary", required=True, help="Parquet data dictionary")
    parser.add_argument(
        "--dictionary-schema",
        default="dbo",
        help="schema under which it describes the tables",
    )
    parser.add_argument(
        "--jobs", type=int, default=PARALLEL_JOBS, help="streams to run at once"
    )
    _add_connector_options(parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="instep", description="Keep layered tables in step with their sources."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not on a cluster",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_subcommand(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    replicate = add_subcommand("replicate", _replicate)
    _add_bronze_options(replicate)
    replicate.add_argument("--schema", help="replicate only this schema")
    replicate.add_argument(
        "--database", help="its database in the dictionary (default: its product tag)"
    )
    replicate.add_argument(
        "--ignore", nargs="*", default=CONNECTOR_TABLES, help="tables to leave out"
    )
    replicate.add_argument(
        "--no-counts",
        action="store_true",
        help="leave the row counts out of the report",
    )
    _add_history_options(replicate, required=False)

    unify = add_subcommand("unify", _unify)
    _add_bronze_options(unify)
    unify.add_argument(
        "--product", required=True, help="product tag of the tenant schemas"
    )
    unify.add_argument("--table", required=True, help="table to unify")
    unify.add_argument(
        "--mode",
        choices=MODES,
        default=STAGED,
        help="one merge for all sources, or one for each",
    )
    unify.add_argument(
        "--schema", help="bronze schema of the unified table (default: the product)"
    )

    run = add_subcommand("run", _run)
    run.add_argument("files", nargs="+", metavar="FILE")
    _add_key_value_option(run, "--set", "set a variable")

    collect = add_subcommand("collect-reports", _collect)
    collect.add_argument("catalogs", nargs="+", type=_pair, metavar="NAME=FOLDER")
    _add_history_options(collect, required=True)
    collect.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="collection time in UTC (default: now)",
    )

    repair = add_subcommand("repair", _repair)
    repair.add_argument("table", help="folder of the replica")
    repair.add_argument("snapshot", help="Parquet snapshot of the raw table")
    _add_connector_options(repair)

    add_subcommand("jobs", _list_jobs)
    bookkeeping = add_subcommand("bookkeeping", _bookkeeping)
    bookkeeping.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="JOB",
        help="as the jobs command lists it",
    )
    bookkeeping.add_argument(
        "--data", required=True, help="folder of the landed tables"
    )
    bookkeeping.add_argument(
        "--out", help="folder for the tables and checkpoints of a job that keeps any"
    )
    bookkeeping.add_argument(
        "--save", help="new folder to write the result to, as Parquet"
    )
    return parser
