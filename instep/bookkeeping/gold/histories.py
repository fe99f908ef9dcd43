"""SCD Type 2 history tables and temporal joins against them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.bookkeeping.books import (
    APRIL,
    KEYS,
    LEDGER_SCHEMA,
    MARCH,
    MAY,
    Books,
    tenant_source_column,
)
from instep.bookkeeping.bronze.timetravel import build_invoice_snapshot_feed
from instep.functions.changes import COMMIT_TIMESTAMP, SOURCE, is_hard_or_soft_delete
from instep.functions.times import moment
from instep.operators.history import (
    END,
    START_AT,
    Versioning,
    build_numbered_versions,
    overlap_join,
    build_tracked_versions,
    build_versions,
    with_version_as_of,
)
from instep.plans.backfill import split_into_periods
from instep.plans.layers import Layers
from instep.plans.members import InferredMemberDimension
from instep.sources.catalogs import RawTable
from instep.streaming.dimensions import DimensionStream

INVOICE = KEYS["invoice"]
PERSON = KEYS["person"]
UNIT = KEYS["unit"]


def gold_scd2_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain the person dimension, with surrogate keys, from the commits after the initial load."""
    books = Books(spark, data_dir, out)
    job = DimensionStream(
        source=books.source("person_feed").from_version(1),
        checkpoint=books.checkpoint("person_dimension"),
        dimension=books.keyed("gold/person_dimension"),
        rule=Versioning(PERSON, ["unit_guid", "surname", "given_name"]),
        columns=(
            "sk bigint, person_id bigint, unit_guid string, surname string, given_name string, "
            "__START_AT timestamp_ntz, __END_AT timestamp_ntz"
        ),
        surrogate="sk",
    )
    return job.run().read()


def scd2_late_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain invoice history by application update time, so late-arriving changes are ordered correctly."""
    books = Books(spark, data_dir, out)
    # Deletes do not change ``updated_at``, so they take effect at the commit timestamp.
    effective_at = F.coalesce(
        F.when(~is_hard_or_soft_delete(), F.col("updated_at")), COMMIT_TIMESTAMP
    )
    job = DimensionStream(
        source=books.source("invoice_feed"),
        checkpoint=books.checkpoint("invoice_history"),
        dimension=books.keyed("gold/invoice_history"),
        rule=Versioning(
            INVOICE,
            ["person_id", "status", "amount"],
            sequence_by=effective_at,
            delete_if=is_hard_or_soft_delete(),
        ),
    )
    return job.run().read()


def scd2_from_snapshots(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain invoice history from full snapshots, for a source without a change feed."""
    books = Books(spark, data_dir, out)
    job = DimensionStream(
        source=build_invoice_snapshot_feed(books),
        checkpoint=books.checkpoint("invoice_snapshot_history"),
        dimension=books.keyed("gold/invoice_snapshot_history"),
        rule=Versioning(INVOICE),
    )
    return job.run().read()


def scd2_tracked_columns(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build a person dimension that tracks surname and unit history but keeps only the latest email address."""
    books = Books(spark, data_dir, out)
    versioning = Versioning(
        PERSON, ["surname", "unit_guid", "email"], delete_if=is_hard_or_soft_delete()
    )
    return books.write(
        "gold/person_moves",
        build_tracked_versions(
            books.feed("person"), versioning, ["surname", "unit_guid"]
        ),
    )


def scd2_unified(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build voucher history with version numbers for all tenants in a single batch."""
    books = Books(spark, data_dir, out)
    versioning = Versioning(
        [SOURCE, "voucher_id"],
        ["account_code", "amount"],
        delete_if=is_hard_or_soft_delete(),
    )
    history = build_numbered_versions(
        books.feed("voucher").withColumn(SOURCE, tenant_source_column()), versioning
    )
    output_columns = [
        *versioning.keys,
        "version_no",
        *versioning.values,
        START_AT,
        END,
        "is_current",
    ]
    return books.write("gold/voucher_history", history.select(output_columns))


def scd2_temporal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join person and unit histories to get each person's surname and unit title for every validity interval."""
    books = Books(spark, data_dir)
    persons = build_versions(
        books.feed("person"),
        Versioning(
            PERSON, ["surname", "unit_guid"], delete_if=is_hard_or_soft_delete()
        ),
    )
    units = build_versions(
        books.feed("unit"),
        Versioning(UNIT, ["title"], delete_if=is_hard_or_soft_delete()),
    )
    joined = overlap_join(persons, PERSON, units, UNIT)
    return joined.withColumnsRenamed(
        {"title": "unit_title", START_AT: "valid_from", END: "valid_to"}
    )


def fact_point_in_time(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build an invoice fact table that references the person version in effect when each invoice was issued."""
    books = Books(spark, data_dir, out)
    invoices = books.live("invoice").select(
        "invoice_id", "person_id", "issued_at", "amount"
    )
    versioning = Versioning(
        PERSON, ["surname", "unit_guid"], delete_if=is_hard_or_soft_delete()
    )
    facts = with_version_as_of(
        invoices,
        INVOICE,
        "issued_at",
        books.feed("person"),
        versioning,
        like=books.feed("invoice"),
    )
    person_columns = [
        F.col(START_AT).alias("version_start"),
        "surname",
        F.col("unit_guid").alias("person_unit_guid"),
    ]
    return books.write(
        "gold/invoice_fact", facts.select(*invoices.columns, *person_columns)
    )


def gold_inferred_members(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill a person dimension in two runs, with a surrogate key for every person referenced by an invoice.

    Members are never deleted, because facts continue to reference them.
    """
    books = Books(spark, data_dir, out)
    dimension = InferredMemberDimension(
        books.keyed("gold/person_members"), PERSON, surrogate="person_key"
    )
    for period in split_into_periods(APRIL):
        persons = books.changes("person", "surname", run=period)
        invoices = books.changes("invoice", *PERSON, run=period)
        dimension.follow(
            persons, ["surname"], invoices, books.checkpoint("person_members")
        )
    return dimension.table.read()


def raw_to_gold(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill persons through all layers in three runs; return the history of active persons by run number."""
    books = Books(spark, data_dir, out)
    periods = split_into_periods(MARCH, MAY)
    gold = books.keyed("gold/active_person_history")
    for period in periods:
        Layers(
            raw=RawTable(period.of(books.source("person_feed"))),
            bronze=books.bronze().table(LEDGER_SCHEMA, "person"),
            silver=books.keyed("silver/active_person"),
            gold=gold,
            checkpoints=books.checkpoint("active_person"),
            keys=PERSON,
            entity={
                "unit_guid": "unit_guid",
                "last_name": "surname",
                "first_name": "given_name",
            },
            where="is_active",
        ).run(at=period.before)

    def get_run_number(timestamp_column: str) -> Column:
        """Map a timestamp to its run number. Commits use the period end time, or the current time in the last run."""
        return (
            sum(
                (F.col(timestamp_column) > moment(period.since)).cast("int")
                for period in periods[1:]
            )
            + 1
        )

    history_by_run = (
        gold.read()
        .withColumns(
            {"start_run": get_run_number(START_AT), "end_run": get_run_number(END)}
        )
        .drop(START_AT, END)
    )
    # The last run stays open for as long as the job is scheduled, so a version can start and end within it.
    return history_by_run.filter("start_run IS DISTINCT FROM end_run")
