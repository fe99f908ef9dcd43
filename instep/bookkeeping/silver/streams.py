"""Silver tables and staging tables maintained by streaming jobs."""

from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.bookkeeping.books import (
    APRIL,
    KEYS,
    LEDGER_SCHEMA,
    TENANT,
    Books,
    tenant_source_column,
)
from instep.functions.changes import (
    CHANGE_TYPE,
    DELETE,
    DELETED_FLAG,
    SOURCE,
    is_hard_or_soft_delete,
)
from instep.operators.changes import get_latest_changes
from instep.operators.frames import union_with_label
from instep.operators.merge import Merge, copy_assignments
from instep.plans.backfill import Period, snapshot_after_each_run, split_into_periods
from instep.plans.configuration import load_job
from instep.plans.parallel import run_in_parallel
from instep.sources.versions import Declaration
from instep.streaming.enrichment import LookupStep, chain_transforms
from instep.streaming.entities import JoinedEntity
from instep.streaming.replica import Replica
from instep.streaming.silver import (
    LOADED_AT_COLUMN,
    Cascade,
    ImageStage,
    ImageStream,
    SilverStream,
)

INVOICE = KEYS["invoice"]
PERSON = KEYS["person"]
UNIT = KEYS["unit"]

# Foreign keys used to join an invoice to other tables.
JOIN_KEYS = ["person_id", "unit_guid"]


def stage_operation() -> Column:
    """Return the operation label for a staged change, treating soft deletes as deletes."""
    return F.when(is_hard_or_soft_delete(), DELETE).otherwise(F.col(CHANGE_TYPE))


def silver_stream_entity(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the invoice change feed into the business invoice table, preserving manually maintained columns."""
    books = Books(spark, data_dir, out)
    assignments = copy_assignments(
        "invoice_id", "person_id", "amount", "updated_at"
    ) | {"status": "lower(trim(s.status))"}
    job = SilverStream(
        source=books.source("invoice_feed").select(*assignments, DELETED_FLAG),
        checkpoint=books.checkpoint("silver_invoice"),
        keys=INVOICE,
        derive={"gone": is_hard_or_soft_delete()},
        target=books.business_invoices(),
        merge=Merge.of_changes(
            INVOICE, "s.gone", assign=assignments, skip_unchanged=True
        ),
    )
    return job.run().read()


def silver_stream_satellite(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Propagate each person's last known surname to all their invoices, even after the person is deleted."""
    books = Books(spark, data_dir, out)
    job = SilverStream(
        source=books.source("person_feed").select("person_id", "surname", DELETED_FLAG),
        checkpoint=books.checkpoint("silver_invoice_surnames"),
        keys=PERSON,
        where=~is_hard_or_soft_delete(),
        target=books.business_invoices(),
        merge=Merge("update", PERSON, ["surname"], skip_unchanged=True),
    )
    return job.run().read()


def silver_renamed_entity(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain a bill table with business column names, adding the payer's last known name to non-void bills.

    New and updated bills look up the name, and name changes are propagated to existing bills.
    """
    books = Books(spark, data_dir, out)
    payers = SilverStream(
        source=books.changes("person", "surname"),
        checkpoint=books.checkpoint("silver_payer"),
        keys=PERSON,
        where=~is_hard_or_soft_delete(),
        target=books.keyed("silver/payer"),
        declared=Declaration("person_id bigint, surname string", PERSON),
        merge=Merge(
            "update_insert", PERSON, ["person_id", "surname"], skip_unchanged=True
        ),
    ).run()
    column_mapping = {
        "bill_no": "s.invoice_id",
        "payer_no": "s.person_id",
        "state": "s.state",
    }
    bills = SilverStream(
        source=books.changes("invoice", "person_id", "status"),
        checkpoint=books.checkpoint("silver_bill"),
        keys=INVOICE,
        derive={"gone": is_hard_or_soft_delete(), "state": "lower(trim(status))"},
        enrich=LookupStep(payers, ["person_id", "surname"], PERSON, INVOICE),
        target=books.keyed("silver/bill"),
        declared=Declaration(
            "bill_no bigint, payer_no bigint, state string, payer_name string",
            ["bill_no"],
        ),
        merge=Merge.of_changes(
            {"bill_no": "invoice_id"},
            "s.gone",
            assign=column_mapping
            | {"payer_name": "IF(s.state = 'void', NULL, s.surname)"},
            skip_unchanged=True,
        ),
    ).run()
    payer_name_job = SilverStream(
        source=payers.feed(),
        checkpoint=books.checkpoint("silver_bill_payers"),
        keys=PERSON,
        target=bills,
        merge=Merge(
            "update",
            {"payer_no": "person_id"},
            {"payer_name": "s.surname"},
            where="t.state IS DISTINCT FROM 'void'",
            skip_unchanged=True,
        ),
    )
    return payer_name_job.run().read()


def silver_stream_dependent(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Delete the merged and staged invoices of deleted or inactive persons, and update surnames for the rest."""
    books = Books(spark, data_dir, out)
    common_columns = ["invoice_id", "person_id", "amount"]
    pending_df = get_latest_changes(books.feed("invoice"), INVOICE).select(
        *common_columns, stage_operation().alias("_operation")
    )
    staging_table = books.keyed("silver/invoice_pending").load(pending_df, INVOICE)
    job = SilverStream(
        source=books.source("person_feed").select(
            "person_id", "surname", "is_active", DELETED_FLAG
        ),
        checkpoint=books.checkpoint("silver_invoice_persons"),
        keys=PERSON,
        derive={"dropped": is_hard_or_soft_delete() | ~F.col("is_active")},
        target=books.business_invoices(),
        merge=Merge(
            "delete_update",
            PERSON,
            ["surname"],
            delete_if="s.dropped",
            skip_unchanged=True,
        ),
        cascade=Cascade(staging_table, PERSON, delete_if="s.dropped"),
    )
    merged_df = job.run().read().select(*common_columns, "surname")
    return union_with_label(
        "place",
        {"target": merged_df, "stage": staging_table.read().select(common_columns)},
    )


def silver_stream_stage(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert each voucher's latest change, including deletes, into a staging table with the silver schema."""
    books = Books(spark, data_dir, out)
    keys = [SOURCE, "voucher_id"]
    schema = (
        "_source string, voucher_id bigint, person_id bigint, account string, amount decimal(20,4), "
        "booked_at timestamp_ntz, _commit_version bigint, _operation string, _silverUpdateDate timestamp"
    )
    passthrough_assignments = copy_assignments(
        *keys, "person_id", "amount", "_commit_version", LOADED_AT_COLUMN
    )
    column_mapping = {
        "account": "s.account_code",
        "booked_at": "s.booked_on",
        "_operation": "s.label",
    }
    source_columns = [
        TENANT,
        "voucher_id",
        "person_id",
        "account_code",
        "amount",
        "booked_on",
        DELETED_FLAG,
    ]
    job = SilverStream(
        source=books.source("voucher_feed").select(*source_columns),
        checkpoint=books.checkpoint("silver_voucher_stage"),
        keys=keys,
        derive={SOURCE: tenant_source_column(), "label": stage_operation()},
        target=books.keyed("silver/voucher_stage"),
        declared=Declaration(schema, keys),
        merge=Merge("update_insert", keys, passthrough_assignments | column_mapping),
    )
    return job.run().read().drop(LOADED_AT_COLUMN)


def silver_stream_joined(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain a table of non-deleted invoices enriched with the person's name and the unit's title."""
    books = Books(spark, data_dir, out)
    invoice_columns = ["invoice_id", *JOIN_KEYS, "status", "amount"]
    persons, units = run_in_parallel(
        spark,
        partial(books.parents, "named_invoice", "person", "surname", "given_name"),
        partial(books.parents, "named_invoice", "unit", "title"),
    )
    enrich_with_parents = chain_transforms(
        LookupStep(persons, [*PERSON, "surname", "given_name"], PERSON, INVOICE),
        LookupStep(units, [*UNIT, "title AS unit_title"], UNIT, INVOICE),
    )
    schema = (
        "invoice_id bigint, person_id bigint, unit_guid string, status string, amount decimal(18,2), "
        "surname string, given_name string, unit_title string"
    )
    target_columns = [*invoice_columns, "surname", "given_name", "unit_title"]
    job = SilverStream(
        source=books.source("invoice_feed").select(*invoice_columns, DELETED_FLAG),
        checkpoint=books.checkpoint("silver_named_invoice"),
        keys=INVOICE,
        derive={"gone": is_hard_or_soft_delete()},
        enrich=enrich_with_parents,
        target=books.keyed("silver/named_invoice"),
        declared=Declaration(schema, INVOICE),
        merge=Merge.of_changes(
            INVOICE, "s.gone", assign=target_columns, skip_unchanged=True
        ),
    )
    return job.run().read()


def silver_configured_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replicate the person lookup table, then run the silver job configured in ``edited_invoices.toml``."""
    books = Books(spark, data_dir, out)
    person_replica = Replica(books.bronze().table(LEDGER_SCHEMA, "person"), PERSON)
    paths = {
        "invoice_feed": books.source("invoice_feed").path,
        "persons": person_replica.run(
            books.source("person_feed"), books.checkpoint("person")
        ).path,
        "invoices": books.business_invoices().path,
        "checkpoint": books.checkpoint("edited_invoices"),
    }
    return (
        load_job(spark, Path(__file__).with_name("edited_invoices.toml"), paths)
        .run()
        .read()
    )


def _build_invoice_image_stream(
    books: Books, checkpoint_name: str, **stages: ImageStage
) -> ImageStream:
    return ImageStream(
        source=books.source("invoice_feed").select("invoice_id", *JOIN_KEYS),
        checkpoint=books.checkpoint(checkpoint_name),
        keys=INVOICE,
        target=books.keyed("silver/invoice"),
        compared=JOIN_KEYS,
        **stages,
    ).run()


def stream_postimage_stage(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage the current join keys of each changed or deleted invoice."""
    schema = "invoice_id bigint, person_id bigint, unit_guid string, _commit_version bigint, _operation string"
    upsert = Merge(
        "update_insert",
        INVOICE,
        ["invoice_id", *JOIN_KEYS, "_commit_version", "_operation"],
    )
    stage = ImageStage(Declaration(schema, INVOICE), upsert)
    return _build_invoice_image_stream(
        Books(spark, data_dir, out), "invoice_postimages", postimage=stage
    ).postimages.read()


def stream_preimage_stage(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage the previous join keys of invoices so that rows derived from them can be retracted."""
    schema = "invoice_id bigint, person_id bigint, unit_guid string"
    stage = ImageStage(
        Declaration(schema, INVOICE),
        Merge("update_insert", INVOICE, ["invoice_id", *JOIN_KEYS]),
    )
    return _build_invoice_image_stream(
        Books(spark, data_dir, out), "invoice_preimages", preimage=stage
    ).preimages.read()


def silver_entity_multi_source(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill persons with their unit's title and kind from both feeds; return a snapshot after each of two runs."""
    books = Books(spark, data_dir, out)
    table = books.keyed("silver/person_with_unit")

    def build_entity(period: Period) -> JoinedEntity:
        return JoinedEntity(
            table=table,
            checkpoints=books.checkpoint("person_with_unit"),
            children=period.of(books.source("person_feed")),
            keys=PERSON,
            values=["surname", "unit_guid"],
            parents=period.of(books.source("unit_feed")),
            on=UNIT,
            parent_values={"unit_title": "title", "unit_kind": "kind"},
        )

    return snapshot_after_each_run(
        table,
        {
            period.number: build_entity(period).run
            for period in split_into_periods(APRIL)
        },
    )
