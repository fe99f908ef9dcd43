"""Staging for rows with late-arriving parents, and quarantine for rows that fail data quality checks."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.bookkeeping.books import APRIL, KEYS, Books, tenant_source_column
from instep.bookkeeping.silver.streams import stage_operation
from instep.functions.changes import (
    COMMIT_TIMESTAMP,
    OPERATION,
    SOURCE,
    is_hard_or_soft_delete,
)
from instep.functions.columns import concat_matching_labels
from instep.functions.text import normalize_text
from instep.operators.changes import IS_LIVE, get_known_keys
from instep.operators.frames import union_with_label
from instep.operators.joins import lookup
from instep.operators.merge import Merge, copy_assignments
from instep.plans.backfill import Period, split_into_periods
from instep.plans.cycle import EntityCycle
from instep.plans.parallel import run_in_parallel
from instep.plans.staging import StagedJoin, route_rows
from instep.sources.storage import cached
from instep.sources.tables import KeyedTable
from instep.sources.versions import Declaration
from instep.streaming.enrichment import LookupStep, chain_transforms
from instep.streaming.silver import Cascade, SilverStream

INVOICE = KEYS["invoice"]
PERSON = KEYS["person"]
UNIT = KEYS["unit"]
INSTALLMENT = KEYS["installment"]

# Allowed values for the invoice status.
VALID_STATUSES = ("draft", "open", "paid", "void", "disputed")
MIN_ISSUE_DATE = "2000-01-01"


def _build_person_lookup(
    persons: KeyedTable, keys: list[str], how: str = "left"
) -> LookupStep:
    return LookupStep(persons, [*PERSON, "surname", "true AS flag"], PERSON, keys, how)


def _fill_missing_flag(joined: DataFrame) -> DataFrame:
    return joined.fillna({"flag": False})


def _build_target_merge(keys: list[str], assignments: Mapping[str, str]) -> Merge:
    """Build the merge spec for staged changes. Inserts and updates require a matched parent; deletes do not."""
    is_delete = f"s.{OPERATION} = 'delete'"
    conditions = {
        "delete_if": is_delete,
        "update_if": "s.flag",
        "insert_if": f"s.flag AND NOT {is_delete}",
    }
    return Merge(
        "delete_update_insert", keys, assignments, unique_source=True, **conditions
    )


def _union_target_and_stage(job: StagedJoin) -> DataFrame:
    return union_with_label(
        "place",
        {"target": job.target.read(), "stage": job.stage.read().drop(OPERATION)},
    )


def _stage_and_resolve(
    books: Books,
    name: str,
    table: str,
    key_types: dict[str, str],
    derived_columns: Mapping[str, Column],
    deletes_wait: bool,
) -> DataFrame:
    """Stage a table's feed and resolve it against persons in two runs. ``key_types`` maps key columns to SQL types."""
    keys = list(key_types)
    assignments = copy_assignments(*key_types, "person_id", "amount")
    base_schema = (
        ", ".join(f"{column} {data_type}" for column, data_type in key_types.items())
        + ", person_id bigint, amount decimal(18,2)"
    )
    for run in split_into_periods(APRIL):
        run_assignment = {"run_no": str(run.number)}
        staging = SilverStream(
            source=books.changes(table, "person_id", "amount", run=run),
            checkpoint=books.checkpoint(f"{name}_pending"),
            keys=keys,
            derive={**derived_columns, "label": stage_operation()},
            target=books.keyed(f"silver/{name}_pending"),
            declared=Declaration(f"{base_schema}, run_no int, _operation string", keys),
            merge=Merge(
                "update_insert",
                keys,
                assignments | run_assignment | {OPERATION: "s.label"},
            ),
        )
        replicate_persons = partial(books.parents, name, "person", "surname", run=run)
        stage, persons = run_in_parallel(books.spark, staging.run, replicate_persons)
        job = StagedJoin(
            stage=stage,
            target=books.keyed(f"silver/{name}"),
            declared=Declaration(f"{base_schema}, surname string, run_no int", keys),
            join=chain_transforms(
                _build_person_lookup(
                    persons, keys, "inner" if deletes_wait else "left"
                ),
                _fill_missing_flag,
            ),
            merge=_build_target_merge(
                keys, assignments | copy_assignments("surname") | run_assignment
            ),
            flag=None if deletes_wait else "flag",
        )
        job.run()
    return _union_target_and_stage(job)


def enrich_from_stage(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Promote staged invoices to silver once their person exists; deletes apply regardless. Return both tables."""
    books = Books(spark, data_dir, out)
    return _stage_and_resolve(
        books,
        "billed_invoice",
        "invoice",
        {"invoice_id": "bigint"},
        {},
        deletes_wait=False,
    )


def enrich_from_stage_unified(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Promote all tenants' staged vouchers to silver once their person exists; deletes also require the person."""
    books = Books(spark, data_dir, out)
    key_types = {SOURCE: "string", "voucher_id": "bigint"}
    return _stage_and_resolve(
        books,
        "booked_voucher",
        "voucher",
        key_types,
        {SOURCE: tenant_source_column()},
        deletes_wait=True,
    )


def _build_invoice_cycle(books: Books, run: Period) -> EntityCycle:
    """Refresh the parent tables and build the invoice load cycle, with person required and unit optional."""
    name = "cycled_invoice"
    assignments = copy_assignments("invoice_id", "person_id", "unit_guid", "amount")
    base_schema = (
        "invoice_id bigint, person_id bigint, unit_guid string, amount decimal(18,2)"
    )
    stage = books.keyed(f"silver/{name}_pending")
    target = books.keyed(f"silver/{name}")
    persons, units = run_in_parallel(
        books.spark,
        partial(books.parents, name, "person", "surname", run=run),
        partial(books.parents, name, "unit", "title", run=run),
    )

    def build_stream(table: str, *value_columns: str, **options) -> SilverStream:
        return SilverStream(
            source=books.changes(table, *value_columns, run=run),
            checkpoint=books.checkpoint(f"{name}_from_{table}"),
            keys=KEYS[table],
            derive={"gone": is_hard_or_soft_delete(), "label": stage_operation()},
            **options,
        )

    stage_merge = Merge("update_insert", INVOICE, assignments | {OPERATION: "s.label"})
    stage_declaration = Declaration(f"{base_schema}, _operation string", INVOICE)
    person_merge = Merge(
        "delete_update", PERSON, ["surname"], delete_if="s.gone", skip_unchanged=True
    )
    unit_merge = Merge(
        "update",
        UNIT,
        {"unit_title": "s.title"},
        update_if="NOT s.gone",
        skip_unchanged=True,
    )
    return EntityCycle(
        staging=build_stream(
            "invoice",
            *assignments,
            target=stage,
            declared=stage_declaration,
            merge=stage_merge,
        ),
        dependent=[
            build_stream(
                "person",
                "surname",
                target=target,
                merge=person_merge,
                cascade=Cascade(stage, PERSON, "s.gone"),
            )
        ],
        descriptive=[build_stream("unit", "title", target=target, merge=unit_merge)],
        resolving=StagedJoin(
            stage=stage,
            target=target,
            declared=Declaration(
                f"{base_schema}, surname string, unit_title string", INVOICE
            ),
            join=chain_transforms(
                _build_person_lookup(persons, INVOICE),
                LookupStep(units, [*UNIT, "title AS unit_title"], UNIT, INVOICE),
                _fill_missing_flag,
            ),
            merge=_build_target_merge(
                INVOICE, assignments | copy_assignments("surname", "unit_title")
            ),
            keeps_rows=True,
        ),
    )


def silver_entity_cycle(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage invoices, apply person and unit changes, and resolve staged rows. Return the target and staging rows."""
    books = Books(spark, data_dir, out)
    for run in split_into_periods(APRIL):
        cycle = _build_invoice_cycle(books, run)
        cycle.run()
    return _union_target_and_stage(cycle.resolving)


def enrich_parent_chain(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join installments to persons through their invoices, staging unresolved rows with the failure reason."""
    books = Books(spark, data_dir, out)

    def build_parent_lookup(table: str, column: str) -> DataFrame:
        known_keys = get_known_keys(books.feed(table), KEYS[table])
        is_live = F.col(IS_LIVE)
        return known_keys.select(
            *KEYS[table],
            F.when(is_live, F.col(column)).alias(column),
            is_live.alias(f"{table}_live"),
        )

    outcome = (
        F.when(F.col("invoice_live").isNull(), "invoice_late")
        .when(~F.col("invoice_live"), "invoice_deleted")
        .when(F.col("person_id").isNull(), "no_person")
        .when(F.col("person_live").isNull(), "person_late")
        .when(~F.col("person_live"), "person_deleted")
        .otherwise("resolved")
    )
    installments = books.live("installment").select(*INSTALLMENT, "amount")
    with_invoice = lookup(
        installments,
        build_parent_lookup("invoice", "person_id"),
        INVOICE,
        INSTALLMENT,
        like=books.feed("installment"),
    )
    silver = books.table("silver/installment")
    pending = books.table("silver/installment_pending")
    with cached(with_invoice):
        with_person = lookup(
            with_invoice, build_parent_lookup("person", "surname"), PERSON, INSTALLMENT
        )
        enriched = with_person.select(
            *INSTALLMENT, "amount", "person_id", "surname", outcome.alias("outcome")
        )
        route_rows(enriched, F.col("outcome") == "resolved", silver, pending)
    return silver.read().unionByName(pending.read())


def silver_quality_quarantine(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write valid invoices to silver and quarantine the rest as full records, listing every failed rule."""
    books = Books(spark, data_dir, out)
    persons = books.live("person").select(
        "person_id", F.lit(True).alias("person_exists")
    )
    rules = {
        "amount": F.col("amount") >= 0,
        "issued_at": F.col("issued_at").between(
            MIN_ISSUE_DATE, F.col(COMMIT_TIMESTAMP)
        ),
        "person": F.col("person_exists"),
        "status": normalize_text(F.col("status")).isin(*VALID_STATUSES),
    }
    reasons = concat_matching_labels(
        {name: ~condition.eqNullSafe(True) for name, condition in rules.items()}
    )
    invoices = lookup(
        books.live("invoice"), persons, PERSON, INVOICE, like=books.feed("invoice")
    )
    targets = {
        "silver": books.table("silver/checked_invoice"),
        "quarantine": books.table("silver/invoice_quarantine"),
    }
    route_rows(
        invoices.withColumn("reasons", reasons).drop("person_exists"),
        F.col("reasons").isNull(),
        *targets.values(),
    )
    routed = union_with_label(
        "place", {label: table.read() for label, table in targets.items()}
    )
    return routed.select("invoice_id", "place", "reasons")
