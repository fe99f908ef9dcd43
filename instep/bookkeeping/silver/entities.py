"""Silver entities that are rebuilt in batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.bookkeeping.books import (
    KEYS,
    LEDGER_SCHEMA,
    TENANT,
    Books,
    get_source_name,
    tenant_source_column,
)
from instep.functions.changes import COMMIT_TIMESTAMP, SOURCE
from instep.functions.text import (
    UNKNOWN,
    date_or_null,
    email_or_null,
    normalize_text,
    tidy_spaces,
)
from instep.operators.frames import union_all
from instep.operators.graphs import find_components_by_token
from instep.operators.joins import lookup
from instep.operators.numbering import with_sequential_id
from instep.plans.vault import load_hub, load_link

# Placeholder entered in the source system when a person has no email address.
PLACEHOLDER_EMAIL = "none@mail.invalid"


def silver_cleanse_persons(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Normalize whitespace in person names, null out invalid emails and birth dates, and label active status."""
    books = Books(spark, data_dir, out)
    is_active = F.col("is_active")
    cleansed = books.live("person").select(
        "person_id",
        tidy_spaces(F.col("surname")).alias("last_name"),
        tidy_spaces(F.col("given_name")).alias("first_name"),
        email_or_null(F.col("email")).alias("email"),
        date_or_null(F.col("birth_text")).alias("birth_date"),
        F.when(is_active, "active")
        .when(~is_active, "inactive")
        .otherwise(UNKNOWN)
        .alias("standing"),
    )
    return books.write("silver/person", cleansed)


def silver_child_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice with its installment count, scheduled total, unpaid amount and next due date."""
    books = Books(spark, data_dir)
    is_unpaid = F.col("paid_on").isNull()
    installment_totals = (
        books.live("installment")
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("installments"),
            F.sum("amount").alias("scheduled"),
            F.sum(F.when(is_unpaid, F.col("amount"))).alias("unpaid"),
            F.min(F.when(is_unpaid, F.col("due_on"))).alias("next_due"),
        )
    )
    invoices = (
        books.live("invoice")
        .select("invoice_id", "person_id", "amount")
        .join(installment_totals, "invoice_id", "left")
    )
    return invoices.withColumns(
        {name: F.zeroifnull(name) for name in ("installments", "scheduled", "unpaid")}
    )


def silver_union_entity(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Union invoices and all tenants' vouchers into one document table, tagging each row with its source."""
    books = Books(spark, data_dir, out)
    invoices = books.live("invoice").select(
        F.lit("invoice").alias("document_type"),
        F.lit(get_source_name(LEDGER_SCHEMA)).alias(SOURCE),
        F.col("invoice_id").alias("document_id"),
        "person_id",
        "amount",
        F.col("issued_at").cast("date").alias("document_date"),
        F.col("note").alias("remark"),
    )
    vouchers = books.live("voucher").select(
        F.lit("voucher").alias("document_type"),
        tenant_source_column().alias(SOURCE),
        F.col("voucher_id").alias("document_id"),
        "person_id",
        "amount",
        F.col("booked_on").alias("document_date"),
        F.col("memo").alias("remark"),
        "account_code",
    )
    return books.write("silver/document", union_all([invoices, vouchers]))


def silver_vault_hub(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load a Data Vault hub of the person IDs from all feeds, with their first-seen time and record source."""
    books = Books(spark, data_dir, out)
    record_sources = {
        "person_feed": F.lit(f"{LEDGER_SCHEMA}.person"),
        "invoice_feed": F.lit(f"{LEDGER_SCHEMA}.invoice"),
        "voucher_feed": F.concat(TENANT, F.lit(".voucher")),
    }
    key_occurrences = union_all(
        books.read(feed).select(
            "person_id",
            source.alias("record_source"),
            F.col(COMMIT_TIMESTAMP).alias("seen_at"),
        )
        for feed, source in record_sources.items()
    )
    return load_hub(
        books.keyed("silver/person_hub"), key_occurrences, KEYS["person"]
    ).read()


def silver_vault_link(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load a Data Vault link of all current and past invoice-person pairs, with the time each appeared in the feed."""
    books = Books(spark, data_dir, out)
    link = books.keyed("silver/invoice_person_link")
    return load_link(
        link, books.feed("invoice"), [*KEYS["invoice"], *KEYS["person"]]
    ).read()


def surrogate_fk_resolution(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replace each invoice's unit GUID with a surrogate key, assigned in arrival order and stable across rebuilds."""
    books = Books(spark, data_dir, out)
    arrival_times = (
        books.feed("unit")
        .groupBy("unit_guid")
        .agg(F.min(COMMIT_TIMESTAMP).alias("arrived_at"))
    )
    numbered_units = with_sequential_id(
        arrival_times, "unit_key", ["arrived_at", "unit_guid"]
    )
    unit_keys = books.write(
        "silver/unit_keys", numbered_units.select("unit_guid", "unit_key")
    )
    invoices = lookup(
        books.live("invoice"),
        unit_keys,
        KEYS["unit"],
        KEYS["invoice"],
        like=books.feed("invoice"),
    )
    return invoices.select("invoice_id", "unit_key", "amount")


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster person records transitively linked by card number or email, using the lowest ID as the master ID."""
    persons = Books(spark, data_dir).live("person")
    email = normalize_text(F.col("email"))
    card = F.col("card_no")
    tokens = F.array(
        F.when(
            email.contains("@") & (email != PLACEHOLDER_EMAIL),
            F.concat(F.lit("email:"), email),
        ),
        F.when(card != "", F.concat(F.lit("card:"), card)),
    )
    person_tokens = persons.select(
        F.col("person_id").alias("node"), F.explode(tokens).alias("token")
    )
    duplicates = find_components_by_token(person_tokens).toDF("person_id", "master_id")
    cluster_sizes = duplicates.groupBy("master_id").agg(
        (F.count("*") + 1).alias("members")
    )
    masters = persons.join(duplicates, "person_id", "left_anti").selectExpr(
        "person_id", "person_id AS master_id"
    )
    identities = [
        masters.join(cluster_sizes, "master_id", "left"),
        lookup(duplicates, cluster_sizes, ["master_id"], ["person_id"]),
    ]
    return union_all(identities).select(
        "person_id", "master_id", F.coalesce("members", F.lit(1)).alias("members")
    )
