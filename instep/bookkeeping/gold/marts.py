"""Gold-layer aggregates for reporting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from instep.bookkeeping.books import APRIL, KEYS, MAY, TENANT, Books
from instep.bookkeeping.bronze.replicas import build_invoice_replica
from instep.functions.changes import (
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    is_hard_or_soft_delete,
)
from instep.functions.columns import total
from instep.functions.text import UNKNOWN, code_or_unknown, normalize_text
from instep.functions.times import month_of, whole_seconds_between
from instep.operators.joins import lookup
from instep.operators.trends import (
    compute_daily_balances,
    get_milestone_times,
    compute_group_deltas,
    summarize_state_transitions,
)
from instep.plans.backfill import Period, snapshot_after_each_run, split_into_periods
from instep.plans.reprocessing import RuledMart
from instep.streaming.aggregates import maintain_totals, refresh_groups
from instep.streaming.state import LatestState

INVOICE_KEYS = KEYS["invoice"]
TOP_PERSONS_LIMIT = 10

# Maps each lifecycle timestamp column to the invoice status that sets it.
MILESTONES = {
    "opened_at": "open",
    "disputed_at": "disputed",
    "paid_at": "paid",
    "voided_at": "void",
}

# The original definition of an open invoice, and the corrected one introduced at the start of May.
INITIAL_OPEN_CONDITION = "status = 'open'"
OPEN_CONDITION = "lower(trim(status)) = 'open' AND amount > 0"


def gold_monthly_mart(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Roll up invoice counts, distinct billed persons and amounts by month, unit kind and status, with subtotals."""
    books = Books(spark, data_dir, out)
    units = books.live("unit").select("unit_guid", "kind")
    invoices = lookup(
        books.live("invoice"),
        units,
        KEYS["unit"],
        INVOICE_KEYS,
        like=books.feed("invoice"),
    )
    dimensions = {
        "issue_month": F.coalesce(month_of(F.col("issued_at")), F.lit(UNKNOWN)),
        "unit_kind": F.coalesce("kind", F.lit(UNKNOWN)),
        "status": code_or_unknown(F.col("status")),
    }
    aggregated = (
        invoices.withColumns(dimensions)
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("grain"),
            F.count("*").alias("invoices"),
            F.count_distinct("person_id").alias("persons"),
            total("amount").alias("total"),
        )
    )
    return books.write(
        "gold/monthly_mart",
        aggregated.fillna("all").select(
            "grain", *dimensions, "invoices", "persons", "total"
        ),
    )


def gold_daily_balance(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the end-of-day invoice count and total amount for each status."""
    books = Books(spark, data_dir, out)
    feed = books.feed("invoice").withColumn("status", code_or_unknown(F.col("status")))
    balances = compute_daily_balances(feed, INVOICE_KEYS, "status", "amount")
    return books.write(
        "gold/daily_balance", balances.withColumnRenamed("rows", "invoices")
    )


def gold_restatements(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the changes to a closed month's invoice count and amount made in each later month.

    The initial load represents what was reported before the feed began, so it is not a restatement.
    """
    books = Books(spark, data_dir, out)
    # The initial load gets an empty string as its period, which sorts before every month.
    period = F.when(F.col(COMMIT_VERSION) == 0, "").otherwise(
        month_of(F.col(COMMIT_TIMESTAMP))
    )
    feed = books.feed("invoice").withColumn("issue_month", month_of(F.col("issued_at")))
    deltas = compute_group_deltas(feed, INVOICE_KEYS, period, "issue_month", "amount")
    restatements = deltas.filter("period > issue_month AND (rows != 0 OR total != 0)")
    return books.write(
        "gold/restatements",
        restatements.toDF("issue_month", "restated_in", "invoices", "total"),
    )


def gold_person_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build one row per person with counts and totals of their invoices and of their vouchers across all tenants."""
    books = Books(spark, data_dir, out)
    invoice_totals = (
        books.live("invoice")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("invoices"),
            F.sum("amount").alias("invoice_total"),
            F.max("issued_at").alias("last_issued_at"),
        )
    )
    voucher_totals = (
        books.live("voucher")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("vouchers"),
            F.sum("amount").alias("voucher_total"),
            F.count_distinct(TENANT).alias("tenants"),
        )
    )
    persons = books.live("person").select("person_id", "surname")
    summary = persons.join(invoice_totals, "person_id", "left").join(
        voucher_totals, "person_id", "left"
    )
    metric_columns = (
        "invoices",
        "invoice_total",
        "vouchers",
        "voucher_total",
        "tenants",
    )
    return books.write(
        "gold/person_summary",
        summary.withColumns({name: F.zeroifnull(name) for name in metric_columns}),
    )


def gold_top_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten persons by billed amount for each month."""
    books = Books(spark, data_dir)
    rank_window = Window.partitionBy("issue_month").orderBy(
        F.desc("total"), "person_id"
    )
    return (
        books.live("invoice")
        .dropna(subset=["person_id", "issued_at"])
        .groupBy(month_of(F.col("issued_at")).alias("issue_month"), "person_id")
        .agg(F.count("*").alias("invoices"), total("amount").alias("total"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= TOP_PERSONS_LIMIT)
        .join(books.live("person").select("person_id", "surname"), "person_id", "left")
        .select("issue_month", "rank_no", "person_id", "surname", "invoices", "total")
    )


def gold_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and elapsed hours of invoice status transitions, including deletes."""
    state = F.when(is_hard_or_soft_delete(), "deleted").otherwise(
        code_or_unknown(F.col("status"))
    )
    transitions = summarize_state_transitions(
        Books(spark, data_dir).feed("invoice"), INVOICE_KEYS, state
    )
    return transitions.withColumnRenamed("movers", "invoices")


def gold_invoice_lifecycle(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build an accumulating snapshot of when each invoice first reached each milestone, and its time to payment."""
    books = Books(spark, data_dir, out)
    status = F.when(~is_hard_or_soft_delete(), normalize_text(F.col("status")))
    conditions = {name: status == code for name, code in MILESTONES.items()}
    milestone_times = get_milestone_times(
        books.feed("invoice"),
        INVOICE_KEYS,
        {"first_seen": "true", **conditions, "removed_at": is_hard_or_soft_delete()},
    )
    opened_at = F.col("opened_at")
    paid_at = F.col("paid_at")
    seconds_to_pay = F.when(
        paid_at >= opened_at, whole_seconds_between(opened_at, paid_at)
    )
    return books.write(
        "gold/invoice_lifecycle",
        milestone_times.withColumn("seconds_to_pay", seconds_to_pay),
    )


def stream_incremental_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally maintain each person's live invoice count and total from the change feed."""
    books = Books(spark, data_dir, out)
    invoice_state = LatestState(
        source=books.source("invoice_feed"),
        checkpoint=books.checkpoint("person_totals"),
        table=books.keyed("gold/person_totals_invoices"),
        keys=INVOICE_KEYS,
        values=["person_id", "amount"],
    )
    totals = books.keyed("gold/person_totals")
    return maintain_totals(
        invoice_state,
        totals,
        KEYS["person"],
        count="invoices",
        sums={"total": "amount"},
    ).read()


def stream_refresh_mart(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill the invoice replica in two runs, recomputing metrics for the affected units after each."""
    books = Books(spark, data_dir, out)
    replica = build_invoice_replica(books)
    mart = books.keyed("gold/unit_billing")
    metrics = {
        "invoices": "count(*)",
        "persons": "count(DISTINCT person_id)",
        "largest_amount": "max(amount)",
    }
    for run in split_into_periods(APRIL):
        invoices = replica.run(
            run.of(books.source("invoice_feed")), books.checkpoint("invoice")
        )
        refresh_groups(
            invoices, books.checkpoint("unit_billing"), mart, KEYS["unit"], metrics
        )
    return mart.read()


def rebuild_from_bronze(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate open invoices by unit, rebuild from bronze with a corrected rule, then resume incremental loading.

    Returns a snapshot of the totals after each of the three runs.
    """
    books = Books(spark, data_dir, out)
    replica, (until_may, from_may) = build_invoice_replica(books), split_into_periods(
        MAY
    )
    mart = RuledMart(
        bronze=replica.table,
        silver=books.keyed("silver/open_invoice"),
        gold=books.keyed("gold/open_by_unit"),
        checkpoints=books.checkpoint("open_by_unit"),
        entity={"unit_guid": f"coalesce(unit_guid, '{UNKNOWN}')", "amount": "amount"},
        groups=KEYS["unit"],
        figures={"invoices": "count(*)", "total": "zeroifnull(sum(amount))"},
    )

    def load_period(period: Period, rule: str) -> None:
        replica.run(
            period.of(books.source("invoice_feed")), books.checkpoint("invoice")
        )
        mart.run(rule)

    # On a rerun, keep the corrected rule instead of reverting to the initial one.
    initial_load = partial(load_period, until_may, mart.rule or INITIAL_OPEN_CONDITION)
    return snapshot_after_each_run(
        mart.gold,
        {
            1: initial_load,
            2: partial(mart.run, OPEN_CONDITION),
            3: partial(load_period, from_may, OPEN_CONDITION),
        },
    )
