"""Jobs on the organizational unit hierarchy. The source data contains orphans and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.bookkeeping.books import KEYS, Books
from instep.functions.changes import is_hard_or_soft_delete
from instep.operators.changes import get_latest_changes
from instep.operators.graphs import compute_subtree_sums, trace_ancestry
from instep.operators.joins import lookup
from instep.sources.storage import materialize

_TREE_COLUMN_MAPPING = {"unit_guid": "node", "parent_guid": "parent"}


def unit_hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's top ancestor, depth and path, and whether its ancestry ends in a root, orphan or cycle."""
    ancestry = trace_ancestry(
        Books(spark, data_dir).live("unit").withColumnsRenamed(_TREE_COLUMN_MAPPING),
        separator="/",
    )
    chain_end = (
        F.when(F.col("top").isNull(), "loop")
        .when(F.col("missing_parent").isNull(), "root")
        .otherwise("orphan")
    )
    flattened = ancestry.select("node", chain_end, "top", "depth", "path")
    return flattened.toDF("unit_guid", "chain_end", "top_guid", "depth", "guid_path")


def unit_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit count, invoice count and invoice total of each unit's subtree, including the unit itself."""
    books = Books(spark, data_dir)
    aggregations = [F.count("*").alias("invoices"), F.sum("amount").alias("total")]
    invoice_totals = books.live("invoice").groupBy("unit_guid").agg(*aggregations)
    unit_metrics = {
        "units": F.lit(1).cast("long"),
        "invoices": F.zeroifnull("invoices"),
        "total": F.zeroifnull("total"),
    }
    units = (
        books.live("unit")
        .join(invoice_totals, "unit_guid", "left")
        .withColumns(unit_metrics)
    )
    return compute_subtree_sums(
        units.withColumnsRenamed(_TREE_COLUMN_MAPPING), list(unit_metrics)
    ).withColumnRenamed("node", "unit_guid")


def cascade_delete_descendants(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Flag the live descendants of deleted units and write the unit table without them."""
    books = Books(spark, data_dir, out)
    latest_changes = materialize(get_latest_changes(books.feed("unit"), KEYS["unit"]))
    live_units = latest_changes.filter(~is_hard_or_soft_delete()).select(
        "unit_guid", "parent_guid", "title", "kind"
    )
    deleted_units = latest_changes.filter(is_hard_or_soft_delete()).selectExpr(
        "unit_guid AS missing_parent", "unit_guid AS removed_ancestor"
    )
    has_deleted_ancestor = F.col("removed_ancestor").isNotNull()
    cascade_results = lookup(
        trace_ancestry(live_units.withColumnsRenamed(_TREE_COLUMN_MAPPING)),
        deleted_units,
        ["missing_parent"],
        ["node"],
    ).select(
        F.col("node").alias("unit_guid"),
        has_deleted_ancestor.alias("cascaded"),
        "removed_ancestor",
        F.when(has_deleted_ancestor, F.col("depth") + 1).alias("distance"),
    )
    cascade_results = books.write("silver/unit_cascade", cascade_results)
    books.write(
        "silver/unit",
        live_units.join(cascade_results.filter("cascaded"), "unit_guid", "left_anti"),
    )
    return cascade_results
