"""Replication metadata derived from the data dictionary and catalog listings."""

from pyspark.sql import DataFrame, SparkSession

from instep.bookkeeping.books import RAW_CATALOG, Books
from instep.operators import dictionary


def dictionary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary and foreign key columns of every table in the data dictionary."""
    return dictionary.key_columns(Books(spark, data_dir).read("data_dictionary"))


def keys_first_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dictionary table's bronze column order: surrogate key, primary keys, foreign keys, other columns."""
    return dictionary.get_bronze_layout(Books(spark, data_dir).read("data_dictionary"))


def replication_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each schema's tables in run order, with their merge keys or the reason they cannot be replicated."""
    books = Books(spark, data_dir)
    tables = dictionary.list_tables_to_replicate(
        books.read("table_listing"), books.read("schema_tags")
    )
    return dictionary.build_run_plan(
        dictionary.with_table_keys(tables, books.read("data_dictionary"), "dbo")
    )


def discover_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tenant schemas to unify for each product and table."""
    books = Books(spark, data_dir)
    return dictionary.list_table_sources(
        books.read("table_listing"), books.read("schema_tags"), RAW_CATALOG
    )


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's dependency level so that parents load first; null where foreign keys form a cycle."""
    return dictionary.compute_load_order(Books(spark, data_dir).read("data_dictionary"))
