"""Source table metadata derived from the data dictionary and catalog listings.

The dictionary is maintained manually and has roughly one row per source column: database_name, schema_name,
table_name, column_name, column_no, column_type, is_pk, fk_ref and destination_schema. It contains duplicates,
including column names that differ only in case, so every attribute is aggregated over all rows for a column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.functions.changes import SOURCE
from instep.operators.graphs import compute_dependency_levels

TABLE_ID_COLUMNS = ("database_name", "schema_name", "table_name")

# Column roles, in the order they appear in a bronze table.
ROLES = SURROGATE, PRIMARY, FOREIGN, OTHER = "surrogate", "PK", "FK", "other"

# Source types usable as keys directly, and the suffix of the surrogate key added for other types.
INTEGER_TYPES = ("int", "bigint")
SURROGATE_SUFFIX = "_cloud"

PRODUCT_TAG = "product"
CONNECTOR_TABLES = ("connector_audit", "connector_log")


def get_column_metadata(
    dictionary_df: DataFrame, table_id_cols: Sequence[str] = TABLE_ID_COLUMNS
) -> DataFrame:
    """Return one row per table and lowercased column name, with its key role, type, position and referenced table."""
    referenced_table = F.nullif(F.trim("fk_ref"), F.lit(""))
    is_primary = F.bool_or(F.col("is_pk") == PRIMARY)
    is_foreign = F.bool_or(
        referenced_table.isNotNull() & (F.coalesce("is_pk", F.lit("0")) == "0")
    )
    return dictionary_df.groupBy(
        *table_id_cols, F.lower("column_name").alias("column_name")
    ).agg(
        F.when(is_primary, PRIMARY)
        .when(is_foreign, FOREIGN)
        .otherwise(OTHER)
        .alias("key_role"),
        F.min(F.lower("column_type")).alias("column_type"),
        F.min(referenced_table).alias("referenced_table"),
        F.min("column_no").alias("column_no"),
        (F.count_if(F.col("column_type").isin(*INTEGER_TYPES)) > 0).alias("is_integer"),
    )


def key_columns(dictionary_df: DataFrame) -> DataFrame:
    """Return the primary and foreign key columns of all tables."""
    return (
        get_column_metadata(dictionary_df)
        .filter(F.col("key_role") != OTHER)
        .drop("column_no", "is_integer")
    )


def _collect_columns_by_role(role: str) -> Column:
    """Collect a table's column names with the given role, in source order. The array is bounded by the column count."""
    sort_key = F.struct(F.col("column_no").isNull(), "column_no", "column_name")
    return F.sort_array(F.collect_list(F.when(F.col("key_role") == role, sort_key)))[
        "column_name"
    ]


def get_table_keys(
    dictionary_df: DataFrame, table_id_cols: Sequence[str] = TABLE_ID_COLUMNS
) -> DataFrame:
    """Return one row per table with its ``primary`` and ``foreign`` key columns and flags describing its primary key."""
    is_primary = F.col("key_role") == PRIMARY
    return (
        get_column_metadata(dictionary_df, table_id_cols)
        .groupBy(*table_id_cols)
        .agg(
            _collect_columns_by_role(PRIMARY).alias("primary"),
            _collect_columns_by_role(FOREIGN).alias("foreign"),
            F.bool_or(is_primary & F.col("is_integer")).alias("key_is_integer"),
            F.bool_or(is_primary & F.col("referenced_table").isNotNull()).alias(
                "key_is_foreign"
            ),
        )
    )


def get_bronze_layout(dictionary_df: DataFrame) -> DataFrame:
    """Return the column positions, including surrogate keys, of every table that has a primary key."""
    role = F.col("key_role")
    name = F.col("column_name")
    table_window = Window.partitionBy(*TABLE_ID_COLUMNS)
    metadata_df = get_column_metadata(dictionary_df).withColumn(
        "key_width", F.count_if(role == PRIMARY).over(table_window)
    )
    needs_surrogate = (
        (role == PRIMARY) & (F.col("key_width") == 1) & ~F.col("is_integer")
    )
    roles = F.when(needs_surrogate, F.lit([SURROGATE, PRIMARY])).otherwise(
        F.array(role)
    )
    sort_order = [
        F.array_position(F.lit(list(ROLES)), role),
        F.asc_nulls_last("column_no"),
        name,
    ]
    return (
        metadata_df.filter("key_width > 0")
        .withColumn("key_role", F.explode(roles))
        .select(
            *TABLE_ID_COLUMNS,
            F.row_number()
            .over(table_window.orderBy(sort_order))
            .alias("column_position"),
            F.when(role == SURROGATE, F.concat(name, F.lit(SURROGATE_SUFFIX)))
            .otherwise(name)
            .alias("column_name"),
            role,
        )
    )


def _get_schema_products(tags_df: DataFrame) -> DataFrame:
    product_tags_df = tags_df.filter(
        (F.col("tag_name") == PRODUCT_TAG) & F.col("tag_value").isNotNull()
    )
    return product_tags_df.select(
        F.col("schema_name").alias("table_schema"), F.col("tag_value").alias("product")
    )


def list_tables_to_replicate(
    tables_df: DataFrame, tags_df: DataFrame, exclude: Sequence[str] = CONNECTOR_TABLES
) -> DataFrame:
    """Return the tables not in ``exclude``, each with its schema's ``product`` (null for an untagged schema)."""
    return (
        tables_df.filter(~F.col("table_name").isin(*exclude))
        .join(_get_schema_products(tags_df), "table_schema", "left")
        .distinct()
    )


def with_table_keys(
    tables_df: DataFrame, dictionary_df: DataFrame, dictionary_schema: str
) -> DataFrame:
    """Add the columns from ``get_table_keys``, matching each table's ``product`` to the dictionary's database name."""
    keys_df = get_table_keys(
        dictionary_df.filter(F.col("schema_name") == dictionary_schema)
    )
    keys_df = keys_df.drop("schema_name").withColumnRenamed("database_name", "product")
    return tables_df.join(keys_df, ["product", "table_name"], "left")


def readiness() -> Column:
    """Return the replication status of a ``with_table_keys`` row: ``ready``, or the first reason it is not."""
    return (
        F.when(F.col("product").isNull(), "untagged")
        .when(F.col("primary").isNull(), "undescribed")
        .when(F.size("primary") == 0, "no_key")
        .otherwise("ready")
    )


def build_run_plan(keyed_tables_df: DataFrame) -> DataFrame:
    """Return each schema's tables with their run order, merge keys and readiness."""
    return keyed_tables_df.select(
        "table_schema",
        "table_name",
        F.row_number()
        .over(Window.partitionBy("table_schema").orderBy("table_name"))
        .alias("run_order"),
        "product",
        F.when(F.size("primary") > 0, F.array_join(F.sort_array("primary"), ",")).alias(
            "key_columns"
        ),
        readiness().alias("readiness"),
    )


def list_table_sources(
    tables_df: DataFrame, tags_df: DataFrame, catalog: str
) -> DataFrame:
    """Return the tenant schemas that contain each table of each product, numbered in schema name order."""
    table_window = Window.partitionBy("product", "table_name")
    tagged_df = tables_df.join(_get_schema_products(tags_df), "table_schema").distinct()
    return tagged_df.select(
        "product",
        "table_name",
        "table_schema",
        F.concat(F.lit(f"{catalog}."), "table_schema").alias(SOURCE),
        F.row_number().over(table_window.orderBy("table_schema")).alias("source_no"),
        F.count("*").over(table_window).cast("int").alias("source_count"),
    )


def get_sources_for_table(
    tables_df: DataFrame,
    tags_df: DataFrame,
    catalog: str,
    product: str,
    table_name: str,
) -> DataFrame:
    """Return the distinct sources of one product's table; see ``list_table_sources``."""
    matching_df = tables_df.filter(F.col("table_name") == table_name)
    sources_df = list_table_sources(
        matching_df, tags_df.filter(F.col("tag_value") == product), catalog
    )
    return sources_df.select(SOURCE, "table_schema", "table_name")


def compute_load_order(dictionary_df: DataFrame) -> DataFrame:
    """Return each table's number of ``parents`` and its ``load_level``, which is null in or downstream of a cycle."""
    table_id = F.struct(*TABLE_ID_COLUMNS)
    parent_id = F.struct(
        "database_name", "schema_name", F.trim("fk_ref").alias("table_name")
    )
    levels_df = compute_dependency_levels(
        dictionary_df.select(table_id.alias("node"), parent_id.alias("parent"))
    )
    return levels_df.select("node.*", "parents", F.col("level").alias("load_level"))
