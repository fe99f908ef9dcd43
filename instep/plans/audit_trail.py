"""Timestamped audit history of the row-count reports, which are overwritten on every load."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep.errors import MissingTable
from instep.functions.times import moment
from instep.operators.frames import union_all
from instep.operators.joins import lookup
from instep.sources.catalogs import Catalog
from instep.sources.plain import PlainTable

# Schema of the history table. Column names match those used by existing reports and their consumers.
HISTORY_SCHEMA_TEMPLATE = (
    "nome_schema string, nome_table string, qtd_raw {count}, qtd_bronze {count}, "
    "nome_catalog string, data timestamp_ntz"
)


def read_catalog_reports(catalogs: Mapping[str, Catalog]) -> DataFrame:
    """Read and union all reports from the given catalogs, in the format expected by ``collect_reports``."""
    reports = [
        report.withColumn("catalog_name", F.lit(name))
        for name, catalog in catalogs.items()
        for report in catalog.reports()
    ]
    if not reports:
        raise MissingTable(f"There is no report in {', '.join(catalogs)}")
    return union_all(reports)


def collect_reports(
    reports_df: DataFrame, catalogs: Sequence[str], as_of: datetime, history: PlainTable
) -> PlainTable:
    """Append to the history the latest version, written before ``as_of``, of each report in the given catalogs.

    ``reports_df`` may contain multiple versions of a report, distinguished by ``written_at``. Catalogs already
    collected for ``as_of`` are skipped.
    """
    candidates_df = reports_df.filter(
        F.col("catalog_name").isin(*catalogs) & (F.col("written_at") < moment(as_of))
    )
    if history.exists():
        collected_catalogs = (
            history.read()
            .filter(F.col("data") == moment(as_of))
            .select("nome_catalog")
            .distinct()
            .collect()
        )
        candidates_df = candidates_df.filter(
            ~F.col("catalog_name").isin([name for (name,) in collected_catalogs])
        )
    last_writes_df = candidates_df.groupBy("catalog_name", "report_name").agg(
        F.max("written_at").alias("written_at")
    )
    latest_df = lookup(
        candidates_df,
        last_writes_df,
        last_writes_df.columns,
        ["nome_schema", "nome_table"],
        "left_semi",
    )
    counts_df = latest_df.selectExpr(
        "nome_schema",
        "nome_table",
        "qtd_raw",
        "qtd_bronze",
        "catalog_name AS nome_catalog",
    )
    history_schema = StructType.fromDDL(
        HISTORY_SCHEMA_TEMPLATE.format(
            count=reports_df.schema["qtd_raw"].dataType.simpleString()
        )
    )
    return history.append(
        counts_df.withColumn("data", moment(as_of)).to(history_schema)
    )
