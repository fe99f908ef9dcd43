"""Helpers for comparing a job's output with its reference SQL on the same tables."""

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb

from instep.bookkeeping.statements import stated_result


def query_expected_rows(
    data_dir: str, job: Callable, query_name: str | None = None
) -> list[dict]:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        result = connection.sql(stated_result(job, query_name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def to_multiset(rows: list[dict], without: str | None = None) -> Counter:
    """Convert rows to a multiset, preserving column order and rounding floats to nine significant digits."""

    def normalize(value: object) -> object:
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return Counter(
        tuple(
            (name, normalize(value)) for name, value in row.items() if name != without
        )
        for row in rows
    )
