"""Reference SQL queries for validating job results against an independent engine.

The queries are ``.sql`` files next to the job's module, written in DuckDB's dialect. They read the landed
tables by name, along with the relations that ``relations.sql`` derives from them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def stated_result(job: Callable, name: str | None = None) -> str | None:
    """Return the reference query named after a job, or None if its result cannot be expressed in SQL.

    ``name`` selects another query in the same directory, such as the exact version of an approximate job.
    """
    query_path = Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")
    if not query_path.exists():
        return None
    relations_sql = Path(__file__).with_name("relations.sql").read_text()
    return f"{relations_sql}SELECT * FROM (\n{query_path.read_text()})"
