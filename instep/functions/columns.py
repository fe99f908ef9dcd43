"""Helpers for quoting column names and building expressions.

Expressions built for every batch, or for every column of a wide table, are written as SQL strings: each
``Column`` operation takes several JVM calls, while an entire SQL expression takes only one.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from instep.errors import ConfigurationError

Expression = str | Column


def quote_identifier(name: str, qualifier: str | None = None) -> str:
    """Quote a column name, optionally qualified by a table alias or struct. Source names may contain dots or spaces."""
    identifier = "`" + name.replace("`", "``") + "`"
    return f"{qualifier}.{identifier}" if qualifier else identifier


def quote_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def escape_braces(sql: str) -> str:
    """Escape braces so that ``SparkSession.sql`` does not treat them as placeholders."""
    return sql.replace("{", "{{").replace("}", "}}")


def columns(names: Iterable[str], qualifier: str | None = None) -> list[str]:
    """Apply ``quote_identifier`` to each name, for use wherever column arguments are accepted."""
    return [quote_identifier(name, qualifier) for name in names]


def column_list_sql(names: Iterable[str], qualifier: str | None = None) -> str:
    """Build a comma-separated SQL list of quoted column names."""
    return ", ".join(columns(names, qualifier))


def column(name: str, qualifier: str | None = None) -> Column:
    """Return the column with exactly this name."""
    return F.expr(quote_identifier(name, qualifier))


def expression(expr: Expression) -> Column:
    """Convert a SQL string to a Column. Columns are returned unchanged."""
    return F.expr(expr) if isinstance(expr, str) else expr


def all_not_null_sql(names: Iterable[str]) -> str:
    """Build a SQL predicate that is true if all of the columns are non-null."""
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in columns(names)) + ")"


def all_equal_sql(names: Iterable[str], left: str, right: str) -> str:
    """Build a SQL predicate that is true if all columns are equal between two table aliases. Not null-safe."""
    return (
        "("
        + " AND ".join(
            f"{quote_identifier(name, left)} = {quote_identifier(name, right)}"
            for name in names
        )
        + ")"
    )


def any_differ_sql(names: Iterable[str], left: str, right: str) -> str:
    """Build a null-safe SQL predicate that is true if any column differs between two table aliases or structs."""
    return (
        "("
        + " OR ".join(
            f"{quote_identifier(name, left)} IS DISTINCT FROM {quote_identifier(name, right)}"
            for name in names
        )
        + ")"
    )


def concat_matching_labels(conditions: Mapping[str, Expression]) -> Column:
    """Return the labels whose condition is true, in order and comma-separated, or null if none match."""
    labels = [
        F.when(expression(condition), label) for label, condition in conditions.items()
    ]
    return F.nullif(F.concat_ws(",", *labels), F.lit(""))


def total(amount: Expression) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.zeroifnull(F.sum(amount))


def require_keys(keys: Sequence[str]) -> None:
    """Raise ``ConfigurationError`` unless ``keys`` is a non-empty list of column names."""
    if isinstance(keys, str) or not keys:
        raise ConfigurationError(
            f"A key must be a non-empty list of column names, not {keys!r}"
        )
