"""Helpers for analyzing user-supplied conditions with Spark's SQL parser."""

from functools import lru_cache

from pyspark.sql import SparkSession

from instep.functions.columns import Expression


def as_sql(expr: Expression) -> str:
    """Convert a Column to a SQL string. Strings are returned unchanged."""
    return (
        expr
        if isinstance(expr, str)
        else SparkSession.active()._jsparkSession.expression(expr._jc).sql()
    )


def _parse_expression(condition: str):
    return (
        SparkSession.active()
        ._jsparkSession.sessionState()
        .sqlParser()
        .parseExpression(condition)
    )


def _get_children(node) -> list:
    children = node.children()
    return [children.apply(i) for i in range(children.size())]


def _get_name_parts(node) -> tuple[str, str]:
    is_qualified_column = (
        node.nodeName() == "UnresolvedAttribute" and node.nameParts().size() == 2
    )
    return (
        (node.nameParts().head().lower(), node.nameParts().last())
        if is_qualified_column
        else ("", "")
    )


@lru_cache(maxsize=1024)
def equalities(
    condition: str, left: str, right: str
) -> tuple[tuple[str, str] | None, ...]:
    """Split a condition on AND and return each predicate's equi-join keys as a (left, right) column pair.

    A predicate that is not a column equality between the aliases ``left`` and ``right`` maps to None.
    """

    def extract_join_keys(node) -> list[tuple[str, str] | None]:
        operator = node.prettyName().strip("`").lower()
        if operator == "and":
            return [
                key_pair
                for child in _get_children(node)
                for key_pair in extract_join_keys(child)
            ]
        column_by_alias = (
            dict(map(_get_name_parts, _get_children(node)))
            if operator in ("equalto", "=")
            else {}
        )
        return [
            (
                (column_by_alias[left], column_by_alias[right])
                if column_by_alias.keys() == {left, right}
                else None
            )
        ]

    return tuple(extract_join_keys(_parse_expression(condition)))


@lru_cache(maxsize=1024)
def reads_only(condition: str, side: str) -> bool:
    """Check whether a condition is guaranteed to reference only literals and columns of the alias ``side``."""

    def references_only_side(node) -> bool:
        if children := _get_children(node):
            return all(map(references_only_side, children))
        return node.nodeName() == "Literal" or _get_name_parts(node)[0] == side

    return references_only_side(_parse_expression(condition))
