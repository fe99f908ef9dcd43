"""Steps that add to changes what other tables know, before they are merged."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from instep.errors import ConfigurationError
from instep.functions.columns import quote_identifier, require_keys, escape_braces
from instep.operators.frames import Transform
from instep.operators.joins import lookup
from instep.sources.named import NamedTable
from instep.sources.versions import VersionedTable


@dataclass(frozen=True)
class LookupStep:
    """Joins rows to their parent in a table, in a way that stays balanced when one parent has most of them.

    Attributes:
        select: SQL for the parent's columns, among them those in ``on`` under the names that the rows use.
        spread_by: The key of the rows.
    """

    table: VersionedTable | NamedTable
    select: Sequence[str]
    on: Sequence[str]
    spread_by: Sequence[str]
    how: str = "left"

    def __post_init__(self) -> None:
        require_keys(self.on)
        require_keys(self.spread_by)

    def __call__(self, rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Join the rows. ``like`` is the same rows before other joins, whose keys are cheaper to read."""
        keys = like if like is not None and set(self.on) <= set(like.columns) else rows
        # The table can be narrowed only by columns that it has under the names in ``on``.
        parents = (
            self.table.read_near(keys, self.on)
            if set(self.on) <= set(self.select)
            else self.table.read()
        )
        return lookup(
            rows,
            parents.selectExpr(*self.select),
            self.on,
            self.spread_by,
            self.how,
            like=keys,
        )


@dataclass(frozen=True)
class SqlStep:
    """Any query over the rows, which it calls ``view``, and over ``tables`` under their names.

    The names exist only inside the query, so jobs that run side by side can use the same ones. Each is a plain
    scan, so adaptive execution splits a hot key in a direct join of two of them.
    """

    query: str
    view: str
    tables: Mapping[str, VersionedTable | NamedTable] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not (self.query and self.view):
            raise ConfigurationError(
                "A SQL step needs both a query and the view name that the query reads"
            )

    def __call__(self, rows: DataFrame) -> DataFrame:
        # A batch belongs to its stream's own session, and all inputs of a query must share one.
        session = rows.sparkSession
        inputs = {
            name: type(table)(session, table.path).read()
            for name, table in self.tables.items()
        }
        inputs[self.view] = rows
        names = ", ".join(
            f"{quote_identifier(name)} AS (SELECT * FROM {{input{index}}})"
            for index, name in enumerate(inputs)
        )
        query = escape_braces(self.query.strip().rstrip(";"))
        frames = {f"input{index}": frame for index, frame in enumerate(inputs.values())}
        return session.sql(f"WITH {names} SELECT * FROM (\n{query}\n)", **frames)


def chain_transforms(*steps: Transform) -> Transform:
    """One step that runs these in order.

    A left lookup keeps every row, so the next lookup examines its keys without running that join again.
    """

    def run(rows: DataFrame) -> DataFrame:
        unjoined = rows
        for step in steps:
            is_lookup = isinstance(step, LookupStep)
            rows = step(rows, like=unjoined) if is_lookup else rows.transform(step)
            if not (is_lookup and step.how == "left"):
                unjoined = rows
        return rows

    return run
