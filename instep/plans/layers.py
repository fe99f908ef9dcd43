"""Run a medallion pipeline (raw, bronze, silver, gold) as a single job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from instep.functions.changes import DELETE, OPERATION
from instep.functions.columns import Expression, columns, expression
from instep.operators.history import Versioning
from instep.operators.merge import Merge
from instep.sources.catalogs import RawTable
from instep.sources.tables import KeyedTable
from instep.sources.versions import Declaration
from instep.streaming.dimensions import DimensionStream
from instep.streaming.replica import Connector, Replica
from instep.streaming.silver import SilverStream

_IS_SELECTED = "__wanted"


@dataclass(frozen=True, kw_only=True)
class Layers:
    """A bronze replica, the silver entity derived from it, and a gold dimension with that entity's history.

    Each layer reads only the upstream layer's change feed and has its own checkpoint, so a restart resumes
    at the layer that did not finish. Silver emits a change only when the entity's values actually change.

    Attributes:
        entity: Silver's non-key columns, as expressions over a bronze row.
        where: Predicate that selects the entity's bronze rows. A row that no longer matches is deleted.
    """

    raw: RawTable
    bronze: KeyedTable
    silver: KeyedTable
    gold: KeyedTable
    checkpoints: str
    keys: Sequence[str]
    entity: Mapping[str, Expression]
    where: Expression = "true"
    connector: Connector = Connector()

    def run(self, at: datetime | None = None) -> KeyedTable:
        """Propagate new raw changes to gold. New dimension versions are effective from ``at`` (default: now)."""
        replica = Replica(
            self.bronze, self.keys, connector=self.connector, commit_time=at
        )
        replica.follow(self.raw, f"{self.checkpoints}/bronze")
        self._silver_stream(at).run()
        return DimensionStream(
            source=self.silver.feed(),
            checkpoint=f"{self.checkpoints}/gold",
            dimension=self.gold,
            rule=Versioning(self.keys, list(self.entity)),
        ).run()

    def _silver_stream(self, at: datetime | None) -> SilverStream:
        entity_cols = [
            expression(expr).alias(name) for name, expr in self.entity.items()
        ]
        return SilverStream(
            source=self.bronze.feed(),
            checkpoint=f"{self.checkpoints}/silver",
            keys=self.keys,
            derive={**self.entity, _IS_SELECTED: self.where},
            target=self.silver,
            declared=Declaration(
                self.bronze.read().select(*columns(self.keys), *entity_cols).schema,
                self.keys,
            ),
            merge=Merge.of_changes(
                self.keys,
                removal=f"s.{OPERATION} = '{DELETE}' OR s.{_IS_SELECTED} IS NOT TRUE",
                assign=[*self.keys, *self.entity],
                skip_unchanged=True,
                unique_source=True,
            ),
            commit_time=at,
        )
