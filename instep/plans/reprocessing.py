"""Reprocess silver and gold when a business rule changes, without re-ingesting the source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from instep.functions.changes import DELETE, OPERATION
from instep.functions.columns import columns, quote_identifier
from instep.operators.diff import diff_snapshots
from instep.operators.merge import Merge
from instep.sources.journal import Journal
from instep.sources.tables import KeyedTable
from instep.sources.versions import Declaration
from instep.streaming.aggregates import aggregate_groups, refresh_groups
from instep.streaming.silver import SilverStream

_IS_SELECTED = "__wanted"


@dataclass(frozen=True, kw_only=True)
class RuledMart:
    """A silver table of the bronze rows matching a rule, and a gold table that aggregates ``figures`` by ``groups``.

    Attributes:
        entity: Silver's columns other than the bronze key, as SQL expressions over a bronze row.
    """

    bronze: KeyedTable
    silver: KeyedTable
    gold: KeyedTable
    checkpoints: str
    entity: Mapping[str, str]
    groups: Sequence[str]
    figures: Mapping[str, str]

    @property
    def rule(self) -> str | None:
        """The rule used by the latest run, or None before the first run."""
        return self._journal.last().get("rule")

    def run(self, rule: str, rebuild: bool = False) -> KeyedTable:
        """Propagate new bronze changes to gold, first rebuilding silver and gold from bronze if needed.

        A rebuild runs on request, if the rule changed since the last run, or if the last rebuild did not finish.
        Bronze is never modified. Consumers of the silver and gold change feeds see only the rows a rebuild changed.
        """
        rebuild_state = self._journal.last()
        if (
            rebuild
            or rebuild_state.get("rule") != rule
            or "bronze" not in rebuild_state
        ):
            rebuild_state = self._rebuild(rule)
        keys = self.bronze.keys
        SilverStream(
            source=self.bronze.feed().from_version(rebuild_state["bronze"] + 1),
            checkpoint=f"{self.checkpoints}/silver",
            keys=keys,
            derive={**self.entity, _IS_SELECTED: rule},
            target=self.silver,
            merge=Merge.of_changes(
                keys,
                removal=f"s.{OPERATION} = '{DELETE}' OR s.{_IS_SELECTED} IS NOT TRUE",
                assign=[*keys, *self.entity],
                skip_unchanged=True,
            ),
        ).run()
        checkpoint = f"{self.checkpoints}/gold"
        return refresh_groups(
            self.silver,
            checkpoint,
            self.gold,
            self.groups,
            self.figures,
            rebuild_state["silver"] + 1,
        )

    @property
    def _journal(self) -> Journal:
        return Journal(self.bronze.spark, f"{self.checkpoints}/rebuilds")

    def _rebuild(self, rule: str) -> dict:
        """Recompute silver and gold, and record the bronze and silver versions after which the streams resume."""
        self._journal.add({"rule": rule})
        bronze_version = self.bronze.version
        keys = self.bronze.keys
        entity_exprs = [
            f"{expr} AS {quote_identifier(name)}" for name, expr in self.entity.items()
        ]
        silver_df = (
            self.bronze.read().filter(rule).selectExpr(*columns(keys), *entity_exprs)
        )
        self.silver.ensure(Declaration(silver_df.schema, keys)).commit(
            diff_snapshots(self.silver.read(), silver_df, keys)
        )
        gold_df = aggregate_groups(self.silver.read(), self.groups, self.figures)
        self.gold.ensure(Declaration(gold_df.schema, self.groups))
        self.gold.commit(diff_snapshots(self.gold.read(), gold_df, self.groups))
        rebuild_state = {
            "rule": rule,
            "bronze": bronze_version,
            "silver": self.silver.version,
        }
        self._journal.add(rebuild_state)
        return rebuild_state
