"""Orchestrate the end-to-end load of one silver entity."""

from collections.abc import Sequence
from dataclasses import dataclass

from instep.errors import ConfigurationError
from instep.plans.staging import StagedJoin
from instep.sources.named import MergeTarget
from instep.streaming.silver import SilverStream


@dataclass(frozen=True, kw_only=True)
class EntityCycle:
    """Runs the jobs that share an entity's target and staging table, in an order that keeps both consistent.

    Each stream has its own checkpoint and the resolving step is idempotent, so the cycle can be restarted after an
    interruption at any point.

    Attributes:
        staging: Writes the main table's changes to the staging table.
        dependent: Streams for the required parent tables. They may cascade parent deletes to the staging table.
        descriptive: Streams that refresh the columns sourced from other tables.
        resolving: Moves staged rows into the target once their parents exist.
    """

    staging: SilverStream
    dependent: Sequence[SilverStream] = ()
    descriptive: Sequence[SilverStream] = ()
    resolving: StagedJoin

    def __post_init__(self) -> None:
        stage_path = self.resolving.stage.path
        target_path = self.resolving.target.path
        if self.staging.target.path != stage_path:
            raise ConfigurationError(f"The staging stream must fill {stage_path}")
        if any(
            stream.target.path != target_path
            for stream in (*self.dependent, *self.descriptive)
        ):
            raise ConfigurationError(
                f"Dependent and descriptive streams must merge into {target_path}"
            )

    def run(self) -> MergeTarget:
        """Apply new changes from all feeds, resolve the staged rows, and return the target."""
        self.resolving.target.ensure(self.resolving.declared)
        for stream in (self.staging, *self.dependent, *self.descriptive):
            stream.run()
        return self.resolving.run()
