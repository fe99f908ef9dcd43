"""Silver layer: business tables updated from one or more change feeds through configurable merges."""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.errors import ConfigurationError
from instep.functions.changes import CHANGE_TYPE, COMMIT_TIMESTAMP, OPERATION, is_change
from instep.functions.columns import Expression, expression, require_keys
from instep.functions.conditions import reads_only
from instep.operators.changes import get_latest_changes, get_retracted_values
from instep.operators.frames import Transform, has_rows
from instep.operators.merge import MatchCondition, Merge
from instep.sources.feeds import Source
from instep.sources.named import MergeTarget
from instep.sources.storage import cached
from instep.sources.versions import Batch, Declaration
from instep.streaming.drain import drain

LOADED_AT_COLUMN = "_silverUpdateDate"

# A micro-batch holds only part of the source, so streams cannot run merges that need a full snapshot.
STREAM_MERGE_KINDS = (
    "update",
    "delete_update",
    "update_insert",
    "delete_update_insert",
)


@dataclass(frozen=True)
class Cascade:
    """Deletes pending staging rows that match a batch by ``on`` and satisfy ``delete_if``, if set."""

    stage: MergeTarget
    on: MatchCondition
    delete_if: str | None = None

    def apply(self, df: DataFrame, batch: Batch) -> None:
        """Propagate a batch's deletes to the staging table.

        If ``delete_if`` references only the source, deletes are filtered and cached first so that Spark plans with
        their actual size. A small set avoids skew sampling and a shuffle of the table; an empty set skips reading it.
        """
        delete_spec = Merge("delete", self.on, delete_if=self.delete_if)
        if delete_spec.delete_if and reads_only(delete_spec.delete_if, "s"):
            df = df.alias("s").filter(delete_spec.delete_if)
        with cached(df):
            if has_rows(df):
                self.stage.merge(df, delete_spec, batch)


@dataclass(frozen=True, kw_only=True)
class FeedJob:
    """Base class for silver streams, defining the change source, filtering and deduplication.

    Attributes:
        keys: The source's key columns. Each batch is deduplicated to the latest change per key.
        where: Filter applied to the feed before deduplication.
        order_by: Column that determines the latest change, instead of commit order.
        derive: Derived columns to compute for each change.
        name: The name of the streaming query.
    """

    source: Source
    checkpoint: str
    keys: Sequence[str]
    where: Expression | None = None
    order_by: str | None = None
    derive: Mapping[str, Expression] = field(default_factory=dict)
    name: str | None = None

    def __post_init__(self) -> None:
        require_keys(self.keys)

    def _stream(self) -> DataFrame:
        stream = self.source.change_stream()
        if self.where is not None:
            stream = stream.filter(self.where)
        return stream.drop(OPERATION).withColumns(
            {name: expression(value) for name, value in self.derive.items()}
        )


def as_merge_source(changes: DataFrame) -> DataFrame:
    """Rename the change type column to ``_operation``, drop the commit timestamp and add the load time."""
    renamed_df = changes.withColumnRenamed(CHANGE_TYPE, OPERATION).drop(
        COMMIT_TIMESTAMP
    )
    return renamed_df.withColumn(LOADED_AT_COLUMN, F.current_timestamp())


@dataclass(frozen=True, kw_only=True)
class SilverStream(FeedJob):
    """Merges one feed into a silver table. Streams can share a table sequentially, each setting its own columns.

    Attributes:
        declared: Table definition used to create the target if it does not exist.
        enrich: Joins the latest changes to other tables before the merge.
        cascade: Propagates deletes to a staging table of pending rows after the merge.
        commit_time: Overrides the current time as the commit timestamp in the target's change feed, for backfills.
    """

    target: MergeTarget
    merge: Merge
    declared: Declaration | None = None
    enrich: Transform | None = None
    cascade: Cascade | None = None
    commit_time: datetime | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.merge.kind not in STREAM_MERGE_KINDS:
            raise ConfigurationError(
                f"A stream's merge type must be one of {', '.join(STREAM_MERGE_KINDS)}"
            )
        if self.enrich is not None and not callable(self.enrich):
            raise ConfigurationError(
                "An enrichment must be a function of the batch, such as a LookupStep or a SqlStep"
            )

    def run(self) -> MergeTarget:
        """Apply all unprocessed changes and return the target."""
        changes = self._stream().filter(is_change())
        self.target.ensure(self.declared)
        drain(
            changes, self.source.checkpoint_in(self.checkpoint), self._apply, self.name
        )
        return self.target

    def _apply(self, changes: DataFrame, batch: Batch) -> None:
        latest_df = as_merge_source(
            get_latest_changes(changes, self.keys, self.order_by)
        )
        with cached(latest_df) if self.enrich or self.cascade else nullcontext():
            source_df = self.enrich(latest_df) if self.enrich else latest_df
            merge_spec = (
                self.merge if self.enrich else self.merge.for_source_keyed_by(self.keys)
            )
            self.target.merge(
                source_df, merge_spec, batch, at=self.commit_time, like=changes
            )
            if self.cascade and self.cascade.stage.exists():
                self.cascade.apply(source_df, batch)


@dataclass(frozen=True)
class ImageStage:
    """A staging table's definition and the upsert that populates it."""

    declared: Declaration
    merge: Merge

    def __post_init__(self) -> None:
        if self.merge.kind != "update_insert":
            raise ConfigurationError(
                "An image stage keeps deletes as rows, so its merge type must be update_insert"
            )


@dataclass(frozen=True, kw_only=True)
class ImageStream(FeedJob):
    """Stages a feed's pre-images and post-images for jobs that must handle join key changes.

    Attributes:
        target: The table that the staging tables belong to and are named after. This stream does not write to it.
        postimage: Receives the latest change for each key, including deletes.
        preimage: Receives a key's pre-batch row if its ``compared`` values are no longer current.
    """

    target: MergeTarget
    postimage: ImageStage | None = None
    preimage: ImageStage | None = None
    compared: Sequence[str] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        if not (self.postimage or self.preimage):
            raise ConfigurationError(
                "An image stream needs a post-image stage, a pre-image stage or both"
            )
        if self.preimage and not self.compared:
            raise ConfigurationError("A pre-image stage needs the columns to compare")

    @property
    def postimages(self) -> MergeTarget:
        """The staging table for the latest changes."""
        return self.target.beside("_postimage")

    @property
    def preimages(self) -> MergeTarget:
        """The staging table for retracted values."""
        return self.target.beside("_preimage")

    def run(self) -> Self:
        """Stage all unprocessed changes."""
        changes = self._stream()
        if self.postimage:
            self.postimages.ensure(self.postimage.declared)
        if self.preimage:
            self.preimages.ensure(self.preimage.declared)
        changes_to_stage = changes if self.preimage else changes.filter(is_change())
        drain(
            changes_to_stage,
            self.source.checkpoint_in(self.checkpoint),
            self._apply,
            self.name,
        )
        return self

    def _apply(self, df: DataFrame, batch: Batch) -> None:
        if self.postimage and has_rows(df.filter(is_change())):
            latest_df = as_merge_source(
                get_latest_changes(df, self.keys, self.order_by)
            )
            self.postimages.merge(
                latest_df, self.postimage.merge.for_source_keyed_by(self.keys), batch
            )
        if self.preimage:
            with cached(
                as_merge_source(
                    get_retracted_values(df, self.keys, self.compared, self.order_by)
                )
            ) as prior_df:
                if has_rows(prior_df):
                    self.preimages.merge(
                        prior_df,
                        self.preimage.merge.for_source_keyed_by(self.keys),
                        batch,
                    )
