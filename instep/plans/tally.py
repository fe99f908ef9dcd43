"""Track a raw table's row count incrementally, without rescanning its change feed for every report."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.functions.changes import (
    COMMIT_VERSION,
    DELETE,
    FEED_COLUMNS,
    is_change,
    is_clear,
    is_type,
)
from instep.functions.columns import columns
from instep.operators.frames import union_all
from instep.operators.merge import Merge, copy_assignments
from instep.sources.catalogs import RawTable
from instep.sources.journal import Journal
from instep.sources.named import MergeTarget
from instep.sources.tables import KeyedTable
from instep.sources.versions import Batch, Declaration
from instep.streaming.drain import stream_id


@dataclass(frozen=True)
class KeyTracker:
    """Maintains a narrow state table per stream: whether each key's raw row is live, and its last changed batch.

    The state is computed independently of the replica, so reconciling their counts is a valid check on the replica.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    flag: str

    def note(self, batch_df: DataFrame, batch: Batch) -> None:
        """Upsert the per-key state from a micro-batch of the change feed."""
        change = F.when(
            is_change(),
            F.struct(
                *FEED_COLUMNS, (is_clear(self.flag) & ~is_type(DELETE)).alias("live")
            ),
        )
        updates_df = batch_df.groupBy(columns(self.keys)).agg(
            F.max(change)["live"].alias("__is_live"),
            F.max(F.when(is_change(), F.lit(batch.number).cast("long"))).alias(
                "__batch"
            ),
            F.max(COMMIT_VERSION).alias("__version"),
        )
        max_assignments = {
            name: f"greatest(s.{name}, t.{name})" for name in ("__batch", "__version")
        }
        assignments = (
            copy_assignments(*self.keys)
            | max_assignments
            | {"__is_live": "coalesce(s.__is_live, t.__is_live)"}
        )
        state_table = self._table(batch.writer).ensure(
            Declaration(updates_df.schema, self.keys)
        )
        state_table.merge(
            updates_df,
            Merge("update_insert", self.keys, assignments, unique_source=True),
            batch,
            like=batch_df,
        )

    def figures(
        self, raw: RawTable, checkpoint: str, replica: MergeTarget
    ) -> dict[str, int | None]:
        """Return a table's report metrics. Feed-based counts are reused without a scan if there is no new batch."""
        journal = Journal(self.spark, f"{self.folder}/figures")
        state_table = self._table(stream_id(self.spark, checkpoint))
        last_entry = journal.last()
        counted_from_feed = raw.source.is_feed and not raw.snapshot
        cache_key = [
            state_table.path,
            state_table.version,
            replica.version if isinstance(replica, KeyedTable) else None,
        ]
        if (
            counted_from_feed
            and last_entry.get("moment") == cache_key
            and None not in cache_key
        ):
            return last_entry["figures"] | {"changed_keys": 0}

        last_reported_batch = (
            last_entry["batch"]
            if last_entry and last_entry["moment"][0] == state_table.path
            else -1
        )
        default_exprs = (
            "false AS __is_live",
            "-1L AS __batch",
            "bigint(NULL) AS __version",
        )
        dfs = [replica.read().selectExpr("true AS in_bronze", *default_exprs)]
        if state_table.exists():
            dfs.append(
                state_table.read().select(
                    "__batch",
                    *(["__is_live", "__version"] if counted_from_feed else []),
                )
            )
        if not counted_from_feed:
            dfs.append(
                raw.rows(self.keys).select(is_clear(self.flag).alias("__is_live"))
            )
        metrics_df = union_all(dfs).selectExpr(
            "count_if(__is_live) AS qtd_raw",
            "count(in_bronze) AS qtd_bronze",
            "max(__version) AS last_version",
            f"count_if(__batch > {last_reported_batch}) AS changed_keys",
            "coalesce(max(__batch), -1) AS batch",
        )
        metrics = metrics_df.first().asDict()
        journal.add(
            {"moment": cache_key, "batch": metrics.pop("batch"), "figures": metrics}
        )
        return metrics

    def _table(self, writer_id: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{writer_id}")
