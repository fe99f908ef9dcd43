"""Partition a multi-tenant feed so that it is read only once, even though each tenant has its own stream."""

from dataclasses import replace
from hashlib import sha256
from threading import Lock

from instep.sources.catalogs import RawTable
from instep.sources.feeds import Source
from instep.streaming.recovery import resume


class TenantSplitter:
    """Writes new rows from shared feeds under ``folder``, partitioned by tenant, once per run."""

    def __init__(self, folder: str) -> None:
        self._folder, self._lock = folder, Lock()
        self._split: dict[str, Source] = {}

    def own_files(self, raw_table: RawTable) -> RawTable:
        """Return the raw table, redirected to the tenant's partition if it reads from a shared feed."""
        source = raw_table.source
        if not source.tenant or not source.is_feed or source.inserted_at:
            return raw_table
        with self._lock:
            if source.path not in self._split:
                self._split[source.path] = self._partitioned(
                    source.unrestricted(), source.tenant[0]
                )
        restrictions = {name: getattr(source, name) for name in Source.RESTRICTIONS}
        return replace(
            raw_table, source=replace(self._split[source.path], **restrictions)
        )

    def _partitioned(self, feed: Source, tenant_column: str) -> Source:
        if f"/{tenant_column}=" in (feed.first_file() or ""):
            return feed
        # Reloading the shared feed creates a new directory, which each tenant detects as a reload of its own source.
        folder = f"{self._folder}/{sha256(feed.path.encode()).hexdigest()[:16]}"
        checkpoint = resume(RawTable(feed), [], folder, purge=None).checkpoint
        writer = (
            feed.stream()
            .writeStream.trigger(availableNow=True)
            .partitionBy(tenant_column)
        )
        writer.start(
            f"{checkpoint}_rows", "parquet", checkpointLocation=checkpoint
        ).awaitTermination()
        df = feed.template()
        return Source(
            feed.spark,
            f"{checkpoint}_rows",
            df.drop(tenant_column).schema.add(df.schema[tenant_column]),
        )
