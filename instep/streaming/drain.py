"""Run a streaming query until all available data has been processed."""

import json
import logging
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from instep.functions.changes import COMMIT_TIMESTAMP
from instep.operators.frames import has_rows
from instep.sources import storage
from instep.sources.journal import Journal
from instep.sources.versions import Batch

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, Batch], object]


def drain(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    query_name: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` on every non-empty micro-batch since the last checkpoint, then stop.

    After a crash, Spark replays the last micro-batch with the same ``Batch``. Handlers pass it to their
    writes for exactly-once semantics. Handler exceptions are re-raised unwrapped.
    """
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if has_rows(batch_df):
                logger.info("Applying batch %d of %s", batch_id, checkpoint)
                handler(
                    batch_df,
                    Batch(stream_id(batch_df.sparkSession, checkpoint), batch_id),
                )
        except Exception as exc:
            errors.append(exc)
            raise

    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    query = writer.start(checkpointLocation=checkpoint, queryName=query_name)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
    return query


def drain_in_order(feed: DataFrame, checkpoint: str, handler: BatchHandler) -> None:
    """Run ``drain`` for a last-write-wins handler, logging a warning for each batch with out-of-order commits."""
    timestamp_bounds = (
        F.expr(f"string({agg}({COMMIT_TIMESTAMP})) AS {agg}") for agg in ("min", "max")
    )
    query = drain(feed.observe("commits", *timestamp_bounds), checkpoint, handler)
    journal = Journal(feed.sparkSession, f"{checkpoint}/order")
    for progress in query.recentProgress:
        if (commit_range := progress.observedMetrics.get("commits")) and commit_range[
            "max"
        ]:
            high_watermark = journal.last().get("reached", "")
            if commit_range["min"] < high_watermark:
                message = "Batch %d of %s goes back from %s to %s, so old changes may have replaced newer rows"
                logger.warning(
                    message,
                    progress.batchId,
                    checkpoint,
                    high_watermark,
                    commit_range["min"],
                )
            journal.add({"reached": max(high_watermark, commit_range["max"])})


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Return the query ID stored in a checkpoint. Unlike the path, it changes when the checkpoint is recreated."""
    return json.loads(storage.read_text(spark, f"{checkpoint}/metadata"))["id"]
