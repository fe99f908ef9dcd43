"""Build a SparkSession for running the jobs on their own. They produce the same results in any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Commit timestamps are timezone-naive UTC, so load timestamps should use UTC too.
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides skew from adaptive query execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Without this, a small cached batch keeps all its shuffle partitions and writes one small file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A catalog's streams reuse a few hundred generated classes, but the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression dominates planning time for wide merges.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs process their backlog and exit, so the event log is more useful than the live Spark UI.
    "spark.ui.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # On a local filesystem the default manager spawns several shell commands per checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "instep", cores: int | None = None, driver_memory: str = "4g"
) -> SparkSession:
    """Return a session on the cluster that launched the process, or a local one with ``cores`` threads."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if cores:
        resource_settings = {
            "spark.driver.memory": driver_memory,
            "spark.sql.shuffle.partitions": cores,
        }
        builder = builder.master(f"local[{cores}]").config(
            map=LOCAL_SETTINGS | resource_settings
        )
    return builder.getOrCreate()
