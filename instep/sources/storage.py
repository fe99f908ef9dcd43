"""Helpers for the cluster's shared file system and for caching or materializing intermediate results."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from instep.errors import ConfigurationError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def safe_name(name: str) -> str:
    """Escape a data-derived name as a single path segment with no separators or glob characters."""
    return re.sub(r"[^A-Za-z0-9_]", lambda match: f"-{ord(match[0]):x}-", name) or "-"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the base names of the paths that match a glob, in descending path order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return (
        statuses[index].getPath().getName() for index in reversed(range(len(statuses)))
    )


def glob_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the folders that match a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in fs.globStatus(hadoop_path) or []
        if status.isDirectory()
    ]


def get_file_signature(spark: SparkSession, path: str) -> str | None:
    """Return a file's size and modification time for detecting rewrites, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None
    return status and f"{status.getLen()} bytes at {status.getModificationTime()}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a fully written file or folder to its final path, which must not exist."""
    fs, source = _resolve_hadoop_path(spark, draft)
    _, target = _resolve_hadoop_path(spark, path)
    # If a concurrent writer creates the target after the check, Hadoop moves the folder *into* it, so check there too.
    if (
        fs.exists(target)
        or not fs.rename(source, target)
        or exists(spark, f"{path}/{source.getName()}")
    ):
        raise FileExistsError(f"{path} was written by someone else")


@cache
def _get_local_temp_dir() -> str:
    """Return a local temporary folder that is deleted on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="instep-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_temp_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_temp_dir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, so it survives executor loss and has a known size."""
    return _write_and_read(rows, new_temp_path(rows.sparkSession, "rows"))


class IterationCheckpointer:
    """Checkpoints each state of an iterative computation, retaining only the latest."""

    def __init__(self) -> None:
        self._newest: tuple[SparkSession, str] | None = None

    def save(self, state: DataFrame) -> DataFrame:
        """Checkpoint ``state`` and delete the previous checkpoint, whose DataFrame can no longer be read."""
        checkpoint_path = new_temp_path(state.sparkSession, "pass")
        checkpoint_df = _write_and_read(state, checkpoint_path)
        self.close()
        self._newest = state.sparkSession, checkpoint_path
        return checkpoint_df

    def close(self) -> None:
        """Delete the latest checkpoint."""
        if self._newest:
            fs, hadoop_path = _resolve_hadoop_path(*self._newest)
            fs.delete(hadoop_path, True)
            self._newest = None


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so it can be recomputed after executor loss."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
