from pathlib import Path
from unittest.mock import Mock

import pytest

from instep.errors import ConfigurationError
from instep.sources.storage import IterationCheckpointer, safe_name, new_temp_path


def fake_cluster_session(conf):
    """Return a mock SparkSession for a YARN cluster. The code under test only reads its configuration."""
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_temp_path_uses_configured_checkpoint_dir():
    assert new_temp_path(
        fake_cluster_session({"spark.checkpoint.dir": "/shared/"}), "rows"
    ).startswith("/shared/rows-")


def test_temp_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        new_temp_path(fake_cluster_session({}), "rows")


def test_safe_name_returns_unique_single_path_segments():
    names = ["a_b", "a/b", "a-2f-b", "..", "{*}", "", "é"]
    segments = {safe_name(name) for name in names}
    assert len(segments) == len(names)
    assert not set("".join(segments)) & set("/.{}*")


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.save(spark.range(3))
    checkpoint_file = Path(first_df.inputFiles()[0].removeprefix("file:"))
    assert checkpoint_file.exists()
    assert checkpointer.save(first_df.union(first_df)).count() == 6
    assert not checkpoint_file.exists()
