import math
import os
from unittest.mock import patch

import pytest
from hypothesis import HealthCheck, settings

from instep.operators import skew
from instep.session import build_session
from instep.sources import tables, versions
from tests.support import NO_BROADCASTS, Workspace, class_folder, configured

# Each Hypothesis example runs Spark jobs, so use a small, deterministic set of examples.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    class_path = filter(
        None,
        [os.environ.get("SPARK_DIST_CLASSPATH"), str(class_folder(tmp_path_factory))],
    )
    with patch.dict(os.environ, SPARK_DIST_CLASSPATH=os.pathsep.join(class_path)):
        session = build_session("instep-tests", cores=8)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder of the sample tables"
    )


@pytest.fixture
def space(spark, tmp_path):
    return Workspace(spark, str(tmp_path))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small inputs through the large-data code paths: salted joins, hot key splitting and pruned merges."""
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    monkeypatch.setattr(skew, "LANES_PER_PARTITION", 100)
    monkeypatch.setattr(versions, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(tables, "MINOR_SHARE", math.inf)
    with configured(spark, NO_BROADCASTS):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test both with and without ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
