"""Test checkpoint directory resolution and concurrent execution within a Spark session."""

from types import SimpleNamespace

import pytest

from barloom.session import run_concurrently
from barloom.sources import scratch


def mock_cluster_session(conf):
    """Return a mock SparkSession with a non-local (YARN) master."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    configured_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_cluster_session({}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
