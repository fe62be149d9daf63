"""Test the shared scratch directory and concurrent Spark actions."""

from threading import Barrier
from types import SimpleNamespace

import pytest

from forecourt.scratch import get_scratch_dir
from forecourt.session import map_concurrently


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Build a minimal SparkSession stub for resolving the checkpoint directory."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_scratch_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_stub_session("yarn", {}))


def test_concurrent_tasks_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(2, timeout=60)
    sc.setLocalProperty("forecourt.test", "caller")

    def update_local_property(name: str) -> str:
        inherited = sc.getLocalProperty("forecourt.test")
        sc.setLocalProperty("forecourt.test", f"{inherited} {name}")
        write_barrier.wait()
        return sc.getLocalProperty("forecourt.test")

    assert map_concurrently(spark, update_local_property, "ab") == [
        "caller a",
        "caller b",
    ]
