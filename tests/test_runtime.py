"""Tests for scratch storage and concurrent task execution."""

from types import SimpleNamespace

import pytest

from gridledger.plans.drills import SimulatedCrash, stop
from gridledger.runtime.concurrency import run_concurrently
from gridledger.runtime.scratch import materialize, create_scratch_dir


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(fake_spark, "step")


def test_failed_task_does_not_cancel_other_tasks(spark):
    results = []
    with pytest.raises(SimulatedCrash):
        run_concurrently(
            spark, lambda: stop("first"), lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
