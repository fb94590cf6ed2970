"""Tests for scratch directories, checkpointing and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from riverflow import runtime


def make_stub_session(master: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialise_and_checkpoint_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path
        for path in runtime.materialise(spark.range(3), "numbers").inputFiles()
    )
    assert runtime.checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    assert runtime.get_shared_folder(make_stub_session("local[2]"))
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(make_stub_session(master))


def test_run_concurrently_preserves_order_and_propagates_local_properties_and_errors(
    spark,
):
    spark.sparkContext.setLocalProperty("study", "valley")
    results = runtime.run_concurrently(
        spark,
        lambda: spark.sparkContext.getLocalProperty("study"),
        spark.range(2).count,
    )
    assert results == ["valley", 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
