"""Tests for scratch directories and materialization of intermediate data."""

import tempfile
from unittest.mock import Mock

import pytest

from railhouse.scratch import scratch_folder, materialize_parquet


def make_session(master, conf):
    spark = Mock(conf=conf)
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    spark = make_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first = scratch_folder(spark, "step")
    second = scratch_folder(spark, "step")
    assert first.startswith("hdfs:///shared/step_")
    assert first != second


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_session("yarn", {}), "step")


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    spark = make_session("local[2]", {})
    assert scratch_folder(spark, "step").startswith(str(tmp_path))
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_materialized_rows_are_computed_once(spark):
    df = materialize_parquet(
        spark.range(3).selectExpr("id", "reflect('java.lang.System', 'nanoTime') AS at")
    )
    assert sorted(df.collect()) == sorted(df.collect())
