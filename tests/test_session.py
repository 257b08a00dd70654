"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

import os

from types import SimpleNamespace

import pytest

from synopflow.session import new_run_dir, work_dir


def test_work_dir_follows_checkpoint_setting(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert work_dir(spark).startswith(configured)


def test_run_dirs_are_fresh_and_inside_work_dir(spark):
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(work_dir(spark)) and os.path.isdir(first) and not os.listdir(first)


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(
        master="spark://host:7077", getCheckpointDir=lambda: None, getConf=lambda: SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(SimpleNamespace(sparkContext=context))
