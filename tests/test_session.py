"""Tests for working folders and concurrent step execution."""

from __future__ import annotations

import time
from types import SimpleNamespace

import pytest

from caseline.session import run_concurrently, new_working_folder


def make_fake_session(master: str, conf: dict[str, str]):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_working_folder(cluster_session, "job").startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_working_folder(make_fake_session("yarn", {}), "job")


def test_local_session_uses_unique_working_folders_under_one_root():
    session = make_fake_session("local[2]", {})
    (first_root, first), (second_root, second) = (
        new_working_folder(session, "job").rsplit("/", 1) for _ in "12"
    )
    assert first_root == second_root and first != second


def test_concurrent_steps_inherit_job_group_and_finish_when_one_fails(spark):
    context, job_group_ids = spark.sparkContext, []

    def slow_step():
        time.sleep(0.2)
        job_group_ids.append(context.getLocalProperty("spark.jobGroup.id"))

    context.setLocalProperty("spark.jobGroup.id", "nightly")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert job_group_ids == ["nightly"]
