"""Tests for the scratch directories that hold intermediate data."""

from types import SimpleNamespace

import pytest

from shelfrank.session import CHECKPOINT_DIR_KEY, new_scratch_dir


def make_fake_cluster_session(conf):
    """Return a stub SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert new_scratch_dir(session).startswith("hdfs:///shared/shelfrank-")
    assert new_scratch_dir(session) != new_scratch_dir(session)


def test_scratch_dir_on_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_dir(make_fake_cluster_session({}))
