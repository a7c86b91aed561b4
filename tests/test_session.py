"""Where jobs may write."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from cohortlens.session import ensure_checkpoint_dir, output_root


def session(master: str, **settings: str):
    """A stand-in for a session with the given master and settings."""
    folders: list[str] = []
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: folders[-1] if folders else None, setCheckpointDir=folders.append)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=settings.get, set=settings.__setitem__))


def test_a_cluster_must_name_a_shared_folder():
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="all executors share"):
            output_root(session(master))
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            ensure_checkpoint_dir(session(master))
    shared = session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert output_root(shared) == "hdfs:///shared/cohortlens"
    assert ensure_checkpoint_dir(shared) == "hdfs:///shared/"
