"""Where work folders live: the session's shared checkpoint folder, with a local fallback."""

from __future__ import annotations

import pytest

from tallyspark.session import checkpoint_root, work_folder


class FakeConf(dict):
    def get(self, key, default=None):
        return super().get(key, default)


class FakeContext:
    def __init__(self, master, conf=None, current=None):
        self.master = master
        self._conf = FakeConf(conf or {})
        self.current = current
        self.registered = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.registered = path
        self.current = path


class FakeSession:
    def __init__(self, context, conf=None):
        self.sparkContext = context
        self.conf = FakeConf(conf or {})


def test_uses_the_session_setting_and_registers_it():
    sc = FakeContext("spark://cluster:7077")
    root = checkpoint_root(FakeSession(sc, {"spark.checkpoint.dir": "hdfs:///shared/checkpoints/"}))
    assert root == "hdfs:///shared/checkpoints" and sc.registered == "hdfs:///shared/checkpoints/"
    assert work_folder(FakeSession(sc, {"spark.checkpoint.dir": root}), "x").startswith(root + "/tallyspark/x-")


def test_local_mode_falls_back_to_a_fresh_folder():
    sc = FakeContext("local[4]")
    root = checkpoint_root(FakeSession(sc))
    assert sc.registered == root and "tallyspark-" in root


def test_cluster_without_a_shared_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(FakeSession(FakeContext("yarn")))
