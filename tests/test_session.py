"""The working folder comes from spark.checkpoint.dir; only local sessions may make their own."""

import pytest

from candlewick.session import CHECKPOINT_KEY, scratch, work_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, master, conf):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    s = _Session("spark://cluster:7077", {CHECKPOINT_KEY: "hdfs://shared/ckpt/"})
    assert work_dir(s) == "hdfs://shared/ckpt"
    assert s.sparkContext.dir == "hdfs://shared/ckpt/"
    assert scratch(s, "job").startswith("hdfs://shared/ckpt/job-")


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        work_dir(_Session("yarn", {}))


def test_local_session_gets_a_private_folder():
    s = _Session("local[2]", {})
    folder = work_dir(s)
    assert s.conf.get(CHECKPOINT_KEY) == folder and s.sparkContext.dir == folder
