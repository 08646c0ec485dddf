"""Tests for resolving the checkpoint directory when the Spark context has none set."""

from types import SimpleNamespace

import pytest

from stakefile.runtime import get_shared_folder


def session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_prefers_checkpoint_dir_and_falls_back_to_shared_warehouse():
    warehouse_conf = {"spark.sql.warehouse.dir": "hdfs:///sql"}
    checkpoint_conf = {**warehouse_conf, "spark.checkpoint.dir": "hdfs:///work/"}
    assert get_shared_folder(session("yarn", checkpoint_conf)) == "hdfs:///work"
    assert (
        get_shared_folder(session("yarn", warehouse_conf)) == "hdfs:///sql/_checkpoints"
    )


def test_local_warehouse_dir_requires_local_master():
    conf = {"spark.sql.warehouse.dir": "file:/sql"}
    assert get_shared_folder(session("local[2]", conf)) == "file:/sql/_checkpoints"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session("yarn", conf))
