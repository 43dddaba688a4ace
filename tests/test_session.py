"""Where jobs write: stable folders per job and input, below the shared checkpoint folder."""

from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from wardline.session import CHECKPOINT_CONF, output_dir, shared_root
from wardline.sources.store import SHUFFLE_CLEANUP, stored


def test_output_folders_are_stable_and_distinct(spark):
    a = output_dir(spark, "job", "/data/one")
    assert a == output_dir(spark, "job", "/data/one/")
    assert a != output_dir(spark, "job", "/data/two")
    assert a != output_dir(spark, "other", "/data/one")
    assert a.startswith(shared_root(spark))


def test_shared_root_is_the_session_checkpoint_folder(spark):
    named = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    assert named and shared_root(spark) == named.rstrip("/")


def test_a_cluster_without_shared_folder_is_refused():
    def session(master: str, **conf: str):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=SimpleNamespace(get=lambda k, d=None: conf.get(k.split(".")[1], d)), sparkContext=context)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session("yarn", sql="file:/tmp/warehouse"))
    assert shared_root(session("local[4]", sql="file:/tmp/warehouse")).startswith("file:/tmp/warehouse/")
    assert shared_root(session("yarn", sql="hdfs://a/warehouse")).startswith("hdfs://a/warehouse/")
    assert shared_root(session("yarn", sql="file:/tmp/warehouse", checkpoint="/mnt/shared/")) == "/mnt/shared"


def test_stored_tables_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    shuffled = lambda: {f for d in folders for f in Path(d.getPath()).rglob("shuffle_*")}
    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP, None)
    counts = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    table = stored(counts, "counts")
    for _ in range(50):  # they are removed in the background
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert sorted(table.collect()) == sorted(counts.collect())
