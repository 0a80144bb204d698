from types import SimpleNamespace

import pytest

from canvass.session import CHECKPOINT_DIR_SETTING, run_in_parallel, get_checkpoint_dir


class FakeSparkContext:
    """Minimal SparkContext stub for testing checkpoint directory selection."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, directory):
        self.folder = directory


def make_fake_session(master, conf=None):
    return SimpleNamespace(sparkContext=FakeSparkContext(master), conf=conf or {})


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_fake_session("yarn", {CHECKPOINT_DIR_SETTING: "hdfs:///work"})
    assert get_checkpoint_dir(spark) == spark.sparkContext.folder == "hdfs:///work"


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(make_fake_session("yarn"))


def test_local_session_creates_and_reuses_checkpoint_dir():
    spark = make_fake_session("local[2]")
    assert (
        get_checkpoint_dir(spark)
        == get_checkpoint_dir(spark)
        == spark.sparkContext.folder
    )


def test_run_in_parallel_preserves_result_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_in_parallel(
            spark, [spark.range(1).count, spark.range(1).selectExpr("1 / id").collect]
        )
