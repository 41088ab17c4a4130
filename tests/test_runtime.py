from types import SimpleNamespace

import pytest

from spokehouse import runtime
from spokehouse.errors import SpokehouseError


def make_mock_cluster_session(settings):
    """Return a mock cluster session whose SparkContext has no checkpoint directory set."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_dir_uses_configured_checkpoint_dir():
    session = make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///checkpoints"})
    assert runtime.get_shared_dir(session) == "hdfs:///checkpoints"


def test_shared_dir_has_no_local_fallback_on_cluster():
    with pytest.raises(SpokehouseError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_mock_cluster_session({}))


def test_run_concurrently_raises_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_session_settings_are_restored_on_exit(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    with runtime.session_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
    assert {key: spark.conf.get(key) for key in settings} == original_settings
