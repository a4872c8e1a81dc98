import threading
from types import SimpleNamespace

import pytest

from foldcraft import runtime
from foldcraft.plans import accounts


def fake_session(master, configured_dir=None):
    dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=dirs.append,
        getCheckpointDir=lambda: dirs[-1] if dirs else None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_run_dirs_are_unique_under_configured_checkpoint_dir():
    session = fake_session("yarn", "hdfs:///shared/scratch/")
    assert runtime.new_run_dir(session).startswith("hdfs:///shared/scratch/foldcraft-")
    assert runtime.new_run_dir(session) != runtime.new_run_dir(session)


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(fake_session("yarn"))


def test_local_mode_reuses_temporary_checkpoint_dir():
    session = fake_session("local[2]")
    assert runtime.get_checkpoint_dir(session) == runtime.get_checkpoint_dir(session)


def test_defaults_do_not_override_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.methodSplitThreshold", "500")
    defaults = {
        "spark.sql.codegen.methodSplitThreshold": "900",
        "spark.sql.pivotMaxValues": "7",
    }
    assert runtime.set_defaults(session, defaults) == ["spark.sql.pivotMaxValues"]
    assert [session.conf.get(key) for key in defaults] == ["500", "7"]


def test_jobs_leave_session_config_unchanged(spark, tiny_dir):
    session = spark.newSession()
    for key in runtime.WIDE_TABLE_SETTINGS:
        session.conf.unset(key)
    conf_before = session.conf.getAll
    accounts.accounts_data_set(session, tiny_dir)
    assert session.conf.getAll == conf_before


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        runtime.collect_bounded(spark.range(5), 4, "rows")


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(3, timeout=30)

    def wait_for_all(name):
        barrier.wait()
        return name

    assert runtime.run_concurrently(
        spark, [lambda name=name: wait_for_all(name) for name in "abc"]
    ) == ["a", "b", "c"]


def test_action_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(17)
    with pytest.raises(KeyError), runtime.cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory
