"""Shared fixtures for the Spark session and the sample data directories."""

from __future__ import annotations

import contextlib
import os
from pathlib import Path

import pytest

from foldcraft.runtime import start_session
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    os.environ.setdefault(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.driver.memory=4g pyspark-shell"
    )
    # Start from a temp directory so that Python workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = start_session("foldcraft tests", "local[*]", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, tiny_dir) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(tiny_dir), output_dir)
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to get the query plans of large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
