"""Test that every job with a reference SQL query matches DuckDB and uses no cross join or row-wise Python UDF."""

import re
from importlib.resources import files

import pytest

from foldcraft import streaming
from foldcraft.operators import lookup
from foldcraft.plans import (
    accounts,
    claims,
    images,
    scores,
    seasons,
    get_job_sql,
    tuning,
)
from tests.support import assert_same_table, get_physical_plan, run_sql

parametrize_sql_jobs = pytest.mark.parametrize(
    ("package", "job"),
    [
        pytest.param(package, job, id=job)
        for package in (claims, accounts, seasons, images, scores, tuning, streaming)
        for job in sorted(
            file.name.removesuffix(".sql")
            for file in files(package).iterdir()
            if file.suffix == ".sql"
        )
    ],
)


def assert_job_matches_sql(spark, package, job, input_dir):
    expected = run_sql(get_job_sql(package, job), input_dir)
    assert expected.num_rows > 0
    result = getattr(package, job)(spark, input_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result),
    )
    assert_same_table(result.toArrow(), expected)


@parametrize_sql_jobs
def test_job_matches_sql_on_sample_data(spark, data_dir, package, job):
    assert_job_matches_sql(spark, package, job, data_dir)


@parametrize_sql_jobs
def test_job_matches_sql_on_edge_cases_with_cluster_plans(
    spark, awkward_dir, like_a_cluster, monkeypatch, package, job
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 3)
    assert_job_matches_sql(spark, package, job, awkward_dir)
