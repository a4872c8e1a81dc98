"""Spark jobs, grouped by prediction task.

Each job takes a SparkSession and the raw data directory and returns a DataFrame. Jobs that write output also take
``project_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

A ``.sql`` file next to a job is an independent reference implementation in DuckDB SQL. The tests compare their results.
"""

from importlib.resources import files
from types import ModuleType


def get_job_sql(package: ModuleType, job: str) -> str:
    """Return the reference SQL query for a job."""
    return files(package).joinpath(f"{job}.sql").read_text(encoding="utf-8")
