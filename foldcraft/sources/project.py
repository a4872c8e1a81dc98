"""The project directory, which stores job outputs and the intermediate data passed between stages."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from foldcraft.operators.missing import max_missing_per_row, require_no_missing
from foldcraft.runtime import new_run_dir, run_concurrently
from foldcraft.sources import files
from foldcraft.sources.csv import LineOptions, read_csv, write_csv

log = logging.getLogger(__name__)

# Minute-precision timestamp used in submission file names.
TIMESTAMP_FORMAT = "%Y-%m-%d-%H-%M"


@dataclass(frozen=True)
class Project:
    """Storage for one prediction task's datasets, CSV lists, models, reports, quarantined rows and submissions."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Project:
        """Return the project at ``root``, defaulting to a new path under the shared checkpoint directory."""
        project = cls(spark, str(root) if root else new_run_dir(spark))
        log.info("Project folder: %s", project.root)
        return project

    def path(self, *parts: str) -> str:
        """Return a path under the project root."""
        return files.join(self.root, *parts)

    @property
    def tables_dir(self) -> str:
        """The folder of the raw tables that were loaded into the project. Jobs take it as their data folder."""
        return self.path("tables")

    def model_path(self, name: str) -> str:
        """Return the directory of a saved model."""
        return self.path("models", name)

    def submission_path(self, name: str) -> str:
        """Return the CSV directory of a submission."""
        return self.path("submissions", f"submission_{name}.csv")

    def create_output_folders(self) -> None:
        """Create the model and submission directories, so that an invalid location fails before training starts."""
        for name in ("models", "submissions"):
            files.make_dirs(self.spark, self.path(name))

    def require(self, *names: str) -> None:
        """Raise if any of the named datasets is missing or partially written."""
        for name in names:
            if not files.is_write_complete(self.spark, self.path("sets", name)):
                raise FileNotFoundError(
                    f"{self.root} has no finished set '{name}'. Run the stage that makes it first."
                )

    def load(self, name: str) -> DataFrame:
        """Read a saved dataset, raising if it is missing or partially written."""
        self.require(name)
        return self.spark.read.parquet(self.path("sets", name))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a dataset, overwriting existing data, and read it back."""
        path = self.path("sets", name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write several datasets concurrently and read them back."""
        return run_concurrently(
            self.spark, [partial(self.store, name, df) for name, df in tables.items()]
        )

    def store_complete(
        self, tables: Mapping[str, DataFrame], ignore: Collection[str] = ()
    ) -> list[DataFrame]:
        """Save datasets only if none has missing values outside the ``ignore`` columns, and read them back.

        Each dataset is computed once and validated as it is written to a staging directory. Datasets are published
        only after all have passed, so a validation or write failure leaves existing data unchanged. Previous versions
        are moved to ``replaced``, where cleanup is left to the storage retention policy.
        """

        def stage_and_validate(name: str, df: DataFrame) -> None:
            observation = Observation()
            path = files.join(staging_dir, name)
            df.observe(
                observation, max_missing_per_row(df, ignore).alias("missing")
            ).write.parquet(path)
            if observation.get["missing"]:
                require_no_missing(self.spark.read.parquet(path), ignore)

        with files.staging_folder(self.spark, self.root) as staging_dir:
            run_concurrently(
                self.spark,
                [partial(stage_and_validate, name, df) for name, df in tables.items()],
            )
            for name in tables:
                if files.exists(self.spark, path := self.path("sets", name)):
                    files.move(
                        self.spark,
                        path,
                        self.path("replaced", f"{name}-{uuid.uuid4().hex}"),
                    )
                files.move(self.spark, files.join(staging_dir, name), path)
        return [
            self.spark.read.schema(df.schema).parquet(self.path("sets", name))
            for name, df in tables.items()
        ]

    def write_lists(self, tables: Mapping[str, DataFrame]) -> None:
        """Export tables concurrently as CSV lists for users and external tools."""
        write_actions = [
            partial(write_csv, df, self.path("lists", f"{name}.csv"))
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, write_actions)

    def read_list(self, name: str, schema: str) -> DataFrame:
        """Read a CSV list, raising if it is missing or partially written."""
        path = self.path("lists", f"{name}.csv")
        if not files.is_write_complete(self.spark, path):
            raise FileNotFoundError(f"{self.root} has no finished list '{name}'.")
        return read_csv(self.spark, path, schema, LineOptions(quoted_breaks=True))

    def quarantine(self, name: str, invalid_df: DataFrame) -> DataFrame:
        """Write invalid input rows to the quarantine directory for manual review, and read them back."""
        path = self.path("quarantine", name)
        invalid_df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(invalid_df.schema).parquet(path)

    def report(self, name: str, metrics: Any) -> None:
        """Log metrics and save them as a JSON report."""
        log.info("%s: %s", name, json.dumps(metrics))
        files.write_json(self.spark, self.path("reports", f"{name}.json"), metrics)

    def read_report(self, name: str) -> Any:
        """Read the metrics saved by :meth:`report`."""
        return files.read_json(self.spark, self.path("reports", f"{name}.json"))

    def report_shapes(self, name: str, **tables: DataFrame) -> None:
        """Report row and column counts."""
        row_counts = run_concurrently(self.spark, [df.count for df in tables.values()])
        column_counts = [len(df.columns) for df in tables.values()]
        self.report(
            name,
            {
                table: {"rows": n_rows, "columns": n_columns}
                for table, n_rows, n_columns in zip(tables, row_counts, column_counts)
            },
        )

    def write_submission(
        self, name: str, predictions_df: DataFrame, time_stamped: bool = False
    ) -> str:
        """Write predictions to a CSV directory with the DataFrame's columns as the header, and return its path."""
        if time_stamped:
            name = f"{name}_{datetime.now(UTC).strftime(TIMESTAMP_FORMAT)}"
        path = self.submission_path(name)
        write_csv(predictions_df, path)
        log.info("Wrote predictions to %s", path)
        return path
