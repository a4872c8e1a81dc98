"""Upserts on plain Parquet, for results that are updated incrementally."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.runtime import checkpoint_to_shared_dir
from foldcraft.sources import files


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as versioned directories of changed rows. Reads return the latest row per key.

    An upsert writes only the changed rows and becomes visible once committed, so a crash never corrupts existing
    data. Every ``whole_every``-th version is a full snapshot, which limits how many versions a read must merge.
    Versions before the latest snapshot are no longer read and can be left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    whole_every: int = 16

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        names = files.list_names(self.spark, self.path)
        versions = sorted(
            (
                int(name.removeprefix("version="))
                for name in names
                if name.startswith("version=")
            )
        )
        return next(
            (version for version in reversed(versions) if self._is_finished(version)),
            -1,
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        latest = self.latest_version()
        if latest < 0:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}.")
        snapshot_version = latest - latest % self.whole_every
        snapshot_df = self.spark.read.parquet(self._folder(snapshot_version))
        return (
            snapshot_df
            if snapshot_version == latest
            else self._overlay(
                snapshot_df,
                self._latest_changes(range(snapshot_version + 1, latest + 1)),
            )
        )

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert ``df``, which must have one row per key, as the next version.

        Returns False without writing if the version is already committed.
        """
        latest = self.latest_version()
        if version <= latest:
            return False
        if version > latest + 1:
            raise ValueError(
                f"{self.path} is at version {latest}; version {version} would skip changes."
            )
        if version > 0 and version % self.whole_every == 0:
            df = self._overlay(self.read(), checkpoint_to_shared_dir(df))
        df.write.mode("overwrite").parquet(self._folder(version))
        return True

    def _folder(self, version: int) -> str:
        return files.join(self.path, f"version={version}")

    def _is_finished(self, version: int) -> bool:
        return files.is_write_complete(self.spark, self._folder(version))

    def _latest_changes(self, versions: range) -> DataFrame:
        changes_df = self.spark.read.option("basePath", self.path).parquet(
            *map(self._folder, versions)
        )
        if len(versions) == 1:
            return changes_df.drop("version")
        value_columns = [
            name for name in changes_df.columns if name not in (*self.keys, "version")
        ]
        return changes_df.groupBy(*self.keys).agg(
            *(F.max_by(name, "version").alias(name) for name in value_columns)
        )

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge changes by key. Spark broadcasts the keys of a small change set, which avoids shuffling ``base_df``."""
        join_condition = [
            F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys
        ]
        return (
            base_df.alias("old")
            .join(changes_df.alias("new"), join_condition, "left_anti")
            .unionByName(changes_df)
        )
