"""A persisted win ratio grid, updated incrementally from batches of newly reported games."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.operators import win_ratios
from foldcraft.operators.lookup import Lookup
from foldcraft.sources.keyed_table import KeyedTable
from foldcraft.sources.project import Project

_GRID_KEYS = ("season", "team")
_COLUMNS = (*_GRID_KEYS, "wins", "losses", "win_ratio", "last_reported_at")


def compute_grid_updates(
    current_grid: DataFrame | None, new_games: DataFrame
) -> DataFrame:
    """Return the rows to upsert into a complete grid for a batch of new games.

    Only teams in the batch are re-aggregated. Other teams are read only to add a neutral row for each new season.
    """
    last_reported_at = F.max("reported_at").alias("last_reported_at")
    new_records = win_ratios.aggregate_team_records(
        new_games, last_reported_at
    ).withColumn("is_changed", F.lit(True))
    if current_grid is None:
        return win_ratios.build_complete_grid(new_records).select(*_COLUMNS)

    existing_seasons = win_ratios.collect_seasons(current_grid)
    new_seasons = sorted(
        set(win_ratios.collect_seasons(new_games)) - set(existing_seasons)
    )
    affected_teams = Lookup.measure(
        win_ratios.get_distinct_teams(new_games), ["team"]
    ).hinted()
    existing_records = (
        current_grid.join(affected_teams, "team", "left_semi")
        .drop("win_ratio")
        .withColumn("is_changed", F.lit(False))
    )
    agg_funcs = {
        "wins": F.sum,
        "losses": F.sum,
        "last_reported_at": F.max,
        "is_changed": F.max,
    }
    totals = (
        existing_records.unionByName(new_records)
        .groupBy(*_GRID_KEYS)
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
    )
    affected_grid = win_ratios.build_complete_grid(
        totals, seasons=existing_seasons + new_seasons
    )
    updates = affected_grid.filter(F.coalesce("is_changed", F.lit(True))).select(
        *_COLUMNS
    )
    if not (existing_seasons and new_seasons):
        return updates
    unaffected_teams = current_grid.filter(F.col("season") == existing_seasons[0]).join(
        affected_teams, "team", "left_anti"
    )
    new_keys = unaffected_teams.select(
        F.explode(F.lit(new_seasons)).alias("season"), "team"
    )
    neutral_records = win_ratios.with_win_ratio(
        new_keys.withColumns(dict.fromkeys(["wins", "losses"], F.lit(0)))
    )
    return updates.unionByName(neutral_records, allowMissingColumns=True)


@dataclass(frozen=True)
class StoredGrid:
    """A versioned table of records per team and season, with a ledger of processed games for deduplication.

    A batch's new games are written to the ledger first, under the grid's next version. They count as processed
    only once the grid commits that version, so a merge that fails in between is safe to retry. Every
    ``whole_every`` versions the grid and ledger are compacted into full snapshots that supersede earlier directories.
    """

    project: Project
    whole_every: int = 16

    def read(self) -> DataFrame:
        """Read the grid: ``season``, ``team``, ``wins``, ``losses``, ``win_ratio`` and ``last_reported_at``."""
        return self._table.read()

    def merge(self, results: DataFrame) -> None:
        """Merge the unprocessed games in ``results`` into the grid, upserting only new or changed rows."""
        version = self._table.latest_version() + 1
        new_games = self._enter_in_ledger(results, version)
        if version > 0 and new_games.isEmpty():
            return
        self._table.upsert(
            compute_grid_updates(self.read() if version > 0 else None, new_games),
            version,
        )
        win_ratios.require_complete_grid(self.read())

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.project.spark,
            self.project.path("live", "win_ratio_grid"),
            _GRID_KEYS,
            self.whole_every,
        )

    def _enter_in_ledger(self, results: DataFrame, version: int) -> DataFrame:
        """Write the games not processed by an earlier version to the ledger, and return them.

        Duplicates share the original's ``reported_at``, so Parquet can skip ledger data outside the batch's time range.
        """
        games = win_ratios.deduplicate_games(results, "reported_at")
        version_path = self._ledger_path(str(version))
        previous_paths = self._ledger_before(version)
        reader = self.project.spark.read.schema(games.schema)
        if previous_paths:
            min_time, max_time = (
                results.select(func("reported_at")).scalar() for func in (F.min, F.max)
            )
            processed_games = reader.parquet(*previous_paths).filter(
                (F.col("reported_at") >= min_time) & (F.col("reported_at") <= max_time)
            )
            games = games.join(processed_games, "game_id", "left_anti")
        games.write.mode("overwrite").parquet(version_path)
        if version > 0 and version % self.whole_every == 0:
            reader.parquet(*previous_paths, version_path).write.mode(
                "overwrite"
            ).parquet(self._ledger_path(f"up_to_{version}"))
        return reader.parquet(version_path)

    def _ledger_before(self, version: int) -> list[str]:
        """Return the ledger paths that together cover all earlier versions."""
        snapshot_version = max(version - 1, 0) // self.whole_every * self.whole_every
        names = (
            [f"up_to_{snapshot_version}", *range(snapshot_version + 1, version)]
            if snapshot_version
            else range(version)
        )
        return [self._ledger_path(str(name)) for name in names]

    def _ledger_path(self, name: str) -> str:
        return self.project.path("live", "counted_games", name)
