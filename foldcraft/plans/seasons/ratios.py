"""Jobs that compute team win ratios and the features derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.operators import win_ratios
from foldcraft.operators.lookup import Lookup
from foldcraft.operators.splits import assign_hold_out
from foldcraft.runtime import checkpoint_to_shared_dir
from foldcraft.sources.tables import read_table

SEASONS = tuple(range(2003, 2017))

# The first season with five prior seasons of data.
FIRST_MODELLED_SEASON = 2008


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the games that have a season and both teams."""
    return win_ratios.deduplicate_games(read_table(spark, data_dir, "season_games"))


def filter_modelled_seasons(df: DataFrame) -> DataFrame:
    """Keep only the rows from seasons that have a full history."""
    return df.filter(F.col("season") >= FIRST_MODELLED_SEASON)


def build_histories(games: DataFrame) -> Lookup:
    """Build a lookup of each team's win ratios for joining to games or pairings."""
    return win_ratios.build_ratio_lookup(win_ratios.aggregate_team_records(games))


def build_validated_histories(games: DataFrame) -> Lookup:
    """Like :func:`build_histories`, but raise an error naming the season if any team's ratio is missing."""
    histories = build_histories(games)
    win_ratios.require_complete_grid(win_ratios.ratio_lookup_to_grid(histories))
    return histories


def win_ratio_grid(
    spark: SparkSession, data_dir: str, undefeated_as_zero: bool = False
) -> DataFrame:
    """Compute wins, losses and win ratio for every team and season. The ratio is 0.5 where a team did not play."""
    grid = win_ratios.build_complete_grid(
        win_ratios.aggregate_team_records(read_games(spark, data_dir)),
        undefeated_as_zero,
    )
    win_ratios.require_complete_grid(grid)
    return grid


def win_ratio_wide(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Pivot win ratios to one row per team, with a column for each of ``seasons``."""
    records = win_ratios.aggregate_team_records(read_games(spark, data_dir))
    return win_ratios.pivot_ratios_by_season(
        win_ratios.with_win_ratio(records), seasons
    )


def season_absent_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the seasons each team missed, for which its neutral ratio is imputed rather than observed."""
    return win_ratios.find_absent_teams(
        win_ratios.aggregate_team_records(read_games(spark, data_dir))
    )


def game_prior_season_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the winner's ratio minus the loser's for only the five seasons before a game, avoiding target leakage."""
    games = read_games(spark, data_dir)
    team_cols = ("wteam", "lteam")
    return win_ratios.with_lagged_differences(
        filter_modelled_seasons(games),
        build_histories(games),
        team_cols,
        range(1, 6),
        "game_id",
    )


def game_season_differences(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Compute the winner's ratio minus the loser's for each of ``seasons``, to analyse how long performance persists."""
    games = read_games(spark, data_dir)
    return win_ratios.with_season_differences(
        games, build_histories(games), ("wteam", "lteam"), seasons, "game_id"
    )


def games_half_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random half of the games to the hold-out set.

    Games are deduplicated first, and exactly half of them, rounded up, are held out.
    """
    return assign_hold_out(
        checkpoint_to_shared_dir(
            read_games(spark, data_dir).select("game_id", "season")
        ),
        "game_id",
        0.5,
    )
