"""Build and save the win model's datasets from season results and requested pairings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.operators.lookup import Lookup
from foldcraft.operators.win_ratios import (
    is_valid_game,
    with_lagged_differences,
    with_random_team_order,
)
from foldcraft.plans.seasons.pairings import matchup_id_audit
from foldcraft.plans.seasons.ratios import (
    build_validated_histories,
    build_histories,
    filter_modelled_seasons,
    read_games,
)
from foldcraft.runtime import cached
from foldcraft.sources.project import Project
from foldcraft.sources.tables import read_table

GAMES, PAIRINGS = "games", "pairings"

# Lags in years, relative to the game's season. Lag 0 includes the game itself.
LAGS = tuple(range(6))

_TEAM_COLUMNS = ("team1", "team2")


def save_game_dataset(
    project: Project, data_dir: str, games: DataFrame, ratio_lookup: Lookup
) -> DataFrame:
    """Save the game features with randomised team order, and quarantine results missing a season or a team."""
    project.quarantine(
        "results",
        read_table(project.spark, data_dir, "season_games").filter(~is_valid_game()),
    )
    features_df = with_lagged_differences(
        with_random_team_order(filter_modelled_seasons(games)),
        ratio_lookup,
        _TEAM_COLUMNS,
        LAGS,
        "game_id",
    )
    return project.store_complete({GAMES: features_df})[0]


def save_pairing_dataset(
    project: Project, data_dir: str, ratio_lookup: Lookup
) -> DataFrame:
    """Save the features for the requested pairings, and quarantine malformed ids."""
    with cached(matchup_id_audit(project.spark, data_dir)) as requests:
        project.quarantine(
            "pairing_ids", requests.filter(~F.col("is_valid")).select("id", "n_rows")
        )
        pairings = filter_modelled_seasons(requests.filter("is_valid")).select(
            "id", "season", *_TEAM_COLUMNS
        )
        return project.store_complete(
            {
                PAIRINGS: with_lagged_differences(
                    pairings, ratio_lookup, _TEAM_COLUMNS, LAGS, "id"
                )
            }
        )[0]


def season_data_set(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Build the training set: each game's teams in random order, the outcome, and six lagged win ratio differences.

    Raw results list the winner first, so without randomisation every label would be 1. ``wr_diff_<lag>`` is the first
    team's ratio minus the second's, ``lag`` years before the game. Games before 2008 are used only for lag features.
    """
    with cached(read_games(spark, data_dir)) as games:
        return save_game_dataset(
            Project.at(spark, project_dir),
            data_dir,
            games,
            build_validated_histories(games),
        )


def season_matchup_set(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Build the six lagged differences for the requested pairings. Unknown teams and seasons get a neutral ratio."""
    return save_pairing_dataset(
        Project.at(spark, project_dir),
        data_dir,
        build_histories(read_games(spark, data_dir)),
    )
