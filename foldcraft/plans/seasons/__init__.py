"""Jobs that predict the winner of a pairing from both teams' win ratios in recent seasons."""

from foldcraft.plans.seasons.data_sets import season_data_set, season_matchup_set
from foldcraft.plans.seasons.pairings import (
    matchup_id_audit,
    matchup_rank_differences,
    tournament_pairings,
)
from foldcraft.plans.seasons.ratios import (
    game_prior_season_differences,
    game_season_differences,
    games_half_split,
    season_absent_teams,
    win_ratio_grid,
    win_ratio_wide,
)
from foldcraft.plans.seasons.task import season_model_submission

__all__ = [
    "game_prior_season_differences",
    "game_season_differences",
    "games_half_split",
    "matchup_id_audit",
    "matchup_rank_differences",
    "season_absent_teams",
    "season_data_set",
    "season_matchup_set",
    "season_model_submission",
    "tournament_pairings",
    "win_ratio_grid",
    "win_ratio_wide",
]
