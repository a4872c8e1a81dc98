"""Win ratios by season and team, and lagged win ratio differences between the two teams in a game."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.operators.lookup import Lookup, join_lookups
from foldcraft.runtime import checkpoint_to_shared_dir, collect_bounded

# Default win ratio for a season in which a team did not play.
NEUTRAL_RATIO = 0.5

# Seasons are calendar years.
MAX_SEASONS = 10_000

GAME_COLUMNS = ("game_id", "season", "wteam", "lteam")

_BY_SEASON = "_by_season"


class IncompleteGridError(ValueError):
    """Raised when a season and team combination has no win ratio."""

    def __init__(self, seasons: Sequence[int]):
        super().__init__(
            f"Teams or win ratios are missing in seasons: {', '.join(map(str, seasons))}"
        )
        self.seasons = list(seasons)


def is_valid_game() -> Column:
    """Return a predicate that is true when the season and both teams are non-null."""
    return (
        F.col("season").isNotNull()
        & F.col("wteam").isNotNull()
        & F.col("lteam").isNotNull()
    )


def deduplicate_games(results: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct valid games with ``GAME_COLUMNS`` and ``extra_columns``.

    Rows that share a ``game_id`` are assumed to be exact duplicates.
    """
    return (
        results.filter(is_valid_game()).select(*GAME_COLUMNS, *extra_columns).distinct()
    )


def collect_seasons(df: DataFrame) -> list[int]:
    """Collect the distinct seasons in ascending order."""
    return sorted(
        row.season
        for row in collect_bounded(
            df.select("season").distinct(), MAX_SEASONS, "seasons"
        )
    )


def get_distinct_teams(games: DataFrame) -> DataFrame:
    """Return each distinct ``team`` that won or lost a game, in ascending order."""
    return (
        games.select(F.explode(F.array("wteam", "lteam")).alias("team"))
        .distinct()
        .orderBy("team")
    )


def aggregate_team_records(games: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``wins``, ``losses`` and any ``extra_aggs`` by season and team. Supports streaming DataFrames."""
    team_games = games.select(
        "*", F.posexplode(F.array("wteam", "lteam")).alias("lost", "team")
    )
    wins = F.count_if(F.col("lost") == 0)
    losses = F.count_if(F.col("lost") == 1)
    return team_games.groupBy("season", "team").agg(
        wins.alias("wins"), losses.alias("losses"), *extra_aggs
    )


def with_win_ratio(records: DataFrame, undefeated_as_zero: bool = False) -> DataFrame:
    """Add ``win_ratio``: wins divided by games played, or ``NEUTRAL_RATIO`` if no games were played.

    ``undefeated_as_zero`` is for compatibility with models trained on data in which undefeated teams have ratio 0.
    """
    wins, losses = F.col("wins"), F.col("losses")
    counted_wins = F.when(losses > 0, wins).otherwise(0) if undefeated_as_zero else wins
    return records.withColumn(
        "win_ratio",
        F.coalesce(F.try_divide(counted_wins, wins + losses), F.lit(NEUTRAL_RATIO)),
    )


def build_complete_grid(
    records: DataFrame, undefeated_as_zero: bool = False, seasons: Sequence[int] = ()
) -> DataFrame:
    """Return a dense season-by-team grid of records and win ratios, filling missing rows with ``NEUTRAL_RATIO``.

    ``seasons`` defaults to the seasons in ``records``. The records are checkpointed, so they are computed once and
    reading the grid needs no join or shuffle.
    """
    stat_columns = [name for name in records.columns if name not in ("season", "team")]
    season_maps = checkpoint_to_shared_dir(
        _build_season_maps(records, F.struct(*stat_columns))
    )
    grid = _explode_season_maps(season_maps, seasons).select(
        "season", "team", "value.*"
    )
    return with_win_ratio(grid.fillna(0, ["wins", "losses"]), undefeated_as_zero)


def find_absent_teams(records: DataFrame) -> DataFrame:
    """Return the season and team combinations with no games, among the seasons and teams in ``records``."""
    return (
        build_complete_grid(records)
        .filter(F.col("wins") + F.col("losses") == 0)
        .select("season", "team")
    )


def require_complete_grid(grid: DataFrame) -> None:
    """Raise :class:`IncompleteGridError` unless a table keyed by season and team has a ratio for every combination.

    In a complete grid, every season has the same count and checksum of teams with a valid ratio, which one small
    aggregation verifies. The teams are shuffled only if that check fails, to identify the incomplete seasons.
    """
    has_ratio = F.col("win_ratio").between(0, 1)
    season_stats = grid.groupBy("season").agg(
        F.count("*"), F.count_if(has_ratio), F.bit_xor(F.xxhash64("team"))
    )
    fingerprints = {
        row[1:] for row in collect_bounded(season_stats, MAX_SEASONS, "seasons")
    }
    if len(fingerprints) <= 1 and all(
        n_rows == n_valid for n_rows, n_valid, _ in fingerprints
    ):
        return
    n_teams = grid.select(F.count_distinct("team")).scalar()
    valid_counts = grid.groupBy("season").agg(F.count_if(has_ratio).alias("n_rated"))
    incomplete_seasons = collect_bounded(
        valid_counts.filter(F.col("n_rated") < n_teams), MAX_SEASONS, "seasons"
    )
    if incomplete_seasons:
        raise IncompleteGridError(sorted(row.season for row in incomplete_seasons))


def pivot_ratios_by_season(ratios: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Pivot to one row per team, with a ``win_ratio_<season>`` column for each of ``seasons``."""
    aggs = {
        season: F.max(F.when(F.col("season") == season, F.col("win_ratio")))
        for season in seasons
    }
    columns = [
        F.coalesce(ratio, F.lit(NEUTRAL_RATIO)).alias(f"win_ratio_{season}")
        for season, ratio in aggs.items()
    ]
    return ratios.groupBy("team").agg(*columns)


def with_random_team_order(games: DataFrame, seed: int = 1) -> DataFrame:
    """Replace the winner and loser with ``team1``, ``team2`` and ``result``, which is 1 if ``team1`` won.

    The order comes from a seeded hash of ``game_id``, so it is deterministic across reruns and task retries.
    """
    winner_first = F.xxhash64(F.lit(f"side {seed}"), "game_id") >= 0
    matchup_columns = {
        "team1": F.when(winner_first, F.col("wteam")).otherwise(F.col("lteam")),
        "team2": F.when(winner_first, F.col("lteam")).otherwise(F.col("wteam")),
        "result": winner_first.cast("int"),
    }
    return games.withColumns(matchup_columns).drop("wteam", "lteam")


def difference_column_names(suffixes: Sequence[int]) -> list[str]:
    """Return the difference column names for the given lags or seasons."""
    return [f"wr_diff_{suffix}" for suffix in suffixes]


def build_ratio_lookup(records: DataFrame) -> Lookup:
    """Build a win ratio lookup with one row per team, so one join per team column covers any number of seasons."""
    return Lookup.measure(
        _build_season_maps(with_win_ratio(records), F.col("win_ratio")), ["team"]
    )


def ratio_lookup_to_grid(ratio_lookup: Lookup) -> DataFrame:
    """Explode the lookup to one row per ``season`` and ``team``, with the ``win_ratio`` used for the differences."""
    ratio = F.coalesce("value", F.lit(NEUTRAL_RATIO))
    return _explode_season_maps(ratio_lookup.table).select(
        "season", "team", ratio.alias("win_ratio")
    )


def with_lagged_differences(
    pairs: DataFrame,
    ratio_lookup: Lookup,
    team_cols: tuple[str, str],
    lags: Sequence[int],
    row_key: str,
) -> DataFrame:
    """Add ``wr_diff_<lag>``: the first team's ratio minus the second's, ``lag`` years before the row's season."""
    return _with_differences(
        pairs,
        ratio_lookup,
        team_cols,
        {lag: F.col("season") - lag for lag in lags},
        row_key,
    )


def with_season_differences(
    pairs: DataFrame,
    ratio_lookup: Lookup,
    team_cols: tuple[str, str],
    seasons: Sequence[int],
    row_key: str,
) -> DataFrame:
    """Add ``wr_diff_<season>``: the first team's ratio minus the second's in each of the given seasons."""
    return _with_differences(
        pairs,
        ratio_lookup,
        team_cols,
        {season: F.lit(season) for season in seasons},
        row_key,
    )


def _build_season_maps(records: DataFrame, value: Column) -> DataFrame:
    """Return one row per team with a map from season to ``value``.

    Each map has at most one entry per calendar year, so its size does not grow with the number of games.
    """
    return records.groupBy("team").agg(
        F.map_from_entries(F.collect_list(F.struct("season", value))).alias(_BY_SEASON)
    )


def _explode_season_maps(
    season_maps: DataFrame, seasons: Sequence[int] = ()
) -> DataFrame:
    """Invert :func:`_build_season_maps`, with a null ``value`` for each season missing from a team's map."""
    seasons = list(seasons) or collect_seasons(
        season_maps.select(F.explode(F.map_keys(_BY_SEASON)).alias("season"))
    )
    grid = season_maps.withColumn(
        "season", F.explode(F.lit(seasons).cast("array<int>"))
    )
    return grid.withColumn("value", F.col(_BY_SEASON)[F.col("season")])


def _with_differences(
    pairs: DataFrame,
    ratio_lookup: Lookup,
    team_cols: tuple[str, str],
    seasons: Mapping[int, Column],
    row_key: str,
) -> DataFrame:
    ratios = {
        suffix: F.coalesce(F.col(_BY_SEASON)[season], F.lit(NEUTRAL_RATIO))
        for suffix, season in seasons.items()
    }
    team_lookups = [
        ratio_lookup.renamed({"team": team}).giving(
            {f"_{team}_{suffix}": ratio for suffix, ratio in ratios.items()}
        )
        for team in team_cols
    ]
    first, second = team_cols
    differences = [
        (F.col(f"_{first}_{suffix}") - F.col(f"_{second}_{suffix}")).alias(name)
        for suffix, name in zip(
            seasons, difference_column_names(list(seasons)), strict=True
        )
    ]
    return join_lookups(pairs, team_lookups, row_key).select(
        *pairs.columns, *differences
    )
