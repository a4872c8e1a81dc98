from itertools import combinations

import pytest
from pyspark.sql import functions as F

from foldcraft.operators import pairings, win_ratios
from tests.support import rows


@pytest.fixture
def games(spark):
    results = [
        (1, 2010, 1, 2),
        (1, 2010, 1, 2),
        (2, 2010, 2, 3),
        (3, 2012, 3, 1),
        (4, None, 4, 1),
        (5, 2013, 5, None),
    ]
    schema = "game_id bigint, season int, wteam bigint, lteam bigint"
    return win_ratios.deduplicate_games(spark.createDataFrame(results, schema))


def collect_ratios(grid_df):
    return {(row.season, row.team): row.win_ratio for row in grid_df.collect()}


def test_undefeated_winless_and_absent_teams(games):
    team_records_df = win_ratios.aggregate_team_records(games)
    expected = {
        (2010, 1): 1,
        (2010, 2): 0.5,
        (2010, 3): 0,
        (2012, 1): 0,
        (2012, 2): 0.5,
        (2012, 3): 1,
    }
    assert collect_ratios(win_ratios.build_complete_grid(team_records_df)) == expected
    assert collect_ratios(
        win_ratios.build_complete_grid(team_records_df, undefeated_as_zero=True)
    ) == expected | {(2010, 1): 0, (2012, 3): 0}
    assert rows(win_ratios.find_absent_teams(team_records_df)) == [(2012, 2)]


def test_teams_and_seasons_exclude_incomplete_game_records(games):
    assert [row.team for row in win_ratios.get_distinct_teams(games).collect()] == [
        1,
        2,
        3,
    ]
    assert win_ratios.collect_seasons(games) == [2010, 2012]


def test_incomplete_grid_error_reports_affected_season(games):
    grid_df = win_ratios.build_complete_grid(win_ratios.aggregate_team_records(games))
    win_ratios.require_complete_grid(grid_df)
    is_target_row = (F.col("season") == 2012) & (F.col("team") == 2)
    for incomplete_df in (
        grid_df.filter(~is_target_row),
        grid_df.withColumn("win_ratio", F.when(~is_target_row, F.col("win_ratio"))),
    ):
        with pytest.raises(win_ratios.IncompleteGridError, match="seasons: 2012$"):
            win_ratios.require_complete_grid(incomplete_df)


def test_lags_are_measured_in_calendar_years(spark, games):
    pairs_df = spark.createDataFrame(
        [(1, 2012, 1, 3), (2, 2013, 3, 99)], "id int, season int, a bigint, b bigint"
    )
    ratio_lookup = win_ratios.build_ratio_lookup(
        win_ratios.aggregate_team_records(games)
    )
    features_df = win_ratios.with_lagged_differences(
        pairs_df, ratio_lookup, ("a", "b"), [0, 1, 2], "id"
    )
    assert [row[4:] for row in rows(features_df)] == [(-1, 0, 1), (0, 0.5, 0)]


@pytest.mark.parametrize("teams_per_tile", [1, 3, 128])
def test_each_tournament_pairing_is_generated_exactly_once(
    spark, monkeypatch, teams_per_tile
):
    monkeypatch.setattr(pairings, "TEAMS_PER_TILE", teams_per_tile)
    teams = [2, 9, 10, 11, 30, 100, 101]
    records = [(2016, 1, team) for team in teams * 2] + [(2016, 2, 5)]
    entries_df = spark.createDataFrame(records, "season int, league int, team int")
    pairing_ids = [row.id for row in pairings.generate_pairings(entries_df).collect()]
    assert sorted(pairing_ids) == sorted(
        f"2016_{a}_{b}" for a, b in combinations(teams, 2)
    )
