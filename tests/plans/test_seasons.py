import numpy as np
import pandas as pd
import pytest

from foldcraft.plans import seasons
from foldcraft.plans.seasons.stored_grid import StoredGrid
from foldcraft.sources.keyed_table import KeyedTable
from foldcraft.sources.project import Project
from foldcraft.sources.tables import read_table
from tests.support import affine_fit, to_sorted_pandas, logit, rows, run_sql

VALID_GAME_PREDICATE = "season IS NOT NULL AND wteam IS NOT NULL AND lteam IS NOT NULL"


def read_expected_games(input_dir):
    return run_sql(
        f"SELECT DISTINCT game_id, season, wteam, lteam FROM season_games WHERE {VALID_GAME_PREDICATE}",
        input_dir,
    ).to_pandas()


def test_team_order_only_affects_sign_of_win_ratio_differences(
    spark, any_dir, tmp_path
):
    games = (
        read_expected_games(any_dir)
        .query("season >= 2008")
        .sort_values("game_id", ignore_index=True)
    )
    actual = to_sorted_pandas(
        seasons.season_data_set(spark, any_dir, str(tmp_path)), "game_id"
    )
    assert list(actual.game_id) == list(games.game_id)
    np.testing.assert_array_equal(
        actual.team1, np.where(actual.result == 1, games.wteam, games.lteam)
    )
    np.testing.assert_array_equal(
        actual.team2, np.where(actual.result == 1, games.lteam, games.wteam)
    )
    for labels in (
        actual.result,
        actual.result[games.lteam == 9],
        actual.result[games.wteam < games.lteam],
    ):
        assert labels.mean() == pytest.approx(0.5, abs=2 / np.sqrt(len(labels)))

    win_ratios = {
        (row.season, row.team): row.win_ratio
        for row in seasons.win_ratio_grid(spark, any_dir).collect()
    }
    for lag in range(6):
        team1_ratios, team2_ratios = (
            np.array(
                [win_ratios.get(key, 0.5) for key in zip(actual.season - lag, teams)]
            )
            for teams in (actual.team1, actual.team2)
        )
        np.testing.assert_allclose(
            actual[f"wr_diff_{lag}"], team1_ratios - team2_ratios
        )

    invalid_games = run_sql(
        f"SELECT game_id FROM season_games WHERE NOT ({VALID_GAME_PREDICATE})", any_dir
    )
    assert (
        len(pd.read_parquet(tmp_path / "quarantine" / "results"))
        == invalid_games.num_rows
        > 0
    )


def test_malformed_matchup_ids_are_quarantined(spark, awkward_dir, tmp_path):
    seasons.season_matchup_set(spark, awkward_dir, str(tmp_path))
    quarantined = set(pd.read_parquet(tmp_path / "quarantine" / "pairing_ids").id)
    assert {"", "2016_1", "2016_1_2 "} <= quarantined
    assert not {"2016_1_2", "2007_1_2"} & quarantined


def test_split_holds_out_half_of_games_rounded_up(spark, any_dir):
    actual = to_sorted_pandas(seasons.games_half_split(spark, any_dir))
    games = read_expected_games(any_dir)
    assert sorted(actual.game_id) == sorted(games.game_id)
    assert actual.held_out.sum() == (len(games) + 1) // 2


def test_win_model_gives_current_season_the_largest_weight(spark, data_dir, tmp_path):
    predictions = to_sorted_pandas(
        seasons.season_model_submission(spark, data_dir, str(tmp_path)), "id"
    )
    matchups = to_sorted_pandas(seasons.season_matchup_set(spark, data_dir), "id")
    assert list(predictions.id) == list(matchups.id)
    weights, error = affine_fit(
        matchups.filter(like="wr_diff"), logit(predictions.pred)
    )
    assert error < 1e-9
    assert weights[0] == np.abs(weights).max() and abs(weights[-1]) < 0.2

    project = Project.at(spark, str(tmp_path))
    assert list(project.read_report("logistic_coefficients").values()) == pytest.approx(
        weights, abs=1e-9
    )
    assert project.read_report("logistic_hold_out")["acc"] > 0.6
    assert spark.read.csv(project.submission_path("logistic"), header=True).columns == [
        "Id",
        "Pred",
    ]


def test_merge_matches_full_recompute_after_overlapping_batches_and_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    games_df = read_table(spark, awkward_dir, "season_games")
    grid = StoredGrid(Project.at(spark, str(tmp_path)), whole_every=2)
    for batch_filter in ("game_id < 0", "game_id < 20", "game_id < 120"):
        grid.merge(games_df.where(batch_filter))
    rows_before_failure = rows(grid.read())

    def fail_upsert(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        grid.merge(games_df.where("game_id BETWEEN 100 AND 150"))
    assert rows(grid.read()) == rows_before_failure

    for batch_filter in ("game_id > 150", "game_id >= 100", "true"):
        grid.merge(games_df.where(batch_filter))
    assert rows(grid.read().drop("last_reported_at")) == rows(
        seasons.win_ratio_grid(spark, awkward_dir)
    )


def test_late_arriving_game_upserts_only_two_affected_rows(spark, tiny_dir, tmp_path):
    games_df = read_table(spark, tiny_dir, "season_games")
    grid = StoredGrid(Project.at(spark, str(tmp_path)))
    grid.merge(
        games_df.where(f"game_id <> {read_expected_games(tiny_dir).game_id.min()}")
    )
    grid.merge(games_df)
    assert len(pd.read_parquet(tmp_path / "live" / "win_ratio_grid" / "version=1")) == 2
