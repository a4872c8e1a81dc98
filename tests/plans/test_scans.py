"""Test that jobs prune unused columns and push filters down to the Parquet scan."""

import re

import pytest

from foldcraft.operators import win_ratios
from foldcraft.operators.lookup import Lookup
from foldcraft.plans import accounts, claims, scores, seasons
from foldcraft.plans.images.arrays import indexed_arrays
from foldcraft.plans.seasons.ratios import build_validated_histories, read_games
from foldcraft.sources.tables import read_table
from tests.support import get_physical_plan


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("job", "columns", "pushed_filter"),
    [
        (
            seasons.win_ratio_wide,
            {"game_id", "season", "wteam", "lteam"},
            "IsNotNull(season)",
        ),
        (
            scores.binary_metrics,
            {"id", "model", "fold", "p", "target"},
            "IsNotNull(fold)",
        ),
    ],
)
def test_scan_prunes_columns_and_pushes_down_filters(
    spark, tiny_dir, job, columns, pushed_filter
):
    plan = get_physical_plan(job(spark, tiny_dir))
    assert get_scanned_columns(plan) == columns
    assert pushed_filter in plan


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (accounts.stratified_folds, {"id", "target"}),
        (claims.leave_one_out_target_means, {"id", "target", "v22"}),
        (claims.smoothed_target_codes, {"id", "v22", "v24", "v56", "v113"}),
    ],
)
def test_fold_assignment_and_target_encoding_avoid_shuffle(
    spark, tiny_dir, job, columns
):
    plan = get_physical_plan(job(spark, tiny_dir))
    assert get_scanned_columns(plan) == columns
    assert not re.search(r"\bExchange", plan)


def test_joining_images_to_small_index_avoids_shuffle(spark, tiny_dir, like_a_cluster):
    files_df = read_table(spark, tiny_dir, "image_files")
    index = Lookup.measure(files_df.selectExpr("path", "'train' AS folder"), ["path"])
    assert not re.search(
        r"\bExchange", get_physical_plan(indexed_arrays(files_df, index, "train"))
    )


def test_joining_games_to_win_ratios_avoids_shuffle(spark, tiny_dir, like_a_cluster):
    games_df = read_table(spark, tiny_dir, "season_games")
    histories = build_validated_histories(read_games(spark, tiny_dir))
    features_df = win_ratios.with_lagged_differences(
        games_df, histories, ("wteam", "lteam"), range(6), "game_id"
    )
    assert not re.search(r"\bExchange", get_physical_plan(features_df))
