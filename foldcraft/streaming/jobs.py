"""Streaming jobs that incrementally process new files in a raw table.

Each call processes all available data and returns the output table. Schedule it with the same ``project_dir`` to keep
that table up to date; ``files_per_batch`` limits the size of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.models import store
from foldcraft.operators import win_ratios
from foldcraft.operators.metrics import streamable_metric_aggregates
from foldcraft.operators.scaling import ZScoreScaler
from foldcraft.plans import modelling
from foldcraft.plans.accounts.settings import MODELS
from foldcraft.plans.scores.claim_scores import read_targets
from foldcraft.sources import files
from foldcraft.sources.project import Project
from foldcraft.sources.tables import ACCOUNT_FEATURES, read_table, stream_table
from foldcraft.streaming.runner import (
    append_exactly_once,
    deduplicate_stream,
    upsert_aggregates,
)


def stream_win_ratios(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert wins, losses and win ratio per team and season, handling late, out-of-order and duplicate results."""
    results_df = stream_table(spark, data_dir, "season_games", files_per_batch)
    games_df = deduplicate_stream(
        results_df.filter(win_ratios.is_valid_game()).select(*win_ratios.GAME_COLUMNS),
        ["game_id"],
    )
    ratios_df = win_ratios.with_win_ratio(win_ratios.aggregate_team_records(games_df))
    return upsert_aggregates(
        ratios_df, Project.at(spark, project_dir), "win_ratios", ["season", "team"]
    )


def stream_blend_upsert(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the running mean score, score count and latest scoring timestamp for each claim."""
    blends_df = (
        _stream_scores(spark, data_dir, files_per_batch)
        .groupBy("id")
        .agg(
            F.count("*").cast("int").alias("n_models"),
            F.avg("p").alias("p"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )
    return upsert_aggregates(
        blends_df, Project.at(spark, project_dir), "claim_blends", ["id"]
    )


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert accuracy, log loss and mean probability per model and day. Late scores update their scoring date's row."""
    scores_df = _stream_scores(spark, data_dir, files_per_batch).join(
        read_targets(spark, data_dir), "id"
    )
    metrics_df = scores_df.groupBy(
        "model", F.col("scored_at").cast("date").alias("score_date")
    ).agg(*streamable_metric_aggregates())
    return upsert_aggregates(
        metrics_df,
        Project.at(spark, project_dir),
        "daily_metrics",
        ["model", "score_date"],
    )


def stream_account_scoring(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally predict the probability of target 1 for each account in the test table.

    The first run fits a scaler and a logistic model on the training accounts and saves them. Every run uses the saved
    scaler and model, so predictions do not depend on when an account arrives.
    """
    project = Project.at(spark, project_dir)
    model_dir = project.model_path("account_scorer")
    scaler_path = files.join(model_dir, "scaler.json")
    if not files.exists(spark, scaler_path):
        accounts_df = read_table(spark, data_dir, "accounts_train")
        scaler = ZScoreScaler.fit(accounts_df, ACCOUNT_FEATURES)
        train_df = scaler.transform(accounts_df).drop(*scaler.constant)
        store.save_model(
            spark, model_dir, modelling.train(MODELS["logistic"], train_df)
        )
        files.write_json(spark, scaler_path, scaler.to_dict())

    scaler = ZScoreScaler.from_dict(files.read_json(spark, scaler_path))
    model = store.load_model(spark, model_dir)
    scaled_df = scaler.transform(
        stream_table(spark, data_dir, "accounts_test", files_per_batch)
    )
    return append_exactly_once(
        model.score_table(scaled_df).select("id", "p"), project, "account_scores"
    )


def _stream_scores(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    scores_df = stream_table(spark, data_dir, "claim_scores", files_per_batch)
    return deduplicate_stream(
        scores_df.filter(F.col("p").isNotNull()).drop("fold"), ["id", "model"]
    )
