"""Pipeline stages that turn season results into a win probability for each requested pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.models import Logistic, store
from foldcraft.operators.metrics import streamable_metric_aggregates
from foldcraft.operators.splits import assign_hold_out
from foldcraft.operators.win_ratios import difference_column_names
from foldcraft.plans import modelling
from foldcraft.plans.seasons.data_sets import (
    GAMES,
    LAGS,
    PAIRINGS,
    save_game_dataset,
    save_pairing_dataset,
)
from foldcraft.plans.seasons.ratios import build_validated_histories, read_games
from foldcraft.plans.stages import STAGES, Task
from foldcraft.runtime import cached, run_concurrently
from foldcraft.sources.project import Project

# Column names of the submission file.
SUBMISSION_HEADER = ("Id", "Pred")


class SeasonTask(Task):
    """Trains the win model on a random half of the games and evaluates it on the other half."""

    models = {"logistic": Logistic(penalty="l1", c=0.01, balanced=True)}

    def data_stage(self, project: Project, data_dir: str) -> None:
        with cached(read_games(project.spark, data_dir)) as games:
            ratio_lookup = build_validated_histories(games)
            run_concurrently(
                project.spark,
                [
                    lambda: save_game_dataset(project, data_dir, games, ratio_lookup),
                    lambda: save_pairing_dataset(project, data_dir, ratio_lookup),
                ],
            )

    def model_stage(self, project: Project, model: str) -> DataFrame:
        games = project.load(GAMES)
        pairings = project.load(PAIRINGS)
        labelled_df = games.select(
            F.col("game_id").alias("id"),
            F.col("result").alias("target"),
            *difference_column_names(LAGS),
        )
        split_df = assign_hold_out(labelled_df, "id", 0.5, output=modelling.HELD_OUT)
        trained = modelling.train(
            self.models[model], split_df.filter(~F.col(modelling.HELD_OUT))
        )
        metrics = (
            trained.score_table(split_df.filter(modelling.HELD_OUT))
            .agg(*streamable_metric_aggregates())
            .first()
            .asDict()
        )

        store.save_model(project.spark, project.model_path(model), trained)
        store.save_results(project.spark, project.model_path(model), metrics)
        project.report(
            f"{model}_coefficients",
            trained.model.named_coefficients(trained.feature_names),
        )
        project.report(f"{model}_hold_out", metrics)

        predictions = trained.score_table(pairings, "pred").select("id", "pred")
        project.write_submission(model, predictions.toDF(*SUBMISSION_HEADER))
        return predictions


TASK = SeasonTask()


def season_model_submission(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Run both stages and return the first team's win probability for each requested pairing."""
    return TASK.run(spark, STAGES, Project.at(spark, project_dir).root, data_dir)
