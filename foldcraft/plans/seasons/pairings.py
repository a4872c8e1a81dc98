"""Jobs that validate, enrich and generate the pairings to predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcraft.operators.pairings import (
    parse_requests,
    generate_pairings,
    with_rank_difference,
)
from foldcraft.sources.tables import read_table


def matchup_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested id with its row count and, if it is valid, its parsed season and teams.

    Ids have the form ``2016_104_117``. Malformed ids get no prediction, so check for them before submitting.
    """
    return parse_requests(read_table(spark, data_dir, "matchups"))


def matchup_rank_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' tournament ranks and their difference for each valid requested id."""
    requests = matchup_id_audit(spark, data_dir).filter("is_valid")
    ranked = with_rank_difference(
        requests, read_table(spark, data_dir, "tourney_ranks")
    )
    return ranked.select("id", "rank1", "rank2", "rank_diff")


def tournament_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the ids of all possible tournament pairings per season and league, in submission template format."""
    return generate_pairings(read_table(spark, data_dir, "tourney_ranks"))
