"""Team pairings to predict, either parsed from requested ids or generated from tournament entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.functions.text import parse_matchup_id, tournament_rank
from foldcraft.operators.lookup import Lookup, join_lookups
from foldcraft.operators.ordering import with_row_index
from foldcraft.runtime import get_shuffle_partitions

TEAMS_PER_TILE = 128

_TOURNAMENT_KEYS = ("season", "league")


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Parse each distinct ``id`` into ``n_rows``, ``is_valid``, ``season``, ``team1`` and ``team2``.

    A null ``id`` is treated as an empty string.
    """
    counts_df = requests_df.groupBy(F.coalesce("id", F.lit("")).alias("id")).agg(
        F.count("*").alias("n_rows")
    )
    parsed_df = counts_df.withColumns(parse_matchup_id(F.col("id")))
    return parsed_df.select(
        "id",
        "n_rows",
        F.col("season").isNotNull().alias("is_valid"),
        "season",
        "team1",
        "team2",
    )


def with_rank_difference(pairs: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add both teams' tournament ranks in the pairing's season as ``rank1`` and ``rank2``, plus ``rank_diff``."""
    ranks_df = entries_df.groupBy("season", "team").agg(
        F.min(tournament_rank(F.col("rank_code"))).alias("rank")
    )
    lookup = Lookup.measure(ranks_df, ["season", "team"])
    team_lookups = [
        lookup.renamed({"team": f"team{side}", "rank": f"rank{side}"})
        for side in (1, 2)
    ]
    return join_lookups(pairs, team_lookups, "id").withColumn(
        "rank_diff", F.col("rank1") - F.col("rank2")
    )


def generate_pairings(entries_df: DataFrame) -> DataFrame:
    """Generate every possible pairing in each tournament, with the lower team id first.

    The output is already quadratic in the number of teams, so no larger intermediate is built. Teams are split into
    sorted tiles and each pair of tiles is exploded independently, which distributes a large tournament across tasks.
    """
    teams_df = with_row_index(
        entries_df.select(*_TOURNAMENT_KEYS, "team").distinct(),
        ["team"],
        by=_TOURNAMENT_KEYS,
    )
    tile_id = F.floor(F.col("i") / TEAMS_PER_TILE).alias("tile")
    tiles_df = teams_df.groupBy(*_TOURNAMENT_KEYS, tile_id).agg(
        F.sort_array(F.collect_list("team")).alias("teams")
    )
    opponents_df = tiles_df.select(
        *_TOURNAMENT_KEYS,
        F.col("tile").alias("opponent_tile"),
        F.col("teams").alias("opponents"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), "tile")).alias("tile"),
    )
    tile_pairs_df = tiles_df.join(
        opponents_df, [*_TOURNAMENT_KEYS, "tile"]
    ).repartition(
        get_shuffle_partitions(entries_df.sparkSession),
        *_TOURNAMENT_KEYS,
        "tile",
        "opponent_tile",
    )
    slice_start = F.when(
        F.col("tile") == F.col("opponent_tile"), F.col("place") + 2
    ).otherwise(1)
    pairs = tile_pairs_df.select(
        "*", F.posexplode("teams").alias("place", "team1")
    ).select(
        *_TOURNAMENT_KEYS,
        "team1",
        F.explode(F.slice("opponents", slice_start, TEAMS_PER_TILE)).alias("team2"),
    )
    return pairs.select(F.concat_ws("_", "season", "team1", "team2").alias("id"), "*")
