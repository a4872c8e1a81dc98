"""Raw table schemas and readers. A table ``name`` is stored as the Parquet file or directory ``name.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from foldcraft.sources import files

# Claim feature columns. Those in CLAIM_STRING_COLUMNS are strings; the rest are numeric.
CLAIM_FEATURES = tuple(f"v{number}" for number in range(1, 132))
CLAIM_STRING_COLUMNS = tuple(
    "v3 v22 v24 v30 v31 v47 v52 v56 v66 v71 v74 v75 v79 v91 v107 v110 v112 v113 v125".split()
)
CLAIM_NUMERIC_COLUMNS = tuple(
    name for name in CLAIM_FEATURES if name not in CLAIM_STRING_COLUMNS
)

ACCOUNT_FEATURES = tuple(f"f{number:02d}" for number in range(1, 81))

_CLAIM_FIELDS = ", ".join(
    f"{name} {'string' if name in CLAIM_STRING_COLUMNS else 'double'}"
    for name in CLAIM_FEATURES
)
_ACCOUNT_FIELDS = ", ".join(f"{name} double" for name in ACCOUNT_FEATURES)

SCHEMAS = {
    "claims_train": f"id bigint, target int, {_CLAIM_FIELDS}",
    "claims_test": f"id bigint, {_CLAIM_FIELDS}",
    "claim_scores": "id bigint, model string, fold int, p double, scored_at timestamp_ntz",
    "accounts_train": f"id bigint, target int, {_ACCOUNT_FIELDS}",
    "accounts_test": f"id bigint, {_ACCOUNT_FIELDS}",
    "season_games": (
        "game_id bigint, season int, daynum int, wteam bigint, wscore int, lteam bigint, lscore int, "
        "wloc string, numot int, reported_at timestamp_ntz"
    ),
    "tourney_ranks": "season int, league bigint, rank_code string, team bigint",
    "matchups": "id string, pred double",
    "image_list": "img string, folder string, subject string, classname string",
    "image_files": "path string, height int, width int, pixels array<smallint>",
    "image_scores": "img string, fold int, probs array<double>",
    "loss_log": (
        "run_id bigint, search_id bigint, learning_rate double, max_depth int, fold int, round_no int, loss double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table under ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_rebalanced(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table for expensive per-row processing, repartitioning it if it is too small to use every core.

    Parquet splits only at row group boundaries, so a table with few files can leave most cores idle. A table with at
    least one file per core is not shuffled.
    """
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= n_cores or df.rdd.getNumPartitions() > n_cores:
        return df
    return df.repartition(n_cores, df.columns[0])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob pattern. Use a glob, since a table may be a single file.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    return reader.parquet(files.join(escaped_dir, f"{{{name}.parquet}}"))
