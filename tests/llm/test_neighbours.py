import math

import numpy as np
import pyarrow as pa

from foldcraft.llm import jobs, neighbours
from foldcraft.llm.neighbours import (
    CollisionSearchConfig,
    ProjectionIndex,
    nearest_neighbours,
)
from foldcraft.runtime import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_sorted_pandas, read_raw_table, rows


def recall_against_brute_force(results, vectors, k):
    recalls = []
    for query_id, matches in results.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query_id]
        np.testing.assert_allclose(
            matches.score, scores[matches.vec_id], rtol=1e-12, atol=1e-14
        )
        assert (
            list(matches["rank"]) == list(range(1, k + 1))
            and matches.score.is_monotonic_decreasing
        )
        scores[query_id] = -np.inf
        recalls.append(len(set(matches.vec_id) & set(np.argsort(-scores)[:k])) / k)
    return np.mean(recalls)


def test_recall_holds_across_shards_with_varying_vector_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    embeddings = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": vectors.tolist()})
    )
    config = CollisionSearchConfig(k=10, shard_rows=400, block_queries=40)
    actual = to_sorted_pandas(
        nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"), config)
    )
    assert (
        actual.query_id.nunique() == 60
        and recall_against_brute_force(actual, vectors, 10) >= 0.95
    )


def test_results_are_independent_of_query_block_size(spark):
    vectors = np.random.default_rng(1).standard_normal((1500, 16))
    embeddings = spark.createDataFrame(
        pa.table({"vec_id": range(1500), "embedding": vectors.tolist()})
    )
    configs = (
        CollisionSearchConfig(shard_rows=800, block_queries=size) for size in (7, 8192)
    )
    small, large = (
        rows(
            nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), config)
        )
        for config in configs
    )
    assert small == large and len(small) == 75 * 20


def test_index_scores_only_a_fraction_of_vectors():
    vectors = np.random.default_rng(0).standard_normal((8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectionIndex(np.arange(8000), vectors, CollisionSearchConfig())
    index.search(np.arange(30), vectors[:30])
    assert index.n_scored < 0.25 * 30 * 8000


def test_ties_between_duplicate_vectors_are_broken_by_key(spark):
    embeddings = create_small_df(
        spark,
        [(key, [0.3, -0.7, 0.1]) for key in range(300)],
        "vec_id int, embedding array<float>",
    )
    actual = nearest_neighbours(
        embeddings,
        embeddings.where("vec_id = 2"),
        CollisionSearchConfig(k=4, shard_rows=100),
    )
    assert rows(actual.select("rank", "vec_id")) == [(1, 0), (2, 1), (3, 3), (4, 4)]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    records = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings = create_small_df(
        spark,
        [*records, *enumerate(invalid_vectors, 3)],
        "vec_id bigint, embedding array<double>",
    )
    embeddings = with_conflicting_columns(embeddings, "id", "shard", "score", "rank")
    expected = [
        (0, 1, 2, 3.0),
        (0, 2, 1, -2.0),
        (1, 1, 0, -2.0),
        (1, 2, 2, -6.0),
        (2, 1, 0, 3.0),
        (2, 2, 1, -6.0),
    ]
    assert rows(nearest_neighbours(embeddings, embeddings)) == expected
    assert nearest_neighbours(embeddings.limit(0), embeddings).collect() == []
    assert nearest_neighbours(embeddings, embeddings.limit(0)).collect() == []


def test_skewed_key_does_not_create_oversized_tile(spark, monkeypatch):
    original_unpack = neighbours._ids_and_matrix

    def unpack_with_row_limit(tile):
        if len(tile) > 200:
            raise MemoryError(f"A tile has {len(tile)} rows on one side.")
        return original_unpack(tile)

    monkeypatch.setattr(neighbours, "_ids_and_matrix", unpack_with_row_limit)
    distinct_df = spark.range(2000).selectExpr(
        "id AS vec_id", "array(sin(id), cos(id), sin(id * id)) AS embedding"
    )
    skewed_df = distinct_df.union(
        spark.range(1000).selectExpr("0", "array(double(id % 2), 1, 0)")
    )
    config = CollisionSearchConfig(k=3, shard_rows=100, block_queries=100)
    actual, expected = (
        nearest_neighbours(df, df.where("vec_id % 50 = 0"), config)
        for df in (skewed_df, distinct_df)
    )
    assert rows(actual) == rows(expected)


def test_job_meets_recall_target(spark, data_dir):
    vectors = np.stack(
        read_raw_table(data_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(np.float64)
    actual = to_sorted_pandas(jobs.embedding_neighbours(spark, data_dir))
    assert sorted(set(actual.query_id)) == list(range(0, len(vectors), 20))
    assert recall_against_brute_force(actual, vectors, 20) >= 0.95
