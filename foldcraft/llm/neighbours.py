"""Approximate maximum inner product search using collision counting.

Vectors are mapped onto a unit sphere, where a larger inner product means a smaller distance, and sorted by their
projections onto many random directions. A vector collides with a query in a direction if its projection falls in a
window around the query's. Vectors with enough collisions are scored exactly. If too few of them are within the current
search radius, the windows are widened over the same sorted arrays, which is known as virtual rehashing (Huang et al.,
"Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search", 2015).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches one
(shard, block) tile at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcraft.llm.batches import repartition_round_robin, iter_key_groups
from foldcraft.llm.columns import named

# Window half-width, in standard deviations of the projected offset of a vector at the search radius.
_HALF_WIDTH = 1.5
_RADIUS_GROWTH = 1.25
_LEAST_RADIUS, _DIAMETER = 1e-3, 2.0
_PILOT_VECTORS = 512
_QUERY_BATCH_SIZE = 32


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Configuration for collision-counting search.

    ``recall`` is the probability that a vector exactly at the final radius reaches the collision threshold; it is
    higher for closer vectors. More projections do not change recall, but reduce the false positives that get scored.

    Each shard is shuffled and indexed once per query block, and each block is shuffled once per shard. For a given
    task memory budget, this cost is lowest when shards and blocks are the same size. Block size does not affect results.
    """

    k: int = 20
    recall: float = 0.9
    n_projections: int = 128
    shard_rows: int = 8192
    block_queries: int = 8192
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Minimum collision count for a candidate, from the normal approximation to the binomial distribution."""
        prob = 2 * NormalDist().cdf(_HALF_WIDTH) - 1
        collision_dist = NormalDist(
            self.n_projections * prob, math.sqrt(self.n_projections * prob * (1 - prob))
        )
        return max(math.floor(collision_dist.inv_cdf(1 - self.recall)), 0)

    def most_in_one_of(self, n_shards: int) -> int:
        """Estimate an upper bound on the top-``k`` neighbours per shard, over three standard deviations above the mean."""
        mean = self.k / n_shards
        return min(math.ceil(mean + 3 * math.sqrt(mean)) + 1, self.k)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    search: CollisionSearchConfig = CollisionSearchConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``search.k`` neighbours of each query, with only (query_id, rank, vec_id, score).

    ``score`` is the inner product of the original vectors in double precision, and ties go to the smaller key. A query
    never matches its own key, and gets all candidates if there are fewer than ``k``. Only vectors with the same
    dimension as the query are candidates. Rows are dropped if their key is null, or their vector is null, all zeros or
    contains a null or non-finite value. Rows are deduplicated by key, keeping the lexicographically smallest vector.
    The result is empty if either input is empty.
    """
    vectors = _prepare_vectors(vectors, key, vector)
    queries = _prepare_vectors(queries, key, vector)
    n_shards = max(math.ceil(vectors.count() / search.shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / search.block_queries), 1)

    def hash_bucket(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def explode_buckets(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    tiled_vectors = vectors.select(
        "*",
        hash_bucket(n_shards).alias("shard"),
        explode_buckets(n_blocks).alias("block"),
    )
    tiled_queries = queries.select(
        "*",
        explode_buckets(n_shards).alias("shard"),
        hash_bucket(n_blocks).alias("block"),
    )
    tiles = tiled_vectors.withColumn("is_query", F.lit(False)).union(
        tiled_queries.withColumn("is_query", F.lit(True))
    )
    candidates = (
        repartition_round_robin(
            tiles,
            F.col("shard").cast("bigint") * n_blocks + F.col("block"),
            n_shards * n_blocks,
        )
        .withColumn("width", F.size("vector"))
        .sortWithinPartitions("shard", "block", "width", "id")
        .mapInArrow(
            partial(_search_tiles, search, n_shards),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    # Spark pushes down the rank limit, so each task keeps only the top k per query before the window's shuffle.
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= search.k
    )


class ProjectionIndex:
    """Index of one shard, storing the sorted projections and each vector's rank for every direction.

    With more shards, each has to find fewer neighbours at the target recall, so its windows can stay narrower.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        search: CollisionSearchConfig,
        n_shards: int = 1,
    ):
        self._ids = ids
        self._vectors = vectors
        self._search = search
        self._n_sure = search.most_in_one_of(n_shards)
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._directions = _directions(augmented.shape[1], search)
        projections = self._directions @ augmented.T
        order = projections.argsort(axis=1)
        self._sorted = np.take_along_axis(projections, order, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(
            self._places,
            order,
            np.arange(len(ids), dtype=self._places.dtype)[None, :],
            axis=1,
        )
        self.n_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and scores of the approximate top-k vectors for each query."""
        k = self._search.k
        norms = np.linalg.norm(queries, axis=1)
        centres = self._directions[:, :-1] @ (queries / norms[:, None]).T
        radii = self._first_radii(query_ids, queries, norms)
        seen = query_ids[:, None] == self._ids
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        pending = list(range(len(queries)))
        while pending:
            is_candidate = (
                self._collisions(centres[:, pending], radii[pending])
                >= self._search.threshold
            )
            is_candidate[radii[pending] >= _DIAMETER] = True
            active, pending = pending, []
            for i, candidates in zip(active, is_candidate & ~seen[active], strict=True):
                seen[i] |= candidates
                top_k[i] = _, scores = self._verify(
                    queries[i], np.flatnonzero(candidates), *top_k[i]
                )
                required_radius = (
                    self._distance(scores[self._n_sure - 1], norms[i])
                    if len(scores) == k
                    else _DIAMETER
                )
                if radii[i] < required_radius:
                    radii[i] = min(required_radius, radii[i] * _RADIUS_GROWTH)
                    pending.append(i)
        return top_k

    def _first_radii(
        self, query_ids: np.ndarray, queries: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        """Estimate a generous initial radius per query from a sample of vectors, which avoids most widening rounds."""
        step = max(len(self._ids) // _PILOT_VECTORS, 1)
        scores = queries @ self._vectors[::step].T
        scores[query_ids[:, None] == self._ids[::step]] = -np.inf
        rank = min(math.ceil(2 * self._n_sure / step), scores.shape[1])
        return np.maximum(
            self._distance(np.sort(scores, axis=1)[:, -rank], norms), _LEAST_RADIUS
        )

    def _distance(self, score: np.ndarray, query_norm: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.clip(2 - 2 * score / query_norm / self._scale, 0, _DIAMETER**2)
        )

    def _collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """For each (query, vector) pair, count the directions in which the vector falls in the query's window."""
        rank_dtype = self._places.dtype
        counts = np.zeros(
            (len(radii), len(self._ids)), np.min_scalar_type(len(centres))
        )
        for projections, ranks, centre in zip(
            self._sorted, self._places, centres, strict=True
        ):
            start = projections.searchsorted(
                centre - _HALF_WIDTH * radii, "left"
            ).astype(rank_dtype)[:, None]
            end = projections.searchsorted(
                centre + _HALF_WIDTH * radii, "right"
            ).astype(rank_dtype)[:, None]
            # Unsigned subtraction wraps around for ranks before the window, so one comparison checks both bounds.
            counts += (ranks - start < end - start).view(np.uint8)
        return counts

    def _verify(
        self, query: np.ndarray, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score new candidates and merge them into the top k. Row-wise sums give identical vectors identical scores."""
        self.n_scored += len(rows)
        ids = np.concatenate([ids, self._ids[rows]])
        scores = np.concatenate(
            [scores, np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)]
        )
        top_indices = np.flatnonzero(
            scores >= np.sort(scores)[-self._search.k :].min(initial=np.inf)
        )
        order = top_indices[
            np.lexsort([ids[top_indices], -scores[top_indices]])[: self._search.k]
        ]
        return ids[order], scores[order]


def _prepare_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Drop invalid vectors and deduplicate by key. Map-side aggregation stops a hot key from skewing a shard or block."""
    non_null_df = df.select(
        named(key).cast("bigint").alias("id"), named(vector).alias("vector")
    ).dropna()
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    valid_df = non_null_df.filter(is_finite & F.exists("vector", lambda x: x != 0))
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _directions(width: int, search: CollisionSearchConfig) -> np.ndarray:
    """Generate random directions, scaled so the projection of a unit offset has variance 1.

    Orthogonal directions reduce the variance of the collision counts.
    """
    rng = np.random.default_rng(search.seed)
    n = search.n_projections
    bases = [
        np.linalg.qr(rng.standard_normal((width, min(width, n))))[0].T
        for _ in range(math.ceil(n / width))
    ]
    return np.concatenate(bases)[:n] * math.sqrt(width)


def _search_tiles(
    search: CollisionSearchConfig, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in iter_key_groups(batches, "shard", "block", "width"):
        tile = pa.concat_batches(list(group))
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        if is_query.all() or not is_query.any():
            continue
        index = ProjectionIndex(
            *_ids_and_matrix(tile.filter(~is_query)), search, n_shards
        )
        query_ids, queries = _ids_and_matrix(tile.filter(is_query))
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            ids, scores = zip(
                *index.search(query_ids[batch_slice], queries[batch_slice]), strict=True
            )
            repeated_query_ids = np.repeat(query_ids[batch_slice], list(map(len, ids)))
            yield pa.record_batch(
                {
                    "query_id": repeated_query_ids,
                    "vec_id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }
            )


def _ids_and_matrix(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), rows["vector"].flatten().to_numpy().reshape(
        len(rows), -1
    ).astype(np.float64)
