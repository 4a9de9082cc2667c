"""Approximate nearest neighbours by cosine similarity, using query-aware LSH (Huang et al., VLDB 2015).

Unit vectors are projected onto random lines, and each line's projections are stored in a sorted array. A vector
collides with a query on a line if it falls in a window centred on the query's projection. Candidates that reach
the collision threshold are scored exactly. The windows are widened until enough scored candidates lie within
the search radius, which avoids rehashing with wider buckets (virtual rehashing).

Vectors are partitioned into blocks of bounded size, each with its own index. Every query searches every block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from queixario.llm.batches.arrays import from_list_array
from queixario.settings import SHUFFLE_PARTITIONS
from queixario.shipping import ship_package

# Window half-width, in search radii. At this width, collisions best distinguish distances near the radius.
_BUCKET_HALF_WIDTH = 1.4
_RADIUS_GROWTH = 1.5
_MIN_RADIUS = 0.01
_CALIBRATION_VECTORS = 16
_PARTITIONS_PER_CELL = 4
_NEIGHBOUR_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    lines: int = 192,
    recall: float = 0.97,
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours: `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    Both inputs need an integer `vec_id` and an array `embedding`; other columns are ignored. A query never
    matches the vector with the same id. Each true neighbour is found with probability at least `recall`;
    more `lines` (random projections) leave fewer candidates to score. Scores are exact, in double precision,
    and ties are broken by the smaller id. If there are fewer than `k` candidates, all are returned. The result
    is empty if there are no candidates or no queries.

    Rows with a null id are dropped, as are vectors that are null, empty or all zeros, or that contain a null or
    non-finite value. Vectors of different dimensions are never compared. Rows are deduplicated by id, keeping
    the lexicographically smallest vector.
    """
    if not (k >= 1 and lines >= 1 and 0 < recall < 1 and block_rows >= 1):
        raise ValueError(
            "Expected k, lines and block_rows of at least 1, and 0 < recall < 1"
        )
    ship_package(vectors.sparkSession)
    num_vector_blocks, num_query_blocks = (
        df.count() // block_rows + 1 for df in (vectors, queries)
    )

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), num_blocks).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    vector_df = (
        _filter_valid_vectors(vectors)
        .withColumn("block", hash_to_block(num_vector_blocks))
        .withColumn("wave", explode_blocks(num_query_blocks))
    )
    query_df = (
        _filter_valid_vectors(queries)
        .withColumn("block", explode_blocks(num_vector_blocks))
        .withColumn("wave", hash_to_block(num_query_blocks))
    )
    group_keys = ["dimensions", "block", "wave"]
    # Each group is small but compute-heavy, so adaptive query execution must not coalesce the partitions.
    num_partitions = min(
        _PARTITIONS_PER_CELL * num_vector_blocks * num_query_blocks,
        SHUFFLE_PARTITIONS.get(vectors.sparkSession),
    )
    vector_df, query_df = (
        df.repartition(num_partitions, *group_keys) for df in (vector_df, query_df)
    )

    def search_block(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        if vector_block.num_rows == 0 or query_block.num_rows == 0:
            return _NEIGHBOUR_SCHEMA.empty_table()
        index = CollisionIndex(Vectors.of(vector_block), lines, seed)
        return pa.Table.from_batches(
            index.search(Vectors.of(query_block), k, recall), _NEIGHBOUR_SCHEMA
        ).combine_chunks()

    candidates = vector_df.groupBy(*group_keys).cogroup(query_df.groupBy(*group_keys))
    candidates = candidates.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    df = df.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    df = df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("embedding")
    )
    return df.withColumn("dimensions", size("embedding"))


def collision_threshold(lines: int, recall: float) -> int:
    """Return the highest collision count a vector at the search radius reaches with probability at least `recall`."""
    collision_prob = math.erf(_BUCKET_HALF_WIDTH / math.sqrt(2))
    pmf = np.ones(1)
    for _ in range(lines):
        pmf = np.convolve(pmf, [1 - collision_prob, collision_prob])
    return int(np.searchsorted(np.cumsum(pmf), 1 - recall, side="right"))


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        table = table.sort_by("vec_id")
        values = (
            from_list_array(table["embedding"])[0]
            .astype(np.float64)
            .reshape(table.num_rows, -1)
        )
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        return cls(table["vec_id"].to_numpy(), np.ldexp(values, -exponents))

    @cached_property
    def norms(self) -> np.ndarray:
        return np.sqrt((self.values**2).sum(axis=1))

    def cosines(
        self, indices: np.ndarray, query: np.ndarray, query_norm: float
    ) -> np.ndarray:
        """Compute cosine similarities row by row, as a matrix product may round equal rows differently and break ties."""
        return (self.values[indices] * query).sum(axis=1) / (
            self.norms[indices] * query_norm
        )


class CollisionIndex:
    """LSH index. `sorted` holds each line's sorted projections, and `ranks` each vector's position in them."""

    def __init__(self, vectors: Vectors, lines: int, seed: int):
        self.vectors = vectors
        self.directions = np.random.default_rng(seed).standard_normal(
            (lines, vectors.values.shape[1])
        )
        projections = self._projected(vectors)
        order = np.argsort(projections, axis=1)
        self.sorted = np.take_along_axis(projections, order, axis=1)
        self.ranks = np.empty(order.shape, np.min_scalar_type(len(vectors.ids)))
        np.put_along_axis(self.ranks, order, np.arange(len(vectors.ids)), axis=1)
        self.verified = 0

    def search(
        self, queries: Vectors, k: int, recall: float
    ) -> Iterator[pa.RecordBatch]:
        ids = self.vectors.ids
        threshold = collision_threshold(len(self.directions), recall)
        initial_radius = self._usual_radius(k)
        centres = self._projected(queries).T
        for query_id, vector, norm, centre in zip(
            queries.ids, queries.values, queries.norms, centres
        ):
            seen = ids == query_id
            top_k = np.empty(0, np.int64)
            scores = np.empty(0)
            radius, kth_distance = 0.0, np.inf
            while radius < kth_distance and not seen.all():
                radius = min(max(radius * _RADIUS_GROWTH, initial_radius), kth_distance)
                candidates = np.flatnonzero(
                    (self._collisions(centre, radius) >= threshold) & ~seen
                )
                seen[candidates] = True
                self.verified += len(candidates)
                top_k = np.append(top_k, candidates)
                scores = np.append(
                    scores, self.vectors.cosines(candidates, vector, norm)
                )
                nearest = np.lexsort((top_k, -scores))[:k]
                top_k, scores = top_k[nearest], scores[nearest]
                kth_distance = (
                    _cosine_to_distance(scores[-1]) if len(top_k) == k else np.inf
                )
            yield pa.record_batch(
                [np.full(len(top_k), query_id), ids[top_k], scores], _NEIGHBOUR_SCHEMA
            )

    def _projected(self, vectors: Vectors) -> np.ndarray:
        return self.directions @ vectors.values.T / vectors.norms

    def _collisions(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """Count, for each vector, the lines on which it falls in the window around `centre`."""
        edges = (
            self._offsets + centre + _BUCKET_HALF_WIDTH * radius * np.array([[-1], [1]])
        )
        starts = np.arange(len(centre)) * self.sorted.shape[1]
        positions = np.clip(
            np.searchsorted(self._end_to_end, edges) - starts, 0, self.sorted.shape[1]
        )
        low, high = positions.astype(self.ranks.dtype)[:, :, None]
        # Unsigned ranks below the window wrap around, so a single comparison checks both bounds.
        in_window = (self.ranks - low) < (high - low)
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(centre))
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return np.arange(len(self.directions)) * (np.ptp(self.sorted) + 1)

    @cached_property
    def _end_to_end(self) -> np.ndarray:
        """The sorted projections, offset into disjoint ranges and flattened for a single `searchsorted` call."""
        return (self.sorted + self._offsets[:, None]).ravel()

    def _usual_radius(self, k: int) -> float:
        """Estimate the initial search radius as the median k-th neighbour distance of a few indexed vectors."""
        values = self.vectors.values
        norms = self.vectors.norms
        sample = slice(_CALIBRATION_VECTORS)
        cosines = np.sort(
            values[sample] @ values.T / np.outer(norms[sample], norms), axis=1
        )
        return max(
            _cosine_to_distance(np.median(cosines[:, -min(k + 1, len(values))])),
            _MIN_RADIUS,
        )


def _cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(max(2 - 2 * cosine, 0))
