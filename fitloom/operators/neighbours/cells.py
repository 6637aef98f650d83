"""Exact nearest-neighbour search over a corpus partitioned into cells around k-means centroids.

Nearby cells are packed into buckets, which are stored and searched as a unit. Each query first
probes the bucket containing its own cell to get an upper bound on its k-th distance. It then probes
the remaining buckets that the triangle inequality cannot prune (Lu, Shen, Chen and Ooi, 2012).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fitloom.execution import materialize
from fitloom.functions.columns import long_array
from fitloom.functions.matrices import (
    to_matrix,
    split_into_chunks,
    mask_to_index_lists,
    squared_distances,
)
from fitloom.operators.neighbours.blocks import (
    DISTANCES_AT_ONCE,
    top_k_matches,
    closest,
    search_cells,
)
from fitloom.operators.splits import random_sample

MAX_CELLS = 2048
SAMPLED_ROWS_PER_CELL = 12
MIN_SAMPLE = 2000
KMEANS_PASSES = 5
# Shuffling a query to a small cell costs more than searching it, so small cells share a bucket.
ROWS_PER_BUNDLE = 20_000
# A query is shuffled once per bucket it probes, so buckets grow with the corpus up to a full block.
WANTED_BUNDLES = 8
VALUES_PER_BLOCK = 30_000_000


def _find_nearest_centroid(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cells, distances = closest(vectors, centroids, 1)
    return cells.ravel(), distances.ravel()


def _fit_centroids(sample: np.ndarray, cells: int) -> np.ndarray:
    """Fit k-means centroids and return them in greedy nearest-neighbour order."""
    centroids = np.unique(sample[:cells], axis=0)
    for _ in range(KMEANS_PASSES):
        labels, _ = _find_nearest_centroid(sample, centroids)
        centroids = np.array(
            [sample[labels == cell].mean(axis=0) for cell in np.unique(labels)]
        )
    sq_dists = squared_distances(centroids, centroids)
    order = [0]
    while len(order) < len(centroids):
        sq_dists[:, order[-1]] = np.inf
        order.append(sq_dists[order[-1]].argmin())
    return centroids[order]


def _pack_cells(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Pack consecutive cells into buckets of up to `capacity` rows; return their start indices."""
    bucket_starts, bucket_rows = [0], 0
    for cell, size in enumerate(sizes):
        if bucket_rows and bucket_rows + size > capacity:
            bucket_starts.append(cell)
            bucket_rows = 0
        bucket_rows += size
    return np.array(bucket_starts)


@dataclass(frozen=True)
class _CellIndex:
    """Index of each cell's centroid, row count and radius (distance to its farthest row)."""

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    bundle_starts: np.ndarray
    k: int

    def _in_bundles(self, cell_mask: np.ndarray) -> np.ndarray:
        return np.logical_or.reduceat(
            cell_mask & (self.sizes > 0), self.bundle_starts, axis=1
        )

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the first-pass bucket mask, covering enough nearest cells to hold k rows."""
        order = squared_distances(vectors, self.centres).argsort(axis=1, kind="stable")
        sizes = self.sizes[order]
        cell_mask = np.zeros(order.shape, bool)
        np.put_along_axis(
            cell_mask, order, sizes.cumsum(axis=1) - sizes < self.k, axis=1
        )
        return self._in_bundles(cell_mask)

    def within(self, queries: np.ndarray) -> np.ndarray:
        """Return a mask of the buckets that may contain a row within each query's bound.

        Each row of `queries` is a vector with its distance bound appended. The distance to any row
        in a cell is at least the distance to the cell's bounding sphere, and at least the distance
        to the hyperplane separating that cell from the query's own.
        """
        vectors, bounds = queries[:, :-1], queries[:, -1:]
        sq_dists = squared_distances(vectors, self.centres)
        centroid_dists = np.sqrt(
            squared_distances(self.centres[sq_dists.argmin(axis=1)], self.centres)
        )
        tol = (
            1e-6
            * np.sqrt((self.centres**2).sum(axis=1).max() + sq_dists.max(axis=1))[
                :, None
            ]
        )
        sq_dist_diffs = sq_dists - sq_dists.min(axis=1, keepdims=True)
        plane_dists = sq_dist_diffs / (2 * centroid_dists + tol + np.finfo(float).tiny)
        lower_bounds = np.maximum(np.sqrt(sq_dists) - self.radii, plane_dists)
        return self._in_bundles(lower_bounds <= bounds + tol)


def _partition_corpus(
    corpus: DataFrame, k: int, rows_per_block: int
) -> tuple[DataFrame, _CellIndex]:
    """Return the corpus with each row's bucket id in `_cell`, along with the cell index."""
    sc = corpus.sparkSession.sparkContext
    num_cells = min(MAX_CELLS, math.isqrt(corpus.count()))
    sample_df = random_sample(
        corpus, "neighbour_id", max(MIN_SAMPLE, num_cells * SAMPLED_ROWS_PER_CELL)
    )
    sample = to_matrix(sample_df.select("_vector").toArrow()["_vector"])
    centroids_bc = sc.broadcast(_fit_centroids(sample, num_cells))

    @F.arrow_udf("cell int, distance double")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        cells, distances = _find_nearest_centroid(
            to_matrix(vectors), centroids_bc.value
        )
        return pa.StructArray.from_arrays(
            [cells.astype(np.int32), distances], ["cell", "distance"]
        )

    assigned = materialize(corpus.withColumn("_at", assign_cell("_vector")))
    sizes = np.zeros(len(centroids_bc.value), dtype=int)
    radii = np.zeros(len(centroids_bc.value))
    cell_stats = assigned.groupBy("_at.cell").agg(F.count("*"), F.max("_at.distance"))
    for cell, size, radius in cell_stats.collect():
        sizes[cell], radii[cell] = size, radius
    bucket_capacity = min(
        rows_per_block, max(ROWS_PER_BUNDLE, sizes.sum() // WANTED_BUNDLES)
    )
    cells = _CellIndex(
        centroids_bc.value, sizes, radii, _pack_cells(sizes, bucket_capacity), k
    )
    bucket_ids = long_array(
        np.searchsorted(cells.bundle_starts, range(len(sizes)), "right") - 1
    )
    return (
        assigned.withColumn("_cell", bucket_ids[F.col("_at.cell")].cast("int")).drop(
            "_at"
        ),
        cells,
    )


def _select_probe_cells(
    spark: SparkSession,
    cells: _CellIndex,
    choose: Callable[..., np.ndarray],
    inputs: Column,
) -> Column:
    """Return the bucket ids that `choose`, a `_CellIndex` method, selects for each input row."""
    index_bc = spark.sparkContext.broadcast(vars(cells))

    @F.arrow_udf("array<int>")
    def select_buckets(rows: pa.Array) -> pa.Array:
        index = _CellIndex(**index_bc.value)
        chunks = split_into_chunks(to_matrix(rows), DISTANCES_AT_ONCE // MAX_CELLS)
        return pa.concat_arrays(
            [mask_to_index_lists(choose(index, chunk)) for chunk in chunks]
        )

    return select_buckets(inputs)


def _downcast_vectors(
    queries: DataFrame, corpus: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Both sides as `array<tinyint>` if all values are whole and from 0 to 255, as pixels are.

    The search stores and shuffles every vector several times. Spark's bytes are signed, so the
    values are lowered by 128, which changes no distance.
    """
    element_types = (
        df.schema["_vector"].dataType.elementType for df in (queries, corpus)
    )
    if not all(
        isinstance(element_type, IntegralType) for element_type in element_types
    ):
        return queries, corpus
    queries = materialize(queries)
    vectors = queries.select("_vector").union(corpus.select("_vector"))
    if not vectors.filter(
        (F.array_min("_vector") < 0) | (F.array_max("_vector") > 255)
    ).isEmpty():
        return queries, corpus
    as_bytes = F.transform("_vector", lambda value: (value - 128).cast("tinyint"))
    return queries.withColumn("_vector", as_bytes), corpus.withColumn(
        "_vector", as_bytes
    )


def exact_cell_search(
    queries: DataFrame, corpus: DataFrame, k: int, rows_per_block: int
) -> DataFrame:
    """Find each query's exact top k matches in a corpus of any size. No pair is searched twice."""
    spark = queries.sparkSession
    [num_dims] = corpus.select(F.array_size("_vector")).first()
    rows_per_block = min(rows_per_block, math.ceil(VALUES_PER_BLOCK / num_dims))
    queries, corpus = _downcast_vectors(queries, corpus)
    corpus, cells = _partition_corpus(corpus, k, rows_per_block)
    nearest_buckets = _select_probe_cells(
        spark, cells, _CellIndex.nearest, F.col("_vector")
    )
    routed = materialize(queries.withColumn("_cells", nearest_buckets))
    first_pass = materialize(search_cells(routed, corpus, k, rows_per_block))

    bounded = routed.join(
        first_pass.groupBy("_query").agg(F.max("distance").alias("_bound")), "_query"
    )
    with_bound = F.array_append(F.col("_vector").cast("array<double>"), F.col("_bound"))
    remaining_buckets = F.array_except(
        _select_probe_cells(spark, cells, _CellIndex.within, with_bound), "_cells"
    )
    rerouted = materialize(bounded.withColumn("_cells", remaining_buckets))
    return top_k_matches(
        first_pass.unionByName(search_cells(rerouted, corpus, k, rows_per_block)), k
    )
