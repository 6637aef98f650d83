"""Block-wise k-nearest-neighbour search over size-limited query and corpus blocks.

Queries have the columns `_query` and `_vector`. Corpus rows have `neighbour_id` and `_vector`; any
other columns are passed through to the matches. Each task emits only the top k matches per query.
An optional `_bound` column sets the maximum match distance for each query.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.execution import materialize
from fitloom.functions.matrices import to_native_dtype_matrix, split_into_chunks
from fitloom.operators.joins import lookup_join
from fitloom.operators.neighbours.sketches import Sketches

DISTANCES_AT_ONCE = 2_000_000
# Tile dimensions for sketch comparisons, sized to fit in the CPU cache.
TILE_QUERIES = 256
TILE_ROWS = 1024
PAIRS_AT_ONCE = 256
# If more than this fraction of a tile's pairs survives pruning, one matrix product is cheaper.
MAX_SURVIVING_SHARE = 0.04
# Fraction of a block searched, nearest first, to initialize thresholds for unbounded queries.
NEAREST_SHARE = 0.08
BLOCK = ["_cell", "_query_block", "_corpus_block"]


def _is_exact_in_single_precision(matrix: np.ndarray) -> bool:
    """Check whether all values are integers small enough for exact float32 dot products."""
    max_sq_norm = np.einsum("ij,ij->i", matrix, matrix).max()
    return 3 * max_sq_norm < 2**24 and (matrix == matrix.round()).all()


def closest(
    queries: np.ndarray, corpus: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each query's k nearest rows; ties go to the lower index."""
    use_float32 = _is_exact_in_single_precision(
        queries
    ) and _is_exact_in_single_precision(corpus)
    dtype = np.float32 if use_float32 else np.float64
    # One matrix product gives the squared distances minus the query's squared norm.
    augmented = np.column_stack([-2 * corpus, (corpus**2).sum(axis=1)]).astype(dtype).T
    indices, distances = [], []
    for chunk in split_into_chunks(queries, DISTANCES_AT_ONCE // len(corpus)):
        scores = np.column_stack([chunk, np.ones(len(chunk))]).astype(dtype) @ augmented
        # The product may have rounding error, so recompute distances for the top k and near ties.
        kth = np.partition(scores, k - 1, axis=1)[:, k - 1]
        tol = 1e-12 * (np.abs(kth) + (chunk**2).sum(axis=1))
        query, candidate = np.divmod(
            np.flatnonzero(scores <= (kth + tol)[:, None]), len(corpus)
        )
        sq_dists = ((chunk[query] - corpus[candidate]) ** 2).sum(axis=1)
        order = np.lexsort((candidate, sq_dists, query))
        top_k = order[
            np.searchsorted(query, np.arange(len(chunk)))[:, None] + np.arange(k)
        ]
        indices.append(candidate[top_k])
        distances.append(np.sqrt(sq_dists[top_k]))
    return np.concatenate(indices), np.concatenate(distances)


def _find_candidate_pairs(
    queries: np.ndarray,
    corpus: np.ndarray,
    tile: np.ndarray,
    sketch_matches: tuple[np.ndarray, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and corpus indices of the pairs in a tile that need an exact distance."""
    query, tile_offset = sketch_matches
    if len(query) <= len(queries) * max(MAX_SURVIVING_SHARE * len(tile), k):
        return query, tile[tile_offset]
    nearest, _ = closest(queries, corpus[tile].astype(np.float64), k)
    return np.arange(len(queries)).repeat(k), tile[nearest.ravel()]


def _measure(
    queries: np.ndarray, corpus: np.ndarray, query: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Compute the squared distance for each (`query`, `row`) index pair."""
    pairs = zip(
        split_into_chunks(query, PAIRS_AT_ONCE), split_into_chunks(row, PAIRS_AT_ONCE)
    )
    sq_dists = [
        ((queries[q_idx] - corpus[c_idx]) ** 2).sum(axis=1) for q_idx, c_idx in pairs
    ]
    return np.concatenate([np.empty(0), *sq_dists])


def _iter_candidate_batches(
    sketches: Sketches, queries: np.ndarray, thresholds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield disjoint, sorted batches of candidate row indices for the given queries.

    The caller tightens `thresholds` in place after each batch. If any query starts unbounded, the
    nearest rows are yielded first, in batches of doubling size, before the rest are pruned.
    """
    nearest = np.empty(0, dtype=int)
    if not np.isfinite(thresholds).all():
        nearest = sketches.nearest_rows(queries, NEAREST_SHARE)
        exponents = np.arange(((len(nearest) - 1) // TILE_ROWS).bit_length())
        yield from map(np.sort, np.split(nearest, TILE_ROWS * 2**exponents))
    candidate_mask = sketches.reachable(queries, thresholds)
    candidate_mask[nearest] = False
    yield np.flatnonzero(candidate_mask)


def _iter_pruned_matches(
    queries: np.ndarray, corpus: np.ndarray, k: int, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield matches for `find_nearest_within_bounds`, one chunk of nearby queries at a time.

    Exact distances are computed only for pairs whose sketches are within the query's threshold.
    After each corpus batch, the threshold tightens to the k-th smallest squared distance so far.
    """
    sketches = Sketches(queries, corpus)
    for indices in sketches.query_chunks(TILE_QUERIES):
        chunk = queries[indices].astype(np.float64)
        thresholds = bounds[indices] ** 2 * (1 + 1e-12)
        query = np.empty(0, dtype=int)
        row = np.empty(0, dtype=int)
        sq_dists = np.empty(0)
        for batch in _iter_candidate_batches(sketches, indices, thresholds):
            probes = sketches.probes(indices, thresholds)
            matches = [(query, row, sq_dists)]
            for tile in split_into_chunks(batch, TILE_ROWS):
                q_idx, c_idx = _find_candidate_pairs(
                    chunk, corpus, tile, sketches.in_reach(probes, tile), k
                )
                tile_sq_dists = _measure(chunk, corpus, q_idx, c_idx)
                in_bounds = tile_sq_dists <= thresholds[q_idx]
                matches.append(
                    (q_idx[in_bounds], c_idx[in_bounds], tile_sq_dists[in_bounds])
                )
            query, row, sq_dists = map(np.concatenate, zip(*matches))
            order = np.lexsort((row, sq_dists, query))
            rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            top_k, rank = order[rank < k], rank[rank < k]
            query = query[top_k]
            row = row[top_k]
            sq_dists = sq_dists[top_k]
            thresholds[query[rank == k - 1]] = sq_dists[rank == k - 1]
        yield indices[query], rank, row, np.sqrt(sq_dists)


def find_nearest_within_bounds(
    queries: np.ndarray, corpus: np.ndarray, k: int, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find up to k nearest rows within each query's distance bound; ties go to the lower index.

    Returns arrays of query indices, zero-based ranks, corpus row indices and distances.
    """
    is_large = (
        len(corpus) > 2 * TILE_ROWS and len(queries) * len(corpus) > DISTANCES_AT_ONCE
    )
    if is_large and np.isfinite(corpus).all() and np.isfinite(queries).all():
        matches = [
            *map(np.concatenate, zip(*_iter_pruned_matches(queries, corpus, k, bounds)))
        ]
        query_order = matches[0].argsort(kind="stable")
        query, rank, row, distances = (values[query_order] for values in matches)
    else:
        nearest = closest(queries.astype(np.float64), corpus.astype(np.float64), k)
        row, distances = map(np.ravel, nearest)
        query, rank = np.divmod(np.arange(len(row)), k)
    in_bounds = distances <= bounds[query]
    return query[in_bounds], rank[in_bounds], row[in_bounds], distances[in_bounds]


def _search_block(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """Find each query's k nearest rows in a corpus block, which must be sorted by id."""
    k = min(k, corpus.num_rows)
    query = rank = row = np.empty(0, dtype=int)
    distances = np.empty(0)
    if k and queries.num_rows:
        is_bounded = "_bound" in queries.column_names
        bounds = (
            queries["_bound"].to_numpy()
            if is_bounded
            else np.full(queries.num_rows, np.inf)
        )
        vectors = to_native_dtype_matrix(queries["_vector"]), to_native_dtype_matrix(
            corpus["_vector"]
        )
        query, rank, row, distances = find_nearest_within_bounds(*vectors, k, bounds)
    return (
        corpus.drop_columns("_vector")
        .take(row)
        .append_column("_query", queries["_query"].take(query))
        .append_column("place", pa.array(rank + 1, pa.int32()))
        .append_column("distance", pa.array(distances))
    )


def _match_schema(queries: DataFrame, corpus: DataFrame) -> StructType:
    passthrough = [
        field for field in corpus.schema if field.name not in ("_vector", "_cell")
    ]
    schema = StructType([*passthrough, queries.schema["_query"]])
    return schema.add("place", "integer").add("distance", "double")


def broadcast_search(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Find the top k matches per query. The caller must ensure the corpus fits in a broadcast."""
    corpus_bc = corpus.sparkSession.sparkContext.broadcast(
        corpus.toArrow().sort_by("neighbour_id")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_block(
                pa.Table.from_batches([batch]), corpus_bc.value, k
            ).to_batches()

    return queries.mapInArrow(search, _match_schema(queries, corpus))


def top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep each query's top k matches across blocks, setting `place` to the overall rank."""
    rank_window = Window.partitionBy("_query").orderBy("distance", "neighbour_id")
    ranked = matches.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= k)


def search_cells(
    routed_queries: DataFrame, corpus: DataFrame, k: int, rows_per_block: int
) -> DataFrame:
    """Find each query's top k matches among corpus rows whose `_cell` is in the query's `_cells`.

    Oversized cells are hash-partitioned into query blocks and corpus blocks, and each task gets
    one block from each side. Both inputs are read twice, so they should be materialized.
    """
    probes = routed_queries.withColumn("_cell", F.explode("_cells")).drop("_cells")

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        block_counts = df.groupBy("_cell").agg(
            F.ceil(F.count("*") / rows_per_block).alias(name)
        )
        return block_counts.filter(F.col(name) > 1)

    oversized_cells = materialize(
        count_blocks(probes, "_query_block").join(
            count_blocks(corpus, "_corpus_block"), "_cell", "full"
        )
    )

    def group_by_block(
        df: DataFrame, key: str, salt_col: str, replica_col: str
    ) -> GroupedData:
        with_counts = lookup_join(df, oversized_cells, ["_cell"]).fillna(
            1, [salt_col, replica_col]
        )
        salted = with_counts.withColumn(salt_col, F.pmod(F.xxhash64(key), salt_col))
        replica_ids = F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        # Re-alias the columns to avoid ambiguous references when both sides share a source table.
        return (
            salted.withColumn(replica_col, replica_ids)
            .toDF(*salted.columns)
            .groupBy(BLOCK)
        )

    def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _search_block(
            query_block, corpus_block.drop_columns(BLOCK).sort_by("neighbour_id"), k
        )

    matches = (
        group_by_block(probes, "_query", "_query_block", "_corpus_block")
        .cogroup(
            group_by_block(corpus, "neighbour_id", "_corpus_block", "_query_block")
        )
        .applyInArrow(search, _match_schema(routed_queries, corpus))
    )
    return top_k_matches(matches, k)
