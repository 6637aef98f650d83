"""Approximate nearest neighbour search by cosine on shifted Hilbert curves (Liao et al., 2001).

Unit vectors are projected to a few dimensions and sorted along several Hilbert curves, each with
its own projection and shift. A query is compared with the vectors within a window of its position
on each curve, and the top matches from all windows are merged by exact cosine similarity.

The required window size depends on the data, so it is calibrated: a brute-force search on a bounded
sample of queries measures how far away the true neighbours are along the curves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.execution import materialize, broadcast_model
from fitloom.functions.columns import column, seeded_hash
from fitloom.functions.matrices import to_list_array, to_matrix
from fitloom.llm.hilbert import Curve
from fitloom.operators.joins import salted_join
from fitloom.operators.ordering import with_row_number

NUM_CURVES = 8
CURVE_AXES = 12
TARGET_RECALL = 0.98
SAMPLE_SIZE = 500
MIN_WINDOW = 64
# Each task compares one block of a curve with the queries whose windows overlap it.
MIN_BLOCK, MAX_BLOCK = 512, 16_384
SCORE_BATCH_SIZE = 1 << 21
PRODUCT_BATCH_SIZE = 1 << 16
# Matrix products of different shapes may round the same cosine differently by this much.
ROUNDING_TOLERANCE = 1e-12


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        column(id_col).alias("id"), column(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return vectors_df.filter(F.col("id").isNotNull() & is_finite & is_nonzero)


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute cosines for pairs of unit vectors, in batches since all pairs in a block may tie."""
    similarities = np.empty(len(left_idx))
    batch_size = max(1, PRODUCT_BATCH_SIZE // left.shape[1])
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        similarities[batch] = (left[left_idx[batch]] * right[right_idx[batch]]).sum(
            axis=1
        )
    return similarities


def find_top_matches(
    queries: pa.Table, candidates: pa.Table, keep: int, window: int | None = None
) -> pa.Table:
    """Return the top `keep` candidates for each query, within `window` positions if given."""
    candidates = candidates.filter(
        pc.greater(pc.list_value_length(candidates["ids"]), 0)
    )
    query_indices = [np.zeros(0, int)]
    match_indices = [np.zeros(0, int)]
    scores = [np.zeros(0)]
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.take(
            pc.sort_indices(pc.list_element(candidates["ids"], 0))
        )
        left = _normalize_rows(queries["vector"])
        right = _normalize_rows(candidates["vector"])
        batch_size = max(1, SCORE_BATCH_SIZE // len(right))
        kth = -min(keep, len(right))
        for start in range(0, len(left), batch_size):
            approx = left[start : start + batch_size] @ right.T
            if window is not None:
                query_pos = queries["place"][start : start + batch_size].to_numpy()[
                    :, None
                ]
                candidate_pos = candidates["place"].to_numpy()
                np.putmask(
                    approx,
                    (candidate_pos < query_pos - window)
                    | (candidate_pos > query_pos + window),
                    -np.inf,
                )
            rows, cols = np.nonzero(
                approx > np.partition(approx, kth)[:, [kth]] - ROUNDING_TOLERANCE
            )
            exact = _cosine_similarities(left, start + rows, right, cols)
            order = np.lexsort((-exact, rows))
            top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < keep]
            query_indices.append(start + rows[top_k])
            match_indices.append(cols[top_k])
            scores.append(exact[top_k])
    matched = candidates.select(["entry", "ids"]).take(np.concatenate(match_indices))
    return pa.table(
        {
            "query": queries["entry"].take(np.concatenate(query_indices)),
            "entry": matched["entry"],
            "ids": matched["ids"],
            "score": np.concatenate(scores),
        }
    )


def _match_schema(entries_df: DataFrame) -> str:
    ids_type = entries_df.schema["ids"].dataType.simpleString()
    return f"query long, entry long, ids {ids_type}, score double"


def _merge_top_matches(matches_df: DataFrame, keep: int) -> DataFrame:
    """Merge partial results into the top `keep` distinct entries for each query."""
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), F.get("ids", 0))
    ranked_df = matches_df.withColumn("rank", F.dense_rank().over(rank_window))
    return ranked_df.filter(F.col("rank") <= keep).drop("rank").distinct()


def _deduplicate_vectors(
    corpus_df: DataFrame, queries_df: DataFrame, keep: int
) -> DataFrame:
    """Return one row per distinct vector, with its `entry` number, `ids` and query flag `asked`.

    Duplicates tie and ties go to the smaller id, so only a vector's `keep` smallest ids can appear
    in the results.
    """
    query_vectors_df = queries_df.select("vector").distinct()
    dedup_window = Window.partitionBy("vector").orderBy(F.asc_nulls_first("id"))
    return materialize(
        corpus_df.distinct()
        .unionByName(query_vectors_df, allowMissingColumns=True)
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") <= keep + 1)
        .groupBy("vector")
        .agg(
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.bool_or(F.col("id").isNull()).alias("asked"),
        )
        .withColumn("entry", F.monotonically_increasing_id())
    )


def _compute_curve_positions(
    entries_df: DataFrame, num_entries: int, curves: list[Curve]
) -> DataFrame:
    """Compute each entry's zero-based position on every curve, as the `places` column.

    Only the Hilbert keys are range-sorted, not the vectors.
    """
    broadcast_curves = broadcast_model(entries_df.sparkSession, curves)

    @F.arrow_udf("array<long>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        unit_vectors = _normalize_rows(vectors)
        return to_list_array(
            np.column_stack(
                [curve.keys(unit_vectors) for curve in broadcast_curves.value]
            )
        )

    curve_keys = F.posexplode(compute_keys("vector")).alias("curve", "key")
    keyed_df = entries_df.select("entry", F.xxhash64("vector").alias("tie"), curve_keys)
    numbered_df = with_row_number(
        materialize(keyed_df), ["curve", "key", "tie"], "number"
    )
    positions = F.transform(
        F.sort_array(F.collect_list("number")),
        lambda row_number: row_number % num_entries,
    )
    return materialize(numbered_df.groupBy("entry").agg(positions.alias("places")))


def _compute_neighbour_rank_distances(
    entries_df: DataFrame, positions_df: DataFrame, sample: pa.Table, keep: int
) -> np.ndarray:
    """Return the minimum distance on any curve from each sampled entry to each true neighbour."""
    broadcast_sample = broadcast_model(entries_df.sparkSession, sample)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_top_matches(
                broadcast_sample.value, pa.table(batch), keep
            ).to_batches()

    ground_truth_df = _merge_top_matches(
        entries_df.mapInArrow(search_brute_force, _match_schema(entries_df)), keep
    )
    pairs_df = ground_truth_df.filter(F.col("query") != F.col("entry")).select(
        "query", "entry"
    )
    query_positions_df = positions_df.toDF("query", "query_places").join(
        F.broadcast(pairs_df), "query"
    )
    distances = F.zip_with("query_places", "places", lambda x, y: F.abs(x - y))
    min_distances_df = positions_df.join(
        F.broadcast(query_positions_df), "entry"
    ).select(F.array_min(distances))
    return min_distances_df.toArrow()[0].to_numpy()


def _search_windows(
    indexed_df: DataFrame, num_entries: int, window: int, keep: int
) -> DataFrame:
    """Find each query's top matches in every block that overlaps one of its windows."""
    block_size = min(max(window, MIN_BLOCK), MAX_BLOCK)

    def get_block_id(position: Column) -> Column:
        return F.floor(
            F.greatest(F.least(position, F.lit(num_entries - 1)), F.lit(0)) / block_size
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer each block's candidates, which sort first, and stream its queries against them."""
        current_cell, candidates = None, []
        for batch in batches:
            cells = batch["cell"].to_numpy()
            starts = np.flatnonzero(np.diff(cells, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(cells)]):
                if cells[start] != current_cell:
                    current_cell, candidates = cells[start], []
                rows = pa.table(batch[start:end])
                candidates.append(rows.filter(pc.invert(rows["visiting"])))
                queries = rows.filter(rows["visiting"])
                yield from find_top_matches(
                    queries, pa.concat_tables(candidates), keep, window
                ).to_batches()

    position = F.col("place")
    candidate_block = F.array(get_block_id(position))
    query_blocks = F.sequence(
        get_block_id(position - window), get_block_id(position + window)
    )
    blocks = F.when(F.col("asked"), F.concat(candidate_block, query_blocks)).otherwise(
        candidate_block
    )
    cell = F.col("curve").cast("long") * math.ceil(num_entries / block_size) + F.col(
        "block"
    )
    return (
        indexed_df.select("*", F.posexplode("places").alias("curve", "place"))
        .select("*", F.posexplode(blocks).alias("visit", "block"))
        .withColumns({"cell": cell, "visiting": F.col("visit") > 0})
        .select("cell", "visiting", "entry", "ids", "vector", "place")
        .repartition("cell")
        .sortWithinPartitions("cell", "visiting")
        .mapInArrow(search_partition, _match_schema(indexed_df))
    )


@dataclass(frozen=True)
class CurveSearchResult:
    """The `neighbours` found, the `window` radius used, and the recall measured on the sample."""

    neighbours: DataFrame
    window: int
    sample_recall: float


def search_curves(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    num_curves: int = NUM_CURVES,
    target_recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> CurveSearchResult:
    """Find each query's approximate top `k` rows by cosine similarity, excluding its own id.

    The neighbours have `query_id`, a one-based `rank`, the row's `id_col` and its exact cosine
    `score`. Ties go to the smaller id. All rows are indexed; only the projections and the window
    are fitted on a sample of at most `sample_size` vectors, preferring queries. The window is the
    narrowest that covers `target_recall` of their true neighbours. For unstructured vectors that
    is a large fraction of all rows, and the search is then no cheaper than brute force.

    Rows are ignored if their id is null, or if their vector is null, zero, non-finite, contains a
    null or does not have the corpus's most common dimension. Duplicate rows count once, and
    identical vectors are searched as one. If either input is empty, no neighbours are returned.
    No other columns are read.
    """
    corpus_df, queries_df = _filter_valid_vectors(
        corpus_df, id_col, vector_col
    ), _filter_valid_vectors(queries_df, id_col, vector_col)
    length = F.size("vector").alias("length")
    mode_row = (
        corpus_df.groupBy(length).count().orderBy(F.desc("count"), "length").first()
    )
    corpus_df, queries_df = (
        df.filter(length == (mode_row or [0])[0]) for df in (corpus_df, queries_df)
    )

    keep, rng = k + 1, np.random.default_rng(seed)
    entries_df = _deduplicate_vectors(corpus_df, queries_df, keep)
    num_entries = entries_df.count()
    sample = entries_df.orderBy(F.desc("asked"), seeded_hash("vector", seed)).limit(
        sample_size
    )
    sample = sample.toArrow()
    unit_vectors = _normalize_rows(sample["vector"]) if num_entries else np.ones((1, 1))
    curves = [Curve.drawn(unit_vectors, CURVE_AXES, rng) for _ in range(num_curves)]
    positions_df = _compute_curve_positions(entries_df, num_entries, curves)

    distances = _compute_neighbour_rank_distances(
        entries_df, positions_df, sample, keep
    )
    required_window = (
        int(np.quantile(distances, target_recall, method="higher"))
        if len(distances)
        else 0
    )
    window = max(required_window, MIN_WINDOW, keep)
    matches_df = _merge_top_matches(
        _search_windows(
            entries_df.join(positions_df, "entry"), num_entries, window, keep
        ),
        keep,
    )

    sorted_matches = F.sort_array(
        F.collect_list(F.struct((-F.col("score")).alias("loss"), "id"))
    )
    vector_matches_df = (
        matches_df.select(
            F.col("query").alias("entry"), "score", F.explode("ids").alias("id")
        )
        .groupBy("entry")
        .agg(sorted_matches.alias("nearest"))
        .join(entries_df.filter("asked").select("entry", "vector"), "entry")
    )
    non_self_matches = F.slice(
        F.filter("nearest", lambda match: match["id"] != F.col("id")), 1, k
    )
    neighbours_df = (
        salted_join(
            materialize(queries_df.distinct()), vector_matches_df, ["vector"], "left"
        )
        .select(
            F.col("id").alias("query_id"),
            F.posexplode(non_self_matches).alias("before", "match"),
        )
        .select(
            "query_id",
            (F.col("before") + 1).alias("rank"),
            F.col("match.id").alias(id_col),
            (-F.col("match.loss")).alias("score"),
        )
    )
    return CurveSearchResult(
        neighbours_df,
        window,
        float(np.mean(distances <= window)) if len(distances) else 1.0,
    )
