"""Approximate nearest-neighbour search using randomly sampled corpus rows as pivots.

A corpus of n rows has about sqrt(n) pivots. Each row is assigned to its nearest pivot's cell, and
each query probes the cells of its nearest few pivots. Pivots are stored in a DataFrame and looked
up by exact search, so the same algorithm applies at any scale.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.operators.neighbours.blocks import search_cells
from fitloom.operators.splits import random_sample

CALIBRATION_QUERIES = 256
INITIAL_CALIBRATION_PROBES = 64

ExactSearch = Callable[[DataFrame, DataFrame, int], DataFrame]


def _estimate_probes_for_recall(
    queries: DataFrame,
    true_cells: DataFrame,
    pivots: DataFrame,
    recall: float,
    exact_search: ExactSearch,
) -> int:
    """Estimate how many pivots to probe to reach the target recall on the calibration queries."""
    max_probes = INITIAL_CALIBRATION_PROBES
    while True:
        ranked = true_cells.join(
            exact_search(queries, pivots, max_probes), true_cells.columns, "left"
        )
        rank = F.coalesce("place", F.lit(max_probes + 1))
        required_probes = math.ceil(
            ranked.agg(F.percentile(rank, recall)).first()[0] or 1
        )
        if required_probes <= max_probes:
            return required_probes
        max_probes *= 4


def approximate_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    recall: float,
    rows_per_block: int,
    exact_search: ExactSearch,
) -> DataFrame:
    """Find each query's approximate top k matches in a materialized corpus."""
    vectors = corpus.select("neighbour_id", "_vector")
    pivots = materialize(
        random_sample(vectors, "neighbour_id", math.isqrt(corpus.count()))
    )
    assignments = exact_search(vectors.toDF("_query", "_vector"), pivots, 1).select(
        "_query", "neighbour_id"
    )
    indexed_corpus = corpus.join(
        assignments.toDF("neighbour_id", "_cell"), "neighbour_id"
    )
    indexed_corpus = materialize(indexed_corpus.select(*corpus.columns, "_cell"))
    # Among duplicate pivots, only the first gets rows. Drop the rest so k cells hold >= k rows.
    non_empty_cells = indexed_corpus.select(
        F.col("_cell").alias("neighbour_id")
    ).distinct()
    pivots = materialize(pivots.join(non_empty_cells, "neighbour_id"))

    query_sample = materialize(random_sample(queries, "_query", CALIBRATION_QUERIES))
    ground_truth = exact_search(
        query_sample, indexed_corpus.withColumnRenamed("_cell", "_home"), k
    )
    true_cells = materialize(
        ground_truth.select("_query", F.col("_home").alias("neighbour_id"))
    )
    num_probes = max(
        k,
        _estimate_probes_for_recall(
            query_sample, true_cells, pivots, recall, exact_search
        ),
    )
    cells = (
        exact_search(queries, pivots, num_probes)
        .groupBy("_query")
        .agg(F.collect_list("neighbour_id"))
    )
    routed = materialize(queries.join(cells.toDF("_query", "_cells"), "_query"))
    return search_cells(routed, indexed_corpus, k, rows_per_block)
