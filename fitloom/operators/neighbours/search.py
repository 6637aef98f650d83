"""Exact and approximate nearest-neighbour search, and a k-NN classifier built on them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.functions.columns import column
from fitloom.operators.joins import BROADCAST_THRESHOLD_BYTES, estimate_size_bytes
from fitloom.operators.neighbours.blocks import broadcast_search
from fitloom.operators.neighbours.cells import exact_cell_search
from fitloom.operators.neighbours.pivots import approximate_search

ROWS_PER_BLOCK = 20_000
# Exact search compares most pairs of blocks, so larger blocks reduce shuffle volume.
ROWS_PER_EXACT_BLOCK = 200_000


def _prepare_inputs(
    queries: DataFrame, corpus: DataFrame, k: int, key: str, vector: str
) -> tuple[DataFrame, DataFrame]:
    """Rename both inputs to the internal column names and cap duplicate corpus vectors at k.

    Among identical vectors, only the k lowest ids can appear in a result.
    """
    renamed = corpus.withColumnsRenamed({key: "neighbour_id", vector: "_vector"})
    duplicate_window = Window.partitionBy(F.xxhash64("_vector"), "_vector").orderBy(
        "neighbour_id"
    )
    numbered = renamed.withColumn("_copy", F.row_number().over(duplicate_window))
    return (
        queries.select(column(key).alias("_query"), column(vector).alias("_vector")),
        materialize(numbered.filter(F.col("_copy") <= k).drop("_copy")),
    )


def _format_matches(matches: DataFrame, key: str) -> DataFrame:
    other_cols = [
        name
        for name in matches.columns
        if name not in ("_query", "place", "neighbour_id")
    ]
    return matches.select(
        F.col("_query").alias(key), "place", "neighbour_id", *other_cols
    )


def _exact_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    broadcast_bytes: int,
    rows_per_block: int,
) -> DataFrame:
    if estimate_size_bytes(corpus) <= broadcast_bytes:
        return broadcast_search(queries, corpus, k)
    return exact_cell_search(queries, corpus, k, rows_per_block)


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    key: str,
    vector: str = "features",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    rows_per_block: int = ROWS_PER_EXACT_BLOCK,
) -> DataFrame:
    """Find the exact k nearest corpus rows for each query, or all rows if there are fewer than k.

    Returns the query key, `place` (one-based rank), `neighbour_id`, the neighbour's other columns
    and `distance`. Ties go to the lower id, and duplicate rows count as separate neighbours. The
    corpus is broadcast if its estimated size is small enough, and searched by cell otherwise.
    """
    queries, corpus = _prepare_inputs(queries, corpus, k, key, vector)
    return _format_matches(
        _exact_search(queries, corpus, k, broadcast_bytes, rows_per_block), key
    )


def approximate_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    key: str,
    vector: str = "features",
    recall: float = 0.99,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Approximate `nearest_neighbours` by probing only the cells nearest to each query.

    Returned distances are exact. The number of cells to probe is calibrated to reach the target
    `recall` on a sample of the queries.
    """
    queries, corpus = _prepare_inputs(queries, corpus, k, key, vector)
    exact_search = partial(
        _exact_search, broadcast_bytes=broadcast_bytes, rows_per_block=rows_per_block
    )
    return _format_matches(
        approximate_search(queries, corpus, k, recall, rows_per_block, exact_search),
        key,
    )


def leave_one_out_votes(
    labelled: DataFrame, label: str, key: str, max_k: int, vector: str = "features"
) -> DataFrame:
    """Return each row's actual and leave-one-out `predicted` label for every `k` up to `max_k`.

    A single search is reused for every k. A row is excluded from its own vote, but its duplicates
    are not. A row with no neighbours gets no votes and is omitted from the result.
    """
    rows = labelled.select(key, vector, label)
    matches = nearest_neighbours(rows, rows, max_k + 1, key, vector)
    neighbour_labels = (
        matches.filter(F.col("neighbour_id") != column(key))
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", label)))[label].alias(
                "_voters"
            )
        )
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(max_k))))
    )
    predictions = (
        neighbour_labels.select(
            key, "k", F.explode(F.slice("_voters", 1, F.col("k"))).alias("_vote")
        )
        .groupBy(key, "k")
        .agg(F.mode("_vote", deterministic=True).alias("predicted"))
    )
    return rows.drop(vector).join(predictions, key)


@dataclass(frozen=True)
class NeighbourClassifier:
    """k-NN classifier that predicts the most frequent label; ties go to the smallest label."""

    train: DataFrame
    label: str
    key: str
    k: int = 5
    vector: str = "features"
    search: Callable[..., DataFrame] = nearest_neighbours

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted` column, which is null for a null vector or an empty training set."""
        corpus = self.train.select(self.key, self.vector, self.label)
        queries = df.filter(column(self.vector).isNotNull())
        neighbours = self.search(queries, corpus, self.k, self.key, self.vector)
        prediction = F.mode(self.label, deterministic=True).alias("predicted")
        return df.join(neighbours.groupBy(self.key).agg(prediction), self.key, "left")
