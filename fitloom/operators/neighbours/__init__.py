"""Nearest neighbour search by Euclidean distance, and k-NN classification.

All vectors must have the same dimension and contain no missing values.

`search` provides the public API and selects the algorithm. `blocks` compares queries with corpus
rows within tasks. `cells` and `pivots` select the candidate rows for each query: `cells` for exact
search over a large corpus, `pivots` for approximate search.
"""

from fitloom.operators.neighbours.search import (
    NeighbourClassifier,
    approximate_neighbours,
    leave_one_out_votes,
    nearest_neighbours,
)

__all__ = [
    "NeighbourClassifier",
    "approximate_neighbours",
    "leave_one_out_votes",
    "nearest_neighbours",
]
