"""Test nearest-neighbour search within a single pair of blocks against brute force."""

import numpy as np
import pytest

from fitloom.operators.neighbours import blocks


def few_factors(n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(n, 6)) @ rng.normal(size=(6, 100)) + rng.random((n, 100))


DATA_GENERATORS = {
    "few factors": few_factors,
    "many ties": lambda n: np.random.default_rng(1).integers(
        0, 2, (n, 12), dtype=np.int32
    ),
    "no structure": lambda n: np.random.default_rng(2).random(
        (n, 150), dtype=np.float32
    ),
    "far from the origin": lambda n: 1e6 + few_factors(n) / 10,
    "beyond single precision": lambda n: 1e40 * few_factors(n),
    "all alike": lambda n: np.ones((n, 3)),
}


@pytest.mark.parametrize("shape", DATA_GENERATORS)
@pytest.mark.parametrize("bounded", [False, True])
def test_sketch_pruning_preserves_exact_neighbours(shape, bounded, monkeypatch):
    monkeypatch.setattr(blocks, "DISTANCES_AT_ONCE", 10_000)
    monkeypatch.setattr(blocks, "TILE_QUERIES", 16)
    queries, corpus = np.split(DATA_GENERATORS[shape](3115), [40])
    float_corpus = corpus.astype(float)
    distances = np.sqrt(
        [((float_corpus - query) ** 2).sum(axis=1) for query in queries]
    )
    bounds = np.sort(distances)[:, 2] if bounded else np.full(len(queries), np.inf)
    expected = [
        (query_idx, rank, row_idx, distances[query_idx, row_idx])
        for query_idx in range(len(queries))
        for rank, row_idx in enumerate(distances[query_idx].argsort(kind="stable")[:5])
        if distances[query_idx, row_idx] <= bounds[query_idx]
    ]
    assert (
        list(zip(*blocks.find_nearest_within_bounds(queries, corpus, 5, bounds)))
        == expected
    )


def test_large_block_search_computes_few_exact_distances(monkeypatch):
    pair_counts = []
    original_closest = blocks.closest
    original_measure = blocks._measure

    def spy_closest(queries, corpus, k):
        pair_counts.append(len(queries) * len(corpus))
        return original_closest(queries, corpus, k)

    def spy_measure(queries, corpus, query_idx, row_idx):
        pair_counts.append(len(query_idx))
        return original_measure(queries, corpus, query_idx, row_idx)

    monkeypatch.setattr(blocks, "closest", spy_closest)
    monkeypatch.setattr(blocks, "_measure", spy_measure)
    queries, corpus = np.split(few_factors(20_200), [200])
    blocks.find_nearest_within_bounds(queries, corpus, 5, np.full(200, np.inf))
    assert sum(pair_counts) < 0.1 * len(queries) * len(corpus)


@pytest.mark.parametrize("bound", [0, 7, np.inf])
def test_prunes_distant_groups_without_pairwise_comparison(bound, monkeypatch):
    pair_counts = []
    original_in_reach = blocks.Sketches.in_reach

    def spy_in_reach(sketches, probes, rows):
        pair_counts.append(len(probes[0]) * len(sketches.coarse[rows]))
        return original_in_reach(sketches, probes, rows)

    monkeypatch.setattr(blocks.Sketches, "in_reach", spy_in_reach)
    rng = np.random.default_rng(3)
    planar_points = 20 * rng.random((24_000, 2)) @ rng.normal(size=(2, 30))
    queries, corpus = np.split(
        planar_points + rng.normal(size=planar_points.shape), [4000]
    )
    query_idx, ranks, row_idx, distances = blocks.find_nearest_within_bounds(
        queries, corpus, 5, np.full(4000, bound)
    )
    assert sum(pair_counts) < 0.2 * len(queries) * len(corpus)

    expected_rows, expected_distances = blocks.closest(queries, corpus, 5)
    assert np.array_equal([query_idx, ranks], np.nonzero(expected_distances <= bound))
    assert np.array_equal(row_idx, expected_rows[query_idx, ranks])
    assert np.array_equal(distances, expected_distances[query_idx, ranks])
