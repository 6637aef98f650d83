"""Tests for Hilbert key properties and for curve search against a brute-force baseline."""

import itertools
import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fitloom.execution import create_small_dataframe
from fitloom.llm.curve_search import find_top_matches, search_curves
from fitloom.llm.hilbert import hilbert_keys
from tests.support import assert_rows_equal

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_recall_with_narrow_windows_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 4)) @ rng.normal(size=(4, 24))
    matrix[::3] = matrix[0]
    corpus = create_small_dataframe(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    result = search_curves(corpus, corpus.filter("vec_id % 10 = 0"), sample_size=60)
    matches = {(row.query_id, row.vec_id): row for row in result.neighbours.collect()}

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = []
    for query_id in range(0, 6000, 10):
        ranked = np.argsort(
            -(unit_vectors * unit_vectors[query_id]).sum(axis=1), kind="stable"
        )
        nearest = ranked[ranked != query_id][:5]
        if query_id % 3:
            hits += [(query_id, vec_id) in matches for vec_id in nearest]
        else:
            assert [matches[query_id, vec_id].rank for vec_id in nearest] == [
                1,
                2,
                3,
                4,
                5,
            ]
    assert len(matches) == 3000 and np.mean(hits) >= 0.9
    assert result.window < 200 and result.sample_recall >= 0.98
    assert [row.score for row in matches.values()] == pytest.approx(
        [unit_vectors[query_id] @ unit_vectors[vec_id] for query_id, vec_id in matches],
        abs=1e-12,
    )


def test_memory_is_bounded_for_block_of_collinear_vectors():
    vectors = np.outer(np.arange(1, 1001), np.random.default_rng(0).normal(size=64))
    ids = [[entry] for entry in range(1000)]
    block = pa.table({"entry": range(1000), "ids": ids, "vector": vectors.tolist()})
    tracemalloc.start()
    matches = find_top_matches(block, block, keep=6)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches["score"].to_pylist() == pytest.approx([1.0] * 6000)
    assert peak_bytes < 150 << 20


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [0.0, 2.0]),
        (3, [0.0, -1e200]),
        (5, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [],
        [1.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        (None, [1.0, 0.1]),
        *enumerate(invalid_vectors, start=10),
    ]
    corpus = create_small_dataframe(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS entry"
    )
    result = search_curves(corpus, corpus.filter("vec_id = 0 OR vec_id >= 10"))
    assert_rows_equal(
        result.neighbours, [(0, 1, 3, 0.0), (0, 2, 7, 0.0), (0, 3, 5, -1.0)]
    )


def test_empty_corpus_returns_no_neighbours(spark):
    queries = create_small_dataframe(spark, [(0, [1.0])], VECTOR_SCHEMA)
    assert search_curves(queries.limit(0), queries).neighbours.collect() == []
