"""Test broadcast and cell-partitioned nearest-neighbour search against brute force."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.operators.neighbours import (
    NeighbourClassifier,
    approximate_neighbours,
    cells,
    leave_one_out_votes,
    nearest_neighbours,
)
from fitloom.operators.neighbours.blocks import search_cells
from tests import brute_force
from tests.support import assert_rows_equal, run_sql, values

PARAMETRIZE_SEARCH_STRATEGIES = pytest.mark.parametrize(
    "options",
    [{}, {"broadcast_bytes": 0, "rows_per_block": 25}],
    ids=["broadcast", "cells"],
)


def vectors(spark, matrix: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(matrix.tolist())), "id long, features array<double>"
    )


def make_clustered_points(seed: int, n: int) -> np.ndarray:
    centres = np.random.default_rng(0).normal(0, 4, (10, 8))
    rng = np.random.default_rng(seed)
    return rng.normal(centres[rng.integers(0, 10, n)], 1.5)


@PARAMETRIZE_SEARCH_STRATEGIES
def test_exact_search_with_ties_and_duplicate_vectors(spark, options):
    corpus = np.round(make_clustered_points(1, 900))
    queries = np.round(make_clustered_points(2, 150))
    corpus[::3] = queries[::3] = 0.0
    result = nearest_neighbours(
        vectors(spark, queries), vectors(spark, corpus), 5, "id", **options
    )
    assert_rows_equal(result, brute_force.nearest(queries, corpus, 5))


@PARAMETRIZE_SEARCH_STRATEGIES
def test_exact_search_supports_self_join(spark, options):
    points = make_clustered_points(9, 120)
    df = vectors(spark, points)
    result = nearest_neighbours(df.where("id < 30"), df, 2, "id", **options)
    assert_rows_equal(result, brute_force.nearest(points[:30], points, 2))


@PARAMETRIZE_SEARCH_STRATEGIES
def test_exact_search_far_from_the_origin(spark, options):
    corpus = 1e6 + make_clustered_points(3, 300) / 1e3
    queries = 1e6 + make_clustered_points(4, 40) / 1e3
    result = nearest_neighbours(
        vectors(spark, queries), vectors(spark, corpus), 3, "id", **options
    )
    assert_rows_equal(result, brute_force.nearest(queries, corpus, 3))


@PARAMETRIZE_SEARCH_STRATEGIES
@pytest.mark.parametrize(("n_queries", "n_stored"), [(4, 2), (4, 0), (0, 9)])
def test_fewer_rows_than_neighbours(spark, options, n_queries, n_stored):
    corpus = make_clustered_points(5, n_stored)
    queries = make_clustered_points(6, n_queries)
    result = nearest_neighbours(
        vectors(spark, queries), vectors(spark, corpus), 5, "id", **options
    )
    assert_rows_equal(result, brute_force.nearest(queries, corpus, 5))


def test_query_probes_each_cell_at_most_once(spark, sample_dir, monkeypatch):
    probes = []

    def spy_search_cells(routed_df, *args):
        probes.extend(routed_df.select("_query", F.explode("_cells")).collect())
        return search_cells(routed_df, *args)

    monkeypatch.setattr(cells, "search_cells", spy_search_cells)
    valid_images_sql = "SELECT pixels FROM {} WHERE list_count(pixels) = 196"
    queries, corpus = (
        np.array(
            run_sql(sample_dir, valid_images_sql.format(name))[0].to_pylist(), float
        )
        for name in ("digits_to_score", "digits")
    )
    options = {"broadcast_bytes": 0, "rows_per_block": 50}
    result = nearest_neighbours(
        vectors(spark, queries), vectors(spark, corpus), 5, "id", **options
    )
    assert_rows_equal(result, brute_force.nearest(queries, corpus, 5))
    assert len(queries) < len(probes) == len(set(probes))


def test_search_limits_query_fan_out_and_filters_by_distance_bound(spark, monkeypatch):
    probe_counts, match_counts = [], []

    def spy_search_cells(routed_df, *args):
        probe_counts.append(routed_df.select(F.explode("_cells")).count())
        matches_df = search_cells(routed_df, *args)
        match_counts.append(matches_df.count())
        return matches_df

    monkeypatch.setattr(cells, "search_cells", spy_search_cells)
    monkeypatch.setattr(cells, "ROWS_PER_BUNDLE", 10)
    queries, corpus = np.split(np.random.default_rng(8).random((2050, 40)), [50])
    dfs = vectors(spark, queries), vectors(spark, corpus)
    result = nearest_neighbours(*dfs, 5, "id", broadcast_bytes=0)
    assert_rows_equal(result, brute_force.nearest(queries, corpus, 5))
    assert sum(probe_counts) <= 12 * len(queries) and match_counts[1] < 5 * len(queries)


@pytest.mark.parametrize(
    ("stored", "asked", "moved_as"),
    [(255, 0, "array<tinyint>"), (256, 0, "array<int>"), (255, -1, "array<int>")],
)
def test_shuffles_vectors_as_bytes_if_all_values_fit(
    spark, monkeypatch, stored, asked, moved_as
):
    vector_types = set()

    def spy_search_cells(routed_df, corpus_df, *args):
        vector_types.update(dict(df.dtypes)["_vector"] for df in (routed_df, corpus_df))
        return search_cells(routed_df, corpus_df, *args)

    monkeypatch.setattr(cells, "search_cells", spy_search_cells)
    queries, corpus = np.split(
        85.0 * np.random.default_rng(4).integers(0, 4, (340, 6)), [40]
    )
    corpus[::3], corpus[1, 0], queries[0, 0] = 0, stored, asked
    int_features = F.col("features").cast("array<int>")
    dfs = (
        vectors(spark, side).withColumn("features", int_features)
        for side in (queries, corpus)
    )
    result = nearest_neighbours(*dfs, 5, "id", broadcast_bytes=0, rows_per_block=50)
    assert_rows_equal(result, brute_force.nearest(queries, corpus, 5))
    assert vector_types == {moved_as}


def test_cell_search_on_pixels_with_null_and_duplicate_keys(spark):
    schema = "id long, features array<int>, label int"
    train_rows = [
        (1, [0, 0], 7),
        (1, [0, 255], 3),
        (2, [255, 255], 5),
        (2, [255, 255], 5),
    ]
    test_rows = [
        (8, [0, 9], None),
        (8, [0, 9], None),
        (9, None, None),
        (None, [255, 0], None),
    ]
    train_df = spark.createDataFrame(train_rows, schema)
    search = partial(nearest_neighbours, broadcast_bytes=0)
    classifier = NeighbourClassifier(train_df, "label", "id", k=2, search=search)
    result = classifier.predict(spark.createDataFrame(test_rows, schema)).select(
        "id", "predicted"
    )
    assert_rows_equal(result, [(8, 7), (8, 7), (9, None), (None, None)])


def test_leave_one_out_excludes_self_but_keeps_duplicate_vectors(spark):
    df = vectors(spark, np.array([[0.0], [0.0], [0.0], [0.0], [9.0]]))
    labelled_df = df.withColumn(
        "label", F.array(*map(F.lit, [3, 2, 1, 1, 0]))[F.col("id")]
    )
    votes = leave_one_out_votes(labelled_df, "label", "id", max_k=2)
    assert values(votes.where("k = 1"), "predicted") == [2, 3, 3, 3, 3]
    assert values(votes.where("k = 2"), "predicted") == [1, 1, 2, 2, 2]


@pytest.mark.parametrize("n_stored", [3, 0])
def test_approximate_search_returns_all_rows_when_k_exceeds_corpus_size(
    spark, n_stored
):
    corpus = make_clustered_points(5, n_stored)
    queries = make_clustered_points(6, 4)
    result = approximate_neighbours(
        vectors(spark, queries), vectors(spark, corpus), 5, "id"
    )
    assert_rows_equal(result, brute_force.nearest(queries, corpus, 5))


@pytest.mark.parametrize("shape", ["clustered", "uniform"])
def test_approximate_search_has_high_recall(spark, shape):
    points = (
        make_clustered_points(7, 3200)
        if shape == "clustered"
        else np.random.default_rng(8).random((3200, 40))
    )
    corpus, queries = points[200:], points[:200]
    result = approximate_neighbours(
        vectors(spark, queries), vectors(spark, corpus), 5, "id"
    ).toPandas()
    true_pairs = {
        (query, match) for query, _, match, _ in brute_force.nearest(queries, corpus, 5)
    }
    pairs = set(zip(result.id, result.neighbour_id))
    assert len(pairs) == len(result) == 1000 and len(pairs & true_pairs) >= 950
    assert np.allclose(
        result.distance,
        np.linalg.norm(queries[result.id] - corpus[result.neighbour_id], axis=1),
    )


def test_classifier_breaks_ties_by_smallest_label(spark):
    train_df = vectors(spark, np.arange(4.0)[:, None]).withColumn(
        "label", 2 - F.col("id") % 2
    )
    test_df = spark.createDataFrame(
        [(0, [0.0]), (1, None)], "id long, features array<double>"
    )
    assert values(
        NeighbourClassifier(train_df, "label", "id", k=4).predict(test_df), "predicted"
    ) == [1, None]
    assert values(
        NeighbourClassifier(train_df, "label", "id", k=3).predict(test_df), "predicted"
    ) == [2, None]
