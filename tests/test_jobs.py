"""Tests for jobs with no SQL equivalent, using brute-force baselines or holdout metrics."""

import math
import re
import string
import unicodedata

import numpy as np
import pandas as pd
import pytest

from fitloom import cli
from fitloom.plans.cars import fuel_economy
from fitloom.plans.cars import sql as car_sql
from fitloom.plans.digits import recognition
from fitloom.plans.digits import sql as digit_sql
from fitloom.plans.reviews import bayes
from fitloom.plans.reviews import scoring as review_scoring
from fitloom.plans.reviews import sql as review_sql
from fitloom.plans.taxi import baselines, profiles, rides, scoring
from fitloom.plans.taxi import sql as taxi_sql
from tests import brute_force
from tests.support import pairwise_auc, read_csv_parts, run_sql

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.fixture(scope="module")
def query(sample_dir):
    """Return a function that runs SQL on the sample tables and sorts by the first column."""
    return lambda sql: run_sql(
        sample_dir, f"SELECT * FROM ({sql}) ORDER BY 1"
    ).to_pandas()


@pytest.fixture(scope="module")
def run(spark, sample_dir):
    """Return a function that runs a job on the sample tables and sorts by the first column."""

    def run_job(job, *args, **kwargs) -> pd.DataFrame:
        result = job(spark, sample_dir, *map(str, args), **kwargs).toArrow().to_pandas()
        return result.sort_values(result.columns[0], ignore_index=True, kind="stable")

    return run_job


@pytest.fixture(scope="module")
def all_rides(query):
    return query(taxi_sql.RIDE_FEATURES)


@pytest.fixture(scope="module")
def raw_rides(query):
    return query(
        f"FROM taxi_trips SEMI JOIN ({taxi_sql.RIDE_FEATURES}) USING (line_id)"
    )


def assert_report(output_dir, labels, scores, min_auc: float) -> float:
    """Assert that the saved metrics and ROC curve match the exact AUC and it meets `min_auc`."""
    auc = pairwise_auc(labels, scores)
    curve = pd.read_parquet(output_dir / "roc").sort_values("point_no")
    assert pd.read_parquet(output_dir / "metrics").auc.item() == pytest.approx(auc)
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(auc)
    assert auc >= min_auc
    return auc


def test_ride_random_split(run, all_rides):
    split = run(rides.ride_random_split)
    assert split[["line_id", "tipped"]].equals(all_rides[["line_id", "tipped"]])
    assert (split.split == "test").sum() == len(split) * 2 // 5
    assert 0.36 < (split.split[: len(split) // 2] == "test").mean() < 0.44


def test_trip_distinct_counts_approximate(run, query):
    trips = query("FROM taxi_trips")
    for row in run(profiles.trip_distinct_counts_approximate).itertuples():
        assert row.n_present == trips[row.column_name].count()
        assert row.estimate == pytest.approx(trips[row.column_name].nunique(), rel=0.03)


def test_ride_roc_approximate(run, all_rides):
    curve = run(baselines.ride_roc_approximate)
    assert curve.auc[0] == pytest.approx(
        pairwise_auc(all_rides.tipped, all_rides.speed), abs=0.002
    )
    assert curve.positives[0] == all_rides.tipped.sum() and len(curve) == 101


@pytest.mark.slow
def test_taxi_tip_batch_scoring(run, all_rides, tmp_path):
    result = run(scoring.taxi_tip_batch_scoring, tmp_path)
    assert (
        result.line_id.tolist() == all_rides.line_id[len(all_rides) * 4 // 5 :].tolist()
    )
    assert pairwise_auc(result.tipped, result.probability) >= 0.70


def assert_submission(
    result: pd.DataFrame, label_col: str, output_dir, min_auc: float
) -> pd.DataFrame:
    """Validate the 25% holdout of labelled rows and its report, then return the scoring rows."""
    test_df = result[result.split == "test"]
    assert len(test_df) == math.ceil((result.source == "labelled").sum() / 4)
    assert (result.predicted == (result.probability > 0.5)).all()
    assert result.probability.between(0, 1).all()
    assert_report(output_dir, test_df[label_col], test_df.probability, min_auc)
    return result[result.source == "score"].sort_values(result.columns[1])


def test_car_mpg_regression(run, query):
    cars = query(car_sql.CAR_FEATURE_MATRIX)
    result = run(fuel_economy.car_mpg_regression)
    features = np.stack(cars.features)
    n_train = len(cars) * 4 // 5
    errors = (
        features[n_train:] @ np.linalg.lstsq(features[:n_train], cars.mpg[:n_train])[0]
        - cars.mpg[n_train:]
    )
    assert np.allclose(result.error, errors, atol=1e-9)
    assert result.r2[0] == pytest.approx(
        1 - (errors**2).mean() / cars.mpg[n_train:].var(ddof=0)
    )
    grid = run(fuel_economy.car_mpg_prediction_density).set_index(
        ["mpg_cell", "predicted_cell"]
    )
    cells = errors.groupby(
        [cars.mpg[n_train:] // 2, (cars.mpg[n_train:] + errors) // 2]
    )
    assert grid.n.to_dict() == cells.size().to_dict()
    assert grid.mean_error.to_dict() == pytest.approx(cells.mean().to_dict())


def brute_force_knn_predictions(
    train_df: pd.DataFrame, images: pd.DataFrame
) -> np.ndarray:
    """Return the exact k-NN prediction for each image, or NaN if the image is invalid."""
    predictions = np.full(len(images), np.nan)
    train_pixels = np.stack(train_df.pixels)
    for i, pixels in enumerate(images.pixels):
        if pixels is not None and len(pixels) == 196 and not np.isnan(pixels).any():
            neighbour_indices = [
                match[2] for match in brute_force.nearest(pixels[None], train_pixels, 5)
            ]
            predictions[i] = train_df.label.iloc[neighbour_indices].mode().min()
    return predictions


def test_digit_submission(run, query, tmp_path):
    result = run(recognition.digit_submission, tmp_path).sort_values("line_id")
    digits = query("FROM digits")
    scored_df = result[result.source == "score"]
    train_df = digits[digits.line_id.isin(result.line_id[result.split == "train"])]
    np.testing.assert_array_equal(
        scored_df.predicted,
        brute_force_knn_predictions(train_df, query("FROM digits_to_score")),
    )
    assert scored_df.image_id.tolist() == list(range(1, len(scored_df) + 1))
    csv_rows = read_csv_parts(tmp_path / "predictions")
    np.testing.assert_array_equal(
        [float(row["Label"] or "nan") for row in csv_rows], scored_df.predicted
    )
    assert [int(row["ImageId"]) for row in csv_rows] == scored_df.image_id.tolist()


def test_approximate_digit_jobs(run, query):
    exact = query(digit_sql.DIGIT_NEAREST_NEIGHBOURS)
    approximate = run(recognition.digit_approximate_neighbours)
    assert len(approximate) == len(exact)
    assert len(
        approximate.merge(exact, on=["line_id", "neighbour_id", "distance"])
    ) >= 0.95 * len(exact)
    train_df = query("FROM digits WHERE list_count(pixels) = 196 AND label IS NOT NULL")
    expected = brute_force_knn_predictions(train_df, query("FROM digits_to_score"))
    predicted = run(recognition.digit_approximate_classification).predicted
    assert np.isclose(predicted, expected, equal_nan=True).mean() >= 0.95


def test_review_bayes_vocabulary_search(run, query):
    result = run(bayes.review_bayes_vocabulary_search, sizes=[50, 10**9])
    uncapped = query(review_sql.REVIEW_BAYES_GRID_SEARCH).loc[[4, 5]]
    assert result.vocabulary_size.tolist() == [50, 50, *uncapped.vocabulary_size]
    assert np.allclose(result.auc[2:], uncapped.auc)


def assert_review_submission(result: pd.DataFrame, query, output_dir) -> None:
    scored_df = assert_submission(result, "sentiment", output_dir, 0.80)
    ids = query("FROM reviews_to_score").id.str.replace('"', "").fillna("")
    expected = [
        {"id": review_id, "sentiment": str(label)}
        for review_id, label in zip(ids, scored_df.predicted, strict=True)
    ]
    assert read_csv_parts(output_dir / "predictions") == expected
    labelled_reviews = result[result.source == "labelled"].merge(
        query("FROM reviews"), on="line_id"
    )
    assert labelled_reviews.groupby("review").probability.nunique().max() == 1


def assert_embeddings_cluster_by_sentiment(embeddings: pd.DataFrame, query) -> None:
    sentiment_words = query(
        f"""SELECT word, avg(sentiment) > 0.5 AS liked
            FROM (SELECT unnest(tokens) AS word, sentiment
                  FROM ({review_sql.REVIEW_CLEAN_TOKENS}) JOIN reviews USING (line_id))
            GROUP BY word HAVING count(sentiment) >= 30 AND abs(avg(sentiment) - 0.5) >= 0.25"""
    )
    matrix = np.stack(embeddings.vector[sentiment_words.word])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    row_idx, col_idx = np.triu_indices(len(matrix), 1)
    similarities = (matrix @ matrix.T)[row_idx, col_idx]
    is_positive = sentiment_words.liked.to_numpy()
    same_sentiment = is_positive[row_idx] == is_positive[col_idx]
    assert similarities[same_sentiment].mean() > similarities[~same_sentiment].mean()
    assert matrix.shape[1] == 300 and embeddings.occurrences.min() >= 30


@pytest.mark.slow
def test_saved_tfidf_models_score_without_training_data(spark, run, query, tmp_path):
    result = run(review_scoring.review_tfidf_batch_scoring, tmp_path).sort_values(
        "line_id"
    )
    test_df, scored_df = (
        result[result.source == source] for source in ("test", "score")
    )
    assert np.allclose(
        test_df.bayes_log_odds, query(review_sql.REVIEW_BAYES_TFIDF).log_odds
    )
    assert pairwise_auc(test_df.sentiment, test_df.forest_probability) >= 0.80
    assert (
        scored_df.sentiment.isna().all()
        and not scored_df.id.dropna().str.contains('"').any()
    )

    edge_cases = pd.DataFrame(
        {"line_id": [-2, -1], "review": [None, "the unheardofword"]}
    )
    next_batch = pd.concat(
        [edge_cases, query("FROM reviews_to_score")[:20]], ignore_index=True
    )
    next_batch.to_parquet(tmp_path / "reviews_to_score.parquet")
    scores = review_scoring.review_tfidf_scoring(spark, str(tmp_path), str(tmp_path))
    rescored_df = scores.toArrow().to_pandas().sort_values("line_id")
    assert (
        rescored_df.forest_probability[2:].tolist()
        == scored_df.forest_probability[:20].tolist()
    )
    assert (
        rescored_df.forest_terms[:2].tolist() == [0, 0]
        and rescored_df.forest_terms.median() > 5
    )


def test_tfidf_scoring_returns_no_rows_for_single_class_training_data(
    spark, query, tmp_path
):
    query("FROM reviews WHERE sentiment = 1").to_parquet(tmp_path / "reviews.parquet")
    assert (
        review_scoring.review_tfidf_batch_scoring(spark, str(tmp_path)).collect() == []
    )


def test_cli_requires_output_dir_for_jobs_that_write_files(tiny_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["digit_submission", tiny_dir])
    assert "--output-dir" in capsys.readouterr().err
