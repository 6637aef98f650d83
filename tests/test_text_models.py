"""Tests for bag-of-words features, naive Bayes and word vectors. All documents are synthetic."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.functions.text import extract_terms
from fitloom.operators import terms
from fitloom.operators.bayes import NaiveBayes, fit_naive_bayes
from fitloom.operators.bayes_search import bayes_grid_search, held_out_log_odds
from fitloom.operators.tfidf import Tfidf, TfidfForest, fit_tfidf, fit_tfidf_forest
from tests.support import assert_rows_equal, physical_plan, table, values


def make_term_counts(documents):
    return terms.count_terms(
        documents, extract_terms("x"), [c for c in documents.columns if c != "x"]
    )


def test_terms_are_counted_without_a_shuffle(spark):
    counts = make_term_counts(table(spark, ["bb aa BB bb", "cc", "", None], "string"))
    assert "Exchange" not in physical_plan(counts)
    assert physical_plan(counts).count("regexp_extract_all") == 1
    assert_rows_equal(counts, [(0, "aa", 1), (0, "bb", 3), (1, "cc", 1)])


@pytest.mark.parametrize("in_memory", [100, 0])
def test_vocabulary_applies_min_df_then_max_features_before_indexing(
    spark, monkeypatch, in_memory
):
    monkeypatch.setattr(terms, "TOP_TERMS_IN_MEMORY", in_memory)
    counts = make_term_counts(
        table(spark, ["zz zz zz zz yy bb éé", "yy yy bb éé"], "string")
    )
    vocabulary = terms.fit_vocabulary(counts, min_df=2, max_features=2).indexed()
    assert_rows_equal(vocabulary.table, [("bb", 2, 2, 0), ("yy", 3, 2, 1)])


def test_tfidf_ignores_unknown_terms_and_returns_sparse_vectors(spark):
    documents = table(spark, ["aa bb aa", "aa cc", "dd", "dd unseen", None], "string")
    vocabulary = terms.fit_vocabulary(make_term_counts(documents.where("id < 3")))
    vectors = Tfidf(vocabulary.indexed(), 3).vectors(
        documents, extract_terms("x"), ["id"]
    )
    features = values(vectors, "features")
    assert features[0].toArray() == pytest.approx([0.835592, 0.549351, 0, 0], abs=1e-6)
    assert [vector.toArray().tolist() for vector in features[3:]] == [
        [0, 0, 0, 1],
        [0, 0, 0, 0],
    ]


def test_tfidf_forest_uses_all_training_terms_and_round_trips(spark, tmp_path):
    text_expr = "concat('both ', if(y = 1, 'fine', 'dull'), ' once', id)"
    train_df = spark.range(2500, numPartitions=2).selectExpr(
        "id", "id % 2 AS y", f"{text_expr} AS x"
    )
    tokens = extract_terms("x")
    model = fit_tfidf_forest(
        train_df, tokens, "y", "id", fit_tfidf(train_df, tokens), trees=20, depth=3
    )
    vectors = values(model.tfidf.vectors(train_df, tokens, ["id"]), "features")
    assert len({index for vector in vectors for index in vector.indices}) == 2503
    assert [vector.norm(2) for vector in vectors] == pytest.approx([1] * 2500)

    model.save(str(tmp_path))
    test_df = table(
        spark, ["both fine once1", "both dull once2 unseen", "unseen", None], "string"
    )
    original_probs, loaded_probs = (
        values(forest.predict(test_df, tokens, ["id"]), "probability")
        for forest in (model, TfidfForest.load(spark, str(tmp_path)))
    )
    assert (
        original_probs == loaded_probs
        and original_probs[0] > original_probs[1]
        and original_probs[2] == original_probs[3]
    )


def test_naive_bayes_matches_manual_calculation_after_save_and_load(spark, tmp_path):
    train_df = spark.createDataFrame(
        [("aa aa", 0), ("bb", 0), (None, 0), ("bb bb", 1)], "x string, y int"
    )
    fit_naive_bayes(train_df, make_term_counts(train_df), "y").save(str(tmp_path))
    model = NaiveBayes.load(spark, str(tmp_path))
    likelihoods = [
        (0, "aa", 2, 3 / 5),
        (0, "bb", 1, 2 / 5),
        (1, "aa", 0, 1 / 4),
        (1, "bb", 2, 3 / 4),
    ]
    assert_rows_equal(
        model.likelihoods, [(*fields, math.log(prob)) for *fields, prob in likelihoods]
    )
    test_df = table(spark, ["unseen", "bb bb"], "string")
    predictions = model.predict(test_df, make_term_counts(test_df), ["id"])
    assert values(predictions, "probability") == pytest.approx(
        [0.25, 225 / (225 + 3 * 64)]
    )
    assert values(predictions, "predicted") == [0, 1]


@pytest.mark.parametrize("labels", [[1], []])
def test_naive_bayes_without_both_classes_predicts_null(spark, labels):
    train_df = spark.createDataFrame(
        [("aa", label) for label in labels], "x string, y int"
    )
    test_df = table(spark, ["aa"], "string")
    predictions = fit_naive_bayes(train_df, make_term_counts(train_df), "y").predict(
        test_df, make_term_counts(test_df), ["id"]
    )
    assert_rows_equal(predictions.select("log_odds", "predicted"), [(None, None)])


@pytest.fixture(scope="module")
def topics(spark):
    """Return a two-topic corpus containing topic-specific and shared terms."""
    rng, rows = random.Random(7), []
    for doc_id in range(300):
        vocabulary = [
            f"{prefix}{rank}"
            for rank in range(12)
            for prefix in ("common", ("dull", "fine")[doc_id % 2])
        ]
        tokens = rng.choices(
            vocabulary, [1 / (1 + index) for index in range(24)], k=rng.randrange(30)
        )
        rows.append(
            (
                doc_id,
                doc_id % 2,
                doc_id % 3 - 1,
                " ".join([*tokens, f"rare{doc_id // 2}"]),
            )
        )
    rows.append((300, 1, 0, None))
    return materialize(
        spark.createDataFrame(rows, "id long, y int, fold int, x string").coalesce(2)
    )


def test_grid_search_matches_separate_fits_per_param_set_and_fold(topics):
    param_grid = [
        {"min_df": 2, "alpha": 0.1},
        {"weighting": "tfidf", "max_features": 20},
    ]
    cv_scores = materialize(
        held_out_log_odds(topics, make_term_counts(topics), "id", "y", 2, param_grid)
    )
    for param_id, fold in [(0, 0), (1, 1)]:
        params = {"min_df": 1, "max_features": None, "alpha": 1.0} | param_grid[
            param_id
        ]
        train_df, test_df = topics.where(F.col("fold") != fold), topics.where(
            F.col("fold") == fold
        )
        vocabulary = terms.fit_vocabulary(
            make_term_counts(train_df), params["min_df"], params["max_features"]
        )
        train_features, test_features = (
            vocabulary.tfidf(make_term_counts(df), ["id"], train_df.count())
            for df in (train_df, test_df)
        )
        weight_col = "weight" if "weighting" in params else "n"
        model = fit_naive_bayes(
            train_df, train_features, "y", weight_col, params["alpha"]
        )
        fold_scores = cv_scores.where(
            (F.col("param_id") == param_id) & (F.col("fold") == fold)
        )
        expected = values(
            model.predict(test_df, test_features, ["id"], weight_col), "log_odds"
        )
        assert values(fold_scores, "log_odds") == pytest.approx(expected)
        assert set(values(fold_scores, "vocabulary_size")) == {vocabulary.table.count()}


def test_grid_search_returns_null_auc_when_training_split_lacks_a_class(topics):
    imbalanced_df = topics.where("y = 0 or fold = 0")
    results = bayes_grid_search(
        imbalanced_df, make_term_counts(imbalanced_df), "id", "y", 2, [{"alpha": 1.0}]
    )
    assert_rows_equal(results.select("auc", "best"), [(None, False)])
