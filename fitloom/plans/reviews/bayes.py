"""Naive Bayes review sentiment jobs: holdout evaluation, tuning and model persistence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.execution import materialize, repartition_small_scan
from fitloom.functions.text import extract_terms
from fitloom.operators.bayes import NaiveBayes, fit_naive_bayes, ranking_score
from fitloom.operators.bayes_search import bayes_grid_search, held_out_log_odds
from fitloom.operators.joins import lookup_join
from fitloom.operators.metrics import roc_auc, with_summary
from fitloom.operators.splits import stratified_folds, get_train_and_test
from fitloom.operators.terms import count_terms, fit_vocabulary
from fitloom.operators.tuning import param_grid, with_fold_measure
from fitloom.plans.reports import write_evaluation
from fitloom.plans.reviews.corpus import load_holdout_reviews, load_labelled_reviews
from fitloom.sources.sinks import resolve_output_folder

FOLDS = 4
# Hyperparameter combinations evaluated by the grid searches.
GRID = param_grid(
    min_df=[1, 2, 3], alpha=[0.01, 0.1, 1.0], weighting=["count", "tfidf"]
)


def _build_documents_and_counts(
    reviews: DataFrame, split_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return review metadata and term counts, materialized so the text is read only once."""
    columns = ["line_id", "sentiment", split_col]
    return reviews.select(columns), materialize(
        count_terms(reviews, extract_terms("review"), columns)
    )


def evaluate_bayes(
    reviews: DataFrame,
    output_dir: str,
    tfidf: bool = False,
    min_df: int = 1,
    max_features: int | None = None,
    alpha: float = 1.0,
) -> DataFrame:
    """Fit on the train split and score the test split, writing `metrics` and `roc` to `output_dir`.

    The result is empty if the train split is missing a class.
    """
    documents, features = _build_documents_and_counts(reviews, "split")
    train, test = get_train_and_test(documents)
    if tfidf or min_df > 1 or max_features is not None:
        vocabulary = fit_vocabulary(
            get_train_and_test(features)[0], min_df, max_features
        )
        keys = ["line_id", "split"]
        features = (
            vocabulary.tfidf(features, keys, train.count())
            if tfidf
            else vocabulary.restrict(features)
        )
    weight_col = "weight" if tfidf else "n"
    train_features, test_features = get_train_and_test(features)
    model = fit_naive_bayes(train, train_features, "sentiment", weight_col, alpha)
    scored = materialize(
        model.predict(test, test_features, ["line_id"], weight_col)
        .filter(F.col("log_odds").isNotNull())
        .select("line_id", "sentiment", "log_odds", "predicted")
    )
    metrics = write_evaluation(
        scored, "sentiment", output_dir, ranking_score(), threshold=0.0
    )
    return with_summary(scored, metrics.select("accuracy", "auc"))


def review_bayes_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **setting
) -> DataFrame:
    """Fit naive Bayes on term counts from the first 80% of reviews and classify the rest.

    Accepts `min_df`, `max_features` and `alpha`. Writes the `metrics` and `roc` tables.
    """
    reviews = load_holdout_reviews(spark, data_dir)
    return evaluate_bayes(reviews, resolve_output_folder(spark, output_dir), **setting)


def review_bayes_tfidf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **setting
) -> DataFrame:
    """Fit naive Bayes on TF-IDF weights from the first 80% of reviews and classify the rest.

    Accepts `min_df`, `max_features` and `alpha`. Writes the `metrics` and `roc` tables.
    """
    reviews = load_holdout_reviews(spark, data_dir)
    return evaluate_bayes(
        reviews, resolve_output_folder(spark, output_dir), tfidf=True, **setting
    )


def _run_holdout_grid_search(
    spark: SparkSession, data_dir: str, grid: list[dict]
) -> DataFrame:
    holdout_fold = F.when(F.col("split") == "test", 0).otherwise(-1)
    reviews = load_holdout_reviews(spark, data_dir).withColumn("fold", holdout_fold)
    documents, counts = _build_documents_and_counts(reviews, "fold")
    return bayes_grid_search(documents, counts, "line_id", "sentiment", 1, grid).drop(
        "n"
    )


def review_bayes_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 18 naive Bayes parameter combinations by ROC AUC on the last 20% of reviews."""
    return _run_holdout_grid_search(spark, data_dir, GRID)


def review_bayes_vocabulary_search(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (100, 1000, 10_000)
) -> DataFrame:
    """Compare naive Bayes holdout ROC AUC across vocabularies of the N most frequent terms."""
    grid = param_grid(max_features=sizes, weighting=["count", "tfidf"])
    return _run_holdout_grid_search(spark, data_dir, grid)


def _load_cv_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    labelled = load_labelled_reviews(spark, data_dir)
    reviews = stratified_folds(labelled, "sentiment", "line_id", FOLDS)
    return _build_documents_and_counts(repartition_small_scan(reviews), "fold")


def review_bayes_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold score of each labelled review, with its fold's ROC AUC."""
    scored = held_out_log_odds(
        *_load_cv_inputs(spark, data_dir), "line_id", "sentiment", FOLDS
    )
    scored = materialize(scored.select("line_id", "sentiment", "fold", "log_odds"))
    return with_fold_measure(
        scored, roc_auc(scored, "sentiment", ranking_score(), ["fold"]), "auc"
    )


def review_bayes_grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 18 naive Bayes parameter combinations by ROC AUC on pooled out-of-fold scores."""
    results = bayes_grid_search(
        *_load_cv_inputs(spark, data_dir), "line_id", "sentiment", FOLDS, GRID
    )
    return results.drop("vocabulary_size")


def train_sentiment_model(labelled: DataFrame, model_dir: str) -> None:
    """Fit naive Bayes on the term counts of labelled reviews and save it for later scoring."""
    counts = count_terms(
        repartition_small_scan(labelled), extract_terms("review"), ["sentiment"]
    )
    fit_naive_bayes(labelled, counts, "sentiment").save(model_dir)


def review_bayes_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit naive Bayes on all labelled reviews, save it as `model` and return its parameters."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/model"
    train_sentiment_model(load_labelled_reviews(spark, data_dir), model_dir)
    model = NaiveBayes.load(spark, model_dir)
    likelihoods = model.likelihoods.withColumnRenamed("weight", "occurrences")
    return lookup_join(likelihoods, model.priors, ["sentiment"])
