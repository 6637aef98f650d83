"""Streaming sentiment prediction and naive Bayes term counts for reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fitloom.execution import repartition_small_scan
from fitloom.functions.text import extract_terms, strip_quotes
from fitloom.operators.bayes import NaiveBayes
from fitloom.operators.cleaning import filter_binary_labels
from fitloom.operators.terms import count_terms
from fitloom.streaming.batches import append_batch, read_batches, start_batches
from fitloom.streaming.state import RunningSums

PREDICTION_SCHEMA = "line_id long, id string, log_odds double, predicted int"
COUNT_SCHEMA = "sentiment int, term string, occurrences long, n_reviews long"
# Sentinel term added to every review to count reviews per sentiment. Real terms are never empty.
EVERY_REVIEW = ""


def start_review_scoring(
    reviews: DataFrame, model_dir: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that scores reviews with the naive Bayes model stored in `model_dir`."""
    model = NaiveBayes.load(reviews.sparkSession, model_dir)

    def score_batch(batch_df: DataFrame, batch_no: int) -> None:
        counts = count_terms(
            repartition_small_scan(batch_df), extract_terms("review"), ["line_id"]
        )
        ids = batch_df.select("line_id", strip_quotes("id").alias("id"))
        predictions = model.predict(ids, counts, ["line_id"]).drop("probability")
        append_batch(predictions, f"{folder}/predictions", batch_no)

    return start_batches(reviews, score_batch, folder, interval)


def read_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions written to `folder` by `start_review_scoring`."""
    return read_batches(spark, f"{folder}/predictions", PREDICTION_SCHEMA)


def _term_count_state(spark: SparkSession, folder: str) -> RunningSums:
    return RunningSums(
        spark, f"{folder}/term_counts", COUNT_SCHEMA, ["sentiment", "term"]
    )


def start_term_counts(
    reviews: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that incrementally updates the term counts for naive Bayes and TF-IDF."""
    terms = F.array_append(extract_terms("review"), EVERY_REVIEW)

    def update_counts(batch_df: DataFrame, batch_no: int) -> None:
        increments = (
            count_terms(repartition_small_scan(batch_df), terms, ["sentiment"])
            .groupBy("sentiment", "term")
            .agg(F.sum("n").alias("occurrences"), F.count("*").alias("n_reviews"))
        )
        _term_count_state(batch_df.sparkSession, folder).add(increments, batch_no)

    return start_batches(
        filter_binary_labels(reviews, "sentiment"), update_counts, folder, interval
    )


def read_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read `occurrences` and `n_reviews` per sentiment and term.

    `n_reviews` counts the reviews containing the term; `class_reviews` counts all reviews with
    that sentiment.
    """
    counts = _term_count_state(spark, folder).read()
    is_total = F.col("term") == EVERY_REVIEW
    class_totals = counts.filter(is_total).select(
        "sentiment", F.col("n_reviews").alias("class_reviews")
    )
    return counts.filter(~is_total).join(F.broadcast(class_totals), "sentiment")
