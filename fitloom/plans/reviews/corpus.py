"""Load, union and split the review tables."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.execution import repartition_small_scan
from fitloom.functions.text import strip_quotes
from fitloom.operators.cleaning import append_tables, filter_binary_labels
from fitloom.operators.splits import ordered_split
from fitloom.plans.submissions import submission_rows
from fitloom.sources.tables import load_table

# Composite key, because `line_id` is unique only within its source table.
REVIEW_KEY = ("source", "line_id")


def load_reviews(
    spark: SparkSession, data_dir: str, table: str = "reviews"
) -> DataFrame:
    """Load a review table, repartitioning small scans so text processing uses all cores."""
    return repartition_small_scan(load_table(spark, data_dir, table))


def load_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews that have a valid binary sentiment label."""
    return filter_binary_labels(load_table(spark, data_dir, "reviews"), "sentiment")


def load_holdout_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled reviews, assigning the first 80% to the train split and the rest to test."""
    return repartition_small_scan(
        ordered_split(load_labelled_reviews(spark, data_dir), "line_id")
    )


def load_submission_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine labelled reviews and `reviews_to_score` with `submission_rows`, unquoting the IDs."""
    to_score = load_table(spark, data_dir, "reviews_to_score")
    reviews = submission_rows(
        load_labelled_reviews(spark, data_dir), to_score, "line_id"
    )
    return repartition_small_scan(reviews).withColumn("id", strip_quotes("id"))


def review_corpus_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union labelled and unlabelled reviews into one corpus for unsupervised learning."""
    unlabelled = load_table(spark, data_dir, "reviews_unlabelled").select(
        "id", "review"
    )
    tables = {
        "labelled": load_table(spark, data_dir, "reviews"),
        "unlabelled": unlabelled,
    }
    return append_tables(tables).select(
        "source", "line_id", "id", "sentiment", "review"
    )


def review_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all reviews in file order into the first 80% for training and the rest for testing."""
    reviews = load_table(spark, data_dir, "reviews")
    return ordered_split(reviews.select("line_id", "sentiment"), "line_id")
