"""Bag-of-words features for reviews. Terms are extracted from the raw text, including markup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.execution import materialize, repartition_small_scan
from fitloom.functions.text import extract_terms
from fitloom.operators.cleaning import append_tables
from fitloom.operators.terms import Vocabulary, count_terms, fit_vocabulary
from fitloom.plans.reviews.corpus import REVIEW_KEY, load_reviews
from fitloom.sources.tables import load_stop_words, load_table


def review_vocabulary(
    spark: SparkSession, data_dir: str, min_df: int = 2, max_features: int = 1000
) -> DataFrame:
    """Return the most frequent terms found in at least `min_df` reviews, excluding stop words."""
    terms = extract_terms("review", load_stop_words(spark, data_dir))
    counts = count_terms(load_reviews(spark, data_dir), terms, keep=[])
    return (
        fit_vocabulary(counts, min_df, max_features)
        .indexed()
        .table.select(
            "term",
            F.col("term_index").cast("int"),
            "occurrences",
            F.col("documents").alias("n_reviews"),
        )
    )


def _build_counts_and_vocabulary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Vocabulary]:
    """Count terms in the training and scoring sets, and fit a vocabulary on the training set."""
    tables = {"train": "reviews", "score": "reviews_to_score"}
    reviews = append_tables(
        {source: load_table(spark, data_dir, name) for source, name in tables.items()}
    )
    counts = materialize(
        count_terms(
            repartition_small_scan(reviews), extract_terms("review"), REVIEW_KEY
        )
    )
    return counts, fit_vocabulary(counts.filter(F.col("source") == "train"))


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms in the training and scoring sets, restricted to the training vocabulary."""
    counts, vocabulary = _build_counts_and_vocabulary(spark, data_dir)
    return (
        vocabulary.indexed()
        .restrict(counts)
        .select(*REVIEW_KEY, "term", "term_index", "n")
    )


def review_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the training and scoring sets, fitted on the training set."""
    counts, vocabulary = _build_counts_and_vocabulary(spark, data_dir)
    n_reviews = load_table(spark, data_dir, "reviews").count()
    return vocabulary.tfidf(counts, REVIEW_KEY, n_reviews).select(
        *REVIEW_KEY, "term", "weight"
    )
