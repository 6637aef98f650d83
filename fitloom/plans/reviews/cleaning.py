"""Review text cleaning, tokenization and stemming. None of these jobs needs a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.stemming import stem_tokens
from fitloom.functions.text import (
    clean_text,
    join_tokens,
    normalized_words,
    split_sentences,
    strip_accents,
    strip_html,
)
from fitloom.plans.reviews.corpus import load_reviews
from fitloom.sources.tables import load_stop_words


def review_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML markup and decode HTML entities in each review."""
    return load_reviews(spark, data_dir).select(
        "line_id", strip_html("review").alias("plain_text")
    )


def review_accent_stripping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from reviews so accented and unaccented spellings map to the same term."""
    stripped = strip_accents("review").alias("stripped")
    return load_reviews(spark, data_dir).select("line_id", stripped)


def review_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per plain-text sentence, without splitting on abbreviations or initials."""
    sentences = F.posexplode(split_sentences("plain_text")).alias(
        "sentence_no", "sentence"
    )
    return review_plain_text(spark, data_dir).select("line_id", sentences)


def review_clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize reviews into lowercase words, removing markup, punctuation and stop words."""
    tokens = clean_text("review", load_stop_words(spark, data_dir))
    cleaned = load_reviews(spark, data_dir).select("line_id", tokens.alias("tokens"))
    return cleaned.withColumn("joined", join_tokens("tokens"))


def review_sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tokens of each review as one array per sentence."""
    sentences = clean_text("review", load_stop_words(spark, data_dir), by_sentence=True)
    return load_reviews(spark, data_dir).select("line_id", sentences.alias("sentences"))


def review_stemmed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and stem each review so inflected forms map to the same term."""
    stems = stem_tokens(normalized_words("review", load_stop_words(spark, data_dir)))
    return load_reviews(spark, data_dir).select("line_id", stems.alias("tokens"))
