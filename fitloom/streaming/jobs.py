"""Streaming jobs that ingest new files landing in a data folder's `NAME.parquet/` subfolders.

Each job processes the data added since its last run with the same `output_dir` and returns the
table it maintains there. With a trigger `interval` such as '1 minute', it runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from fitloom.sources import layouts
from fitloom.streaming import reviews, taxi
from fitloom.streaming.batches import read_parquet_stream

ARRIVING_COLUMNS = {
    "taxi_trips": layouts.LINE_COLUMNS | layouts.TRIP_COLUMNS,
    "taxi_fares": layouts.LINE_COLUMNS | layouts.FARE_COLUMNS,
    "reviews": layouts.REVIEW_COLUMNS,
    "reviews_to_score": layouts.REVIEW_COLUMNS,
}


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    schema = layouts.build_schema(ARRIVING_COLUMNS[table])
    return read_parquet_stream(spark, f"{data_dir}/{table}.parquet", schema)


def stream_ride_features(
    spark: SparkSession, data_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Join incoming trips and fares to update the feature table of non-cash rides."""
    trips, fares = (
        _read_table_stream(spark, data_dir, table)
        for table in ("taxi_trips", "taxi_fares")
    )
    taxi.start_ride_features(trips, fares, output_dir, interval).awaitTermination()
    return taxi.read_ride_features(spark, output_dir)


def stream_pickup_density(
    spark: SparkSession, data_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Update the daily pickup density grid from incoming trips, including late-arriving data."""
    trips = _read_table_stream(spark, data_dir, "taxi_trips")
    taxi.start_pickup_density(trips, output_dir, interval).awaitTermination()
    return taxi.read_pickup_density(spark, output_dir)


def stream_review_scores(
    spark: SparkSession, data_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Score incoming reviews with the model that `review_bayes_model` saved in `output_dir`."""
    unscored_reviews = _read_table_stream(spark, data_dir, "reviews_to_score")
    model_dir = f"{output_dir}/model"
    reviews.start_review_scoring(
        unscored_reviews, model_dir, output_dir, interval
    ).awaitTermination()
    return reviews.read_review_scores(spark, output_dir)


def stream_term_counts(
    spark: SparkSession, data_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Update the term counts for naive Bayes and TF-IDF from incoming labelled reviews."""
    labelled_reviews = _read_table_stream(spark, data_dir, "reviews")
    reviews.start_term_counts(labelled_reviews, output_dir, interval).awaitTermination()
    return reviews.read_term_counts(spark, output_dir)
