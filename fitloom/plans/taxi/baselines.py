"""Single-feature baselines for tip prediction, using speed or fare alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import finite_or_null
from fitloom.operators.cleaning import drop_missing
from fitloom.operators.metrics import classification_metrics, roc_auc
from fitloom.operators.roc import approximate_roc_curve, roc_curve
from fitloom.plans.taxi.rides import load_rides, ride_features

# The fare at which the fare-only baseline predicts a tip probability of 0.5.
EVEN_ODDS_FARE = 10


def ride_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of speed as a predictor of tipping, without redundant points."""
    return roc_curve(ride_features(spark, data_dir), "tipped", "speed")


def ride_roc_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate 101-point ROC curve and AUC for speed as a predictor of tipping."""
    return approximate_roc_curve(ride_features(spark, data_dir), "tipped", "speed")


def ride_auc_by_cab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per cab for fare amount as a predictor of tipping."""
    rides_with_fare = drop_missing(load_rides(spark, data_dir), ["fare_amount"])
    return roc_auc(rides_with_fare, "tipped", "fare_amount", by=["medallion"])


def ride_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and ROC AUC for a baseline with tip odds proportional to the fare."""
    fare = finite_or_null("fare_amount")
    probability = F.when(fare > 0, fare / (fare + EVEN_ODDS_FARE)).otherwise(0.0)
    metrics = classification_metrics(load_rides(spark, data_dir), "tipped", probability)
    return metrics.select("n", "n_correct", "accuracy", "auc")
