"""Summary statistics for passenger survival by sex and class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.execution import run_concurrently
from fitloom.operators.cleaning import append_tables
from fitloom.operators.regression import studentized_residuals
from fitloom.operators.summaries import crosstab, mosaic_tiles
from fitloom.plans.passengers.features import load_labelled_passengers

OUTCOMES = {0: "died", 1: "survived"}


def passenger_sex_survival_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate survival by sex, as counts and as fractions of all passengers."""
    return crosstab(
        load_labelled_passengers(spark, data_dir), "sex", "survived", OUTCOMES
    )


def passenger_class_survival_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate survival by class, as counts and as fractions of all passengers."""
    return crosstab(
        load_labelled_passengers(spark, data_dir), "pclass", "survived", OUTCOMES
    )


def passenger_survival_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tiles of two mosaic plots: survival by sex and survival by class."""
    passengers = load_labelled_passengers(spark, data_dir)
    factors = ("sex", "pclass")

    def build_mosaic(factor: str) -> DataFrame:
        return mosaic_tiles(passengers, factor, "survived", {0: "No", 1: "Yes"})

    return append_tables(
        dict(zip(factors, run_concurrently(spark, build_mosaic, factors))), "factor"
    )


def passenger_class_residual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of survival on class; report studentized residuals by class and outcome."""
    labelled = load_labelled_passengers(spark, data_dir)
    residuals = studentized_residuals(labelled, "pclass", "survived")
    return residuals.groupBy("pclass", "survived", "residual").agg(
        F.count("*").alias("n")
    )
