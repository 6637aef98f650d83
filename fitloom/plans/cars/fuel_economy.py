"""Linear regression of fuel economy (MPG) on car measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.cleaning import drop_missing
from fitloom.operators.density import density_grid, density_grids, unbounded_cell_index
from fitloom.operators.encoding import assemble_features, fit_categories
from fitloom.operators.metrics import (
    prediction_error,
    r_squared,
    with_global_aggregates,
)
from fitloom.operators.regression import fit_linear_regression, studentized_residuals
from fitloom.operators.splits import ordered_train_test_split
from fitloom.sources.tables import load_table

MEASUREMENTS = (
    "cylinders",
    "displacement",
    "horsepower",
    "weight",
    "acceleration",
    "model_year",
)
MPG_CELL_WIDTH = 2
CELL_WIDTHS = {"weight": 250, "horsepower": 10, "displacement": 25}


def _load_complete_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_missing(load_table(spark, data_dir, "cars"))


def car_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors (measurements, then one-hot origin) for cars with no missing values."""
    cars = _load_complete_cars(spark, data_dir)
    encoded = cars.withColumn(
        "origin", fit_categories(cars, ["origin"]).flags("origin")
    )
    assembled = assemble_features(encoded, [*MEASUREMENTS, "origin"])
    return assembled.select("line_id", "mpg", "features")


def car_mpg_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit MPG on the first 80% of complete rows and report errors and R-squared on the rest.

    Test rows with an origin unseen in training cannot be scored and are dropped.
    """
    train, test = ordered_train_test_split(
        _load_complete_cars(spark, data_dir), "line_id"
    )
    predictions = fit_linear_regression(
        train, MEASUREMENTS, "mpg", category="origin"
    ).predict(test)
    valid_predictions = predictions.filter(F.col("predicted").isNotNull())
    errors = valid_predictions.select(
        "line_id", "mpg", "predicted", prediction_error("mpg")
    )
    return with_global_aggregates(errors, r_squared("mpg"))


def car_mpg_prediction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin test rows by predicted and actual MPG, returning the count and mean error per cell.

    Off-diagonal cells show where the linear model fits poorly.
    """
    cells = {
        f"{name}_cell": unbounded_cell_index(name, MPG_CELL_WIDTH)
        for name in ("mpg", "predicted")
    }
    aggregates = [F.count("*").alias("n"), F.avg("error").alias("mean_error")]
    return density_grid(car_mpg_regression(spark, data_dir), cells, aggregates)


def car_studentized_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leverage and studentized residuals for the regression of MPG on weight."""
    cars = studentized_residuals(load_table(spark, data_dir, "cars"), "weight", "mpg")
    return cars.select("line_id", "fitted", "leverage", "residual")


def car_mpg_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of MPG against weight, horsepower and displacement."""
    grids = {
        name: {
            "feature_cell": unbounded_cell_index(name, width),
            "mpg_cell": unbounded_cell_index("mpg", MPG_CELL_WIDTH),
        }
        for name, width in CELL_WIDTHS.items()
    }
    return density_grids(load_table(spark, data_dir, "cars"), "feature", grids)
