"""Taxi data profiling: value counts, column summaries and density maps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.cleaning import filter_value
from fitloom.operators.density import Axis, density_grids
from fitloom.operators.summaries import (
    column_summary,
    distinct_values,
    estimate_distinct_counts,
    value_counts,
)
from fitloom.plans.taxi.rides import CASH, SIDES, coordinate_columns, load_rides
from fitloom.sources.layouts import MONEY_COLUMNS
from fitloom.sources.tables import load_table

CATEGORICAL_TRIP_COLUMNS = (
    "medallion",
    "hack_license",
    "vendor_id",
    "rate_code",
    "store_and_fwd_flag",
)

# Axis limits: the city bounding box in degrees, trip time in seconds, and monetary amounts.
LATITUDES = (40.6, 40.9)
LONGITUDES = (-74.05, -73.9)
TRIP_TIMES = (0, 5000)
AMOUNTS = {"tip_amount": (0, 40), "total_amount": (0, 120)}


def map_grid_cells(side: str, cells: int = 100) -> dict[str, Column]:
    """Bin pickup or dropoff coordinates into `lat_cell` and `lon_cell` on the city grid."""
    latitude, longitude = coordinate_columns(side)
    return {
        "lat_cell": Axis(*LATITUDES, cells, decimals=6).cell(latitude),
        "lon_cell": Axis(*LONGITUDES, cells, decimals=6).cell(longitude),
    }


def cash_tip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cash trips by tip amount to show that cash tips are not recorded."""
    cash_fares = filter_value(
        load_table(spark, data_dir, "taxi_fares"), "payment_type", CASH
    )
    matched_fares = cash_fares.join(
        load_table(spark, data_dir, "taxi_trips"), "line_id", "left_semi"
    )
    return value_counts(matched_fares, "tip_amount")


def trip_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values and cardinality of each categorical trip column."""
    return distinct_values(
        load_table(spark, data_dir, "taxi_trips"), CATEGORICAL_TRIP_COLUMNS
    )


def trip_distinct_counts_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of trip columns to identify candidates for one-hot encoding."""
    columns = [*CATEGORICAL_TRIP_COLUMNS, "pickup_datetime", "dropoff_datetime"]
    return estimate_distinct_counts(load_table(spark, data_dir, "taxi_trips"), columns)


def fare_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and maximum of each monetary column in the fares table."""
    return column_summary(load_table(spark, data_dir, "taxi_fares"), MONEY_COLUMNS)


def trip_time_amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of trip duration against tip amount and against total amount."""
    durations = load_table(spark, data_dir, "taxi_trips").select(
        "line_id", "trip_time_in_secs"
    )
    grids = {
        measure: {
            "time_cell": Axis(*TRIP_TIMES).cell("trip_time_in_secs"),
            "amount_cell": Axis(*limits, decimals=2).cell(measure),
        }
        for measure, limits in AMOUNTS.items()
    }
    trips_with_fares = durations.join(
        load_table(spark, data_dir, "taxi_fares"), "line_id"
    )
    return density_grids(trips_with_fares, "measure", grids)


def trip_location_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs per cell of a 100 by 100 city grid."""
    trips = load_table(spark, data_dir, "taxi_trips")
    return density_grids(trips, "side", {side: map_grid_cells(side) for side in SIDES})


def ride_tipped_area_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tipped and untipped rides per pickup grid cell and per dropoff grid cell."""
    aggregations = [
        F.count_if(F.col("tipped") == 1).alias("n_tipped"),
        F.count_if(F.col("tipped") == 0).alias("n_untipped"),
    ]
    grids = {side: map_grid_cells(side) for side in SIDES}
    return density_grids(load_rides(spark, data_dir), "side", grids, aggregations)
