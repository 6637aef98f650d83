"""Build labelled rides, features and dataset splits from trips and fares.

A ride is a trip left-joined to its fare on `line_id`. Cash rides are excluded because their
tips are not recorded, which would bias a model towards predicting no tip.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.functions.dates import datetime_parts, parse_timestamp
from fitloom.functions.geo import geo_point, haversine
from fitloom.functions.numeric import binarize, speed
from fitloom.operators.cleaning import fill_missing, filter_value
from fitloom.operators.encoding import assemble_features, sparse_indicators
from fitloom.operators.ordering import with_row_number
from fitloom.operators.scaling import fit_scaler
from fitloom.operators.splits import contiguous_folds, random_split, stratified_folds
from fitloom.sources.layouts import PAYMENT_COLUMNS
from fitloom.sources.tables import load_table

CASH = "CSH"
SIDES = ("pickup", "dropoff")
# Times Square, as latitude and longitude.
LANDMARK = (40.75802514864764, -73.98558948905116)
CATEGORY_COLUMNS = ("payment_type", "vendor_id", "rate_code")
POSITIONS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
TRIP_MEASURES = ("passenger_count", *POSITIONS, "trip_distance", "trip_time_in_secs")
FEATURES = (
    "passenger_count",
    *POSITIONS,
    "fare_amount",
    "speed",
    "pickup_metres",
    "dropoff_metres",
)


def coordinate_columns(side: str) -> tuple[str, str]:
    """Return the latitude and longitude column names for pickup or dropoff."""
    return f"{side}_latitude", f"{side}_longitude"


def label_rides(paired: DataFrame) -> DataFrame:
    """Drop cash rides from the joined trips and fares, and add the `tipped` label."""
    non_cash_rides = filter_value(paired, "payment_type", CASH, negate=True)
    return non_cash_rides.withColumn("tipped", binarize("tip_amount"))


def load_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all non-cash rides from `data_dir` with their `tipped` label."""
    payments = load_table(spark, data_dir, "taxi_fares").select(
        "line_id", *PAYMENT_COLUMNS
    )
    return label_rides(
        load_table(spark, data_dir, "taxi_trips").join(payments, "line_id", "left")
    )


def with_features(
    rides: DataFrame, landmark: tuple[float, float] = LANDMARK
) -> DataFrame:
    """Add speed and pickup/dropoff distances to the landmark, then fill missing features with 0."""
    landmark_point = geo_point(*map(F.lit, landmark))
    derived_cols = {
        f"{side}_metres": haversine(
            geo_point(*coordinate_columns(side)), landmark_point
        )
        for side in SIDES
    }
    derived_cols["speed"] = speed("trip_distance", "trip_time_in_secs")
    return fill_missing(rides.withColumns(derived_cols), 0, FEATURES)


def select_feature_columns(rides: DataFrame) -> DataFrame:
    """Select the key, label and features, omitting tip and total amounts to avoid label leakage."""
    return with_features(rides).select("line_id", "tipped", *FEATURES)


def with_datetime_parts(trips: DataFrame) -> DataFrame:
    """Add parsed pickup and dropoff timestamps with their month, day, ISO week and hour."""
    for side in SIDES:
        trips = trips.withColumn(f"{side}_ts", parse_timestamp(f"{side}_datetime"))
        trips = trips.withColumns(datetime_parts(f"{side}_ts", side))
    return trips


def with_holdout_split(rides: DataFrame) -> DataFrame:
    """Add `split`, with exactly floor(0.4 n) random rides held out for testing."""
    return random_split(rides, "line_id", test_share=0.4, rounding=math.floor)


def _load_ride_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(load_rides(spark, data_dir).select("line_id", "tipped"))


def ride_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature table for all non-cash rides."""
    return select_feature_columns(load_rides(spark, data_dir))


def ride_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the ride features and assemble them into a vector for scale-sensitive models."""
    rides = materialize(ride_features(spark, data_dir))
    scaled = fit_scaler(rides, FEATURES).transform(rides)
    return assemble_features(scaled, FEATURES).select("line_id", "tipped", "features")


def ride_category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each ride's payment type, vendor and rate code as sparse one-hot indicators."""
    rides = materialize(
        load_rides(spark, data_dir).select("line_id", *CATEGORY_COLUMNS)
    )
    return sparse_indicators(rides, CATEGORY_COLUMNS).drop(*CATEGORY_COLUMNS)


def trip_datetime_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup and dropoff timestamps and their date parts, or null where parsing fails."""
    datetime_cols = [f"{side}_datetime" for side in SIDES]
    trips = load_table(spark, data_dir, "taxi_trips").select("line_id", *datetime_cols)
    return with_datetime_parts(trips).drop(*datetime_cols)


def ride_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive 0-based row numbers in file order after dropping cash rides."""
    return with_row_number(load_rides(spark, data_dir).select("line_id"), "line_id")


def ride_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rides to a reproducible random 60/40 train/test split."""
    return with_holdout_split(_load_ride_labels(spark, data_dir))


def ride_contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rides to contiguous 2-fold and 10-fold splits in file order."""
    rides = _load_ride_labels(spark, data_dir).select("line_id")
    for n_folds in (2, 10):
        rides = contiguous_folds(rides, "line_id", n_folds, f"fold_of_{n_folds}")
    return rides


def ride_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rides to four folds stratified by the `tipped` label."""
    return stratified_folds(
        _load_ride_labels(spark, data_dir), "tipped", "line_id", folds=4
    )
