"""Schemas of the delimited input files, with columns in file order."""

from collections.abc import Iterable, Mapping

from fitloom.functions.columns import quote_identifier

# Derived line position columns, not present in the raw trip and fare files.
LINE_COLUMNS = {"line_id": "bigint", "file_no": "bigint"}

TRIP_COLUMNS = {
    "medallion": "string",
    "hack_license": "string",
    "vendor_id": "string",
    "rate_code": "int",
    "store_and_fwd_flag": "string",
    "pickup_datetime": "string",
    "dropoff_datetime": "string",
    "passenger_count": "int",
    "trip_time_in_secs": "bigint",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
}

# A fare record starts with its trip's natural key, followed by the payment columns.
JOURNEY_COLUMNS = ("medallion", "hack_license", "vendor_id", "pickup_datetime")
MONEY_COLUMNS = (
    "fare_amount",
    "surcharge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)
PAYMENT_COLUMNS = ("payment_type", *MONEY_COLUMNS)
FARE_COLUMNS = {
    name: "double" if name in MONEY_COLUMNS else "string"
    for name in JOURNEY_COLUMNS + PAYMENT_COLUMNS
}

# Passenger files used for scoring have no Survived column.
PASSENGER_COLUMNS = {
    "PassengerId": "bigint",
    "Survived": "int",
    "Pclass": "int",
    "Name": "string",
    "Sex": "string",
    "Age": "double",
    "SibSp": "int",
    "Parch": "int",
    "Ticket": "string",
    "Fare": "double",
    "Cabin": "string",
    "Embarked": "string",
}

CAR_COLUMNS = {
    "mpg": "double",
    "cylinders": "int",
    "displacement": "double",
    "horsepower": "double",
    "weight": "double",
    "acceleration": "double",
    "model_year": "int",
    "origin": "int",
}

# Only labelled reviews have a sentiment, and line_id is optional.
REVIEW_COLUMNS = {
    "line_id": "bigint",
    "id": "string",
    "sentiment": "int",
    "review": "string",
}

PRETRAINED_VECTOR_SIZE = 100


def _normalize_column_name(name: str) -> str:
    return name.strip().lower().replace("_", "")


def build_schema(
    column_types: Mapping[str, str], header: Iterable[str] | None = None
) -> str:
    """Build a DDL schema string for `header`, defaulting to all columns in `column_types`.

    Type lookup ignores case, underscores and surrounding whitespace in column names. Unknown
    columns default to string.
    """
    types_by_name = {
        _normalize_column_name(name): data_type
        for name, data_type in column_types.items()
    }
    names = column_types if header is None else header
    return ", ".join(
        f"{quote_identifier(name)} {types_by_name.get(_normalize_column_name(name), 'string')}"
        for name in names
    )
