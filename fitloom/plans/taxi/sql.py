"""DuckDB SQL reference queries for the taxi jobs."""

from fitloom.plans.sql import finite_or_null_sql, roc_auc_sql


def _metres(side: str) -> str:
    latitude = finite_or_null_sql(f"{side}_latitude")
    longitude = finite_or_null_sql(f"{side}_longitude")
    return f"""2 * 6371008.8 * asin(sqrt(abs(
        sin(radians({latitude} - 40.75802514864764) / 2) ** 2
        + cos(radians({latitude})) * cos(radians(40.75802514864764))
          * sin(radians({longitude} + 73.98558948905116) / 2) ** 2)))"""


def numbered_lines_sql(table: str) -> str:
    """Build a subquery that adds each row's `line_no` within its file."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY file_no ORDER BY line_id) AS line_no FROM {table})"""


def parse_timestamp_sql(text: str) -> str:
    """Build an expression that parses a `YYYY-MM-DD HH:MM:SS` timestamp, or is null if invalid."""
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND {text} >= '0001' THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"""


def map_points_sql(rows: str, cells: int) -> str:
    """Build a subquery that maps pickups and dropoffs in the city's bounding box to grid cells."""
    endpoints_sql = " UNION ALL ".join(
        f"""SELECT *, '{side}' AS side, try_cast(round({side}_latitude * 1e6) AS BIGINT) AS lat,
                      try_cast(round({side}_longitude * 1e6) AS BIGINT) AS lon FROM {rows}"""
        for side in ("pickup", "dropoff")
    )
    return f"""(
    SELECT *, least((lat - 40600000) * {cells} // 300000, {cells - 1})::INT AS lat_cell,
              least((lon + 74050000) * {cells} // 150000, {cells - 1})::INT AS lon_cell
    FROM ({endpoints_sql})
    WHERE lat BETWEEN 40600000 AND 40900000 AND lon BETWEEN -74050000 AND -73900000)"""


def _datetime_parts_sql(side: str) -> str:
    return f"""{parse_timestamp_sql(f"{side}_datetime")} AS {side}_ts,
       month({side}_ts)::INT AS {side}_month, day({side}_ts)::INT AS {side}_day,
       weekofyear({side}_ts)::INT AS {side}_week, hour({side}_ts)::INT AS {side}_hour"""


def _z_score_sql(value: str) -> str:
    return f"({value} - avg({value}) OVER ()) / nullif(stddev_pop({value}) OVER (), 0)"


_RIDES = f"""
WITH rides AS (
    SELECT t.*, payment_type, fare_amount,
           coalesce({finite_or_null_sql("tip_amount")} > 0, false)::INT AS tipped
    FROM taxi_trips t LEFT JOIN taxi_fares USING (line_id)
    WHERE payment_type IS DISTINCT FROM 'CSH')"""

RIDE_FEATURES = f"""{_RIDES}
SELECT line_id, tipped, coalesce(passenger_count, 0) AS passenger_count,
       coalesce({finite_or_null_sql("pickup_longitude")}, 0) AS pickup_longitude,
       coalesce({finite_or_null_sql("pickup_latitude")}, 0) AS pickup_latitude,
       coalesce({finite_or_null_sql("dropoff_longitude")}, 0) AS dropoff_longitude,
       coalesce({finite_or_null_sql("dropoff_latitude")}, 0) AS dropoff_latitude,
       coalesce({finite_or_null_sql("fare_amount")}, 0) AS fare_amount,
       coalesce({finite_or_null_sql("trip_distance")} / if(trip_time_in_secs < 1, -1, trip_time_in_secs), 0)
           AS speed,
       coalesce({_metres("pickup")}, 0) AS pickup_metres,
       coalesce({_metres("dropoff")}, 0) AS dropoff_metres
FROM rides"""

RIDE_FEATURES_SCALED = f"""
SELECT line_id, tipped, list_transform([
           {_z_score_sql("passenger_count")},
           {_z_score_sql("pickup_longitude")}, {_z_score_sql("pickup_latitude")},
           {_z_score_sql("dropoff_longitude")}, {_z_score_sql("dropoff_latitude")},
           {_z_score_sql("fare_amount")}, {_z_score_sql("speed")},
           {_z_score_sql("pickup_metres")}, {_z_score_sql("dropoff_metres")}
       ], lambda z: coalesce(z, 0)) AS features
FROM ({RIDE_FEATURES})"""

RIDE_CATEGORY_INDICATORS = f"""{_RIDES},
cells AS (
    SELECT line_id, 1 AS part, 0 AS number, 'payment_type=' || payment_type AS name FROM rides
    UNION ALL SELECT line_id, 2, 0, 'vendor_id=' || vendor_id FROM rides
    UNION ALL SELECT line_id, 3, rate_code, 'rate_code=' || rate_code FROM rides),
numbered AS (
    SELECT *, (dense_rank() OVER (ORDER BY part, number, name) - 1)::INT AS position
    FROM cells WHERE name IS NOT NULL),
lists AS (
    SELECT line_id, list(position ORDER BY part) AS positions, list(name ORDER BY part) AS names
    FROM numbered GROUP BY line_id)
SELECT line_id, (SELECT count(DISTINCT position) FROM numbered)::INT AS width,
       coalesce(positions, []) AS positions, coalesce(names, []) AS names
FROM rides LEFT JOIN lists USING (line_id)"""

TRIP_DATETIME_PARTS = f"""
SELECT line_id, {_datetime_parts_sql("pickup")}, {_datetime_parts_sql("dropoff")} FROM taxi_trips"""

RIDE_ROW_NUMBERS = f"""{_RIDES}
SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS row_no FROM rides"""

RIDE_CONTIGUOUS_FOLDS = f"""{_RIDES}
SELECT line_id, (ntile(2) OVER (ORDER BY line_id) - 1)::INT AS fold_of_2,
       (ntile(10) OVER (ORDER BY line_id) - 1)::INT AS fold_of_10
FROM rides"""

RIDE_STRATIFIED_FOLDS = f"""{_RIDES}
SELECT line_id, tipped, (ntile(4) OVER (PARTITION BY tipped ORDER BY line_id) - 1)::INT AS fold
FROM rides"""

TRIP_FILE_HEADS = """
WITH lines AS (
    SELECT line_id, file_no, row_number() OVER (PARTITION BY file_no ORDER BY line_id) AS line_no,
           medallion, pickup_datetime
    FROM taxi_trips)
SELECT 'first_file' AS setting, * FROM lines
WHERE file_no = (SELECT min(file_no) FROM lines) AND line_no <= 1000000
UNION ALL
SELECT 'preview', * FROM lines WHERE line_no <= 50"""

TRIP_FARE_ALIGNMENT_AUDIT = f"""
WITH t AS {numbered_lines_sql("taxi_trips")},
f AS {numbered_lines_sql("taxi_fares")},
pairs AS (
    SELECT file_no, line_no, t.line_id AS trip, f.line_id AS fare,
           t.line_id IS NOT NULL AND f.line_id IS NOT NULL AS paired,
           t.medallion IS DISTINCT FROM f.medallion
               OR t.hack_license IS DISTINCT FROM f.hack_license
               OR t.vendor_id IS DISTINCT FROM f.vendor_id
               OR t.pickup_datetime IS DISTINCT FROM f.pickup_datetime AS differs
    FROM t FULL JOIN f USING (file_no, line_no))
SELECT file_no, count(trip) AS n_trips, count(fare) AS n_fares, count(*) FILTER (paired) AS n_pairs,
       count(*) FILTER (paired AND differs) AS n_mismatched,
       min(line_no) FILTER (paired AND differs) AS first_mismatch
FROM pairs GROUP BY file_no"""

TRIP_FARE_NATURAL_JOIN = f"""
SELECT t.line_id AS trip_line_id, f.line_id AS fare_line_id, t.medallion,
       {finite_or_null_sql("trip_distance")} AS trip_distance, {finite_or_null_sql("total_amount")} AS total_amount
FROM taxi_trips t JOIN taxi_fares f
  ON t.medallion IS NOT DISTINCT FROM f.medallion
 AND t.hack_license IS NOT DISTINCT FROM f.hack_license
 AND t.vendor_id IS NOT DISTINCT FROM f.vendor_id
 AND t.pickup_datetime IS NOT DISTINCT FROM f.pickup_datetime"""

FARE_OUTLIER_FILTER = f"""
SELECT line_id, fare_amount, {_z_score_sql("fare_amount")} AS z
FROM (SELECT line_id, {finite_or_null_sql("fare_amount")} AS fare_amount FROM taxi_fares)
QUALIFY z IS NULL OR z BETWEEN -2 AND 2"""

TRIPS_WITHOUT_OUTLIER_FARES = f"""
SELECT line_id, medallion, trip_time_in_secs FROM taxi_trips
WHERE line_id NOT IN (
    SELECT line_id FROM taxi_fares WHERE isfinite(total_amount)
    QUALIFY abs({_z_score_sql("total_amount")}) > 2)"""

CASH_TIP_COUNTS = """
SELECT tip_amount, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, tip_amount) AS place
FROM taxi_fares
WHERE payment_type = 'CSH' AND isfinite(tip_amount) AND line_id IN (SELECT line_id FROM taxi_trips)
GROUP BY tip_amount"""

TRIP_DISTINCT_VALUES = """
WITH texts AS (
    SELECT medallion, hack_license, vendor_id, rate_code::VARCHAR AS rate_code, store_and_fwd_flag
    FROM taxi_trips)
SELECT column_name, value, count(*) OVER (PARTITION BY column_name) AS n_distinct
FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value"""

FARE_COLUMN_SUMMARY = f"""
SELECT column_name, count(*) AS n_rows, count({finite_or_null_sql("amount")}) AS n_present,
       avg({finite_or_null_sql("amount")}) AS mean, max({finite_or_null_sql("amount")}) AS maximum
FROM taxi_fares UNPIVOT INCLUDE NULLS (
    amount FOR column_name IN (
        fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount))
GROUP BY column_name"""

TRIP_TIME_AMOUNT_DENSITY = """
WITH paid AS (SELECT * FROM taxi_trips JOIN taxi_fares USING (line_id)),
points AS (
    SELECT measure, trip_time_in_secs, try_cast(round(amount * 100) AS BIGINT) AS cents,
           if(measure = 'tip_amount', 4000, 12000) AS top
    FROM paid UNPIVOT (amount FOR measure IN (tip_amount, total_amount)))
SELECT measure, least(trip_time_in_secs // 50, 99)::INT AS time_cell,
       least(cents * 100 // top, 99)::INT AS amount_cell, count(*) AS n
FROM points WHERE trip_time_in_secs BETWEEN 0 AND 5000 AND cents BETWEEN 0 AND top
GROUP BY ALL"""

TRIP_LOCATION_DENSITY = f"""
SELECT side, lat_cell, lon_cell, count(*) AS n FROM {map_points_sql("taxi_trips", 100)} GROUP BY ALL"""

RIDE_TIPPED_AREA_DENSITY = f"""{_RIDES}
SELECT side, lat_cell, lon_cell, count(*) FILTER (tipped = 1) AS n_tipped,
       count(*) FILTER (tipped = 0) AS n_untipped
FROM {map_points_sql("rides", 100)} GROUP BY ALL"""

RIDE_ROC_CURVE = f"""
WITH steps AS (
    SELECT speed AS threshold, sum(tipped) AS up, sum(1 - tipped) AS along
    FROM ({RIDE_FEATURES}) GROUP BY speed),
points AS (
    SELECT threshold, sum(up) OVER w AS tp, sum(along) OVER w AS fp FROM steps
    WINDOW w AS (ORDER BY threshold DESC)
    QUALIFY row_number() OVER w = 1
         OR up IS DISTINCT FROM lead(up) OVER w OR along IS DISTINCT FROM lead(along) OVER w
    UNION ALL SELECT NULL, 0, 0)
SELECT row_number() OVER (ORDER BY tp + fp) - 1 AS point_no, threshold,
       tp::BIGINT AS true_positives, fp::BIGINT AS false_positives,
       tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
FROM points"""

RIDE_AUC_BY_CAB = f"""{_RIDES},
priced AS (SELECT * FROM rides WHERE isfinite(fare_amount))
SELECT medallion, count(*) FILTER (tipped = 1) AS positives,
       count(*) FILTER (tipped = 0) AS negatives, auc
FROM priced JOIN {roc_auc_sql("priced", "tipped", "fare_amount", "medallion")}
  ON medallion IS NOT DISTINCT FROM part
GROUP BY ALL"""

RIDE_CLASSIFICATION_METRICS = f"""{_RIDES},
scored AS (
    SELECT tipped, if({finite_or_null_sql("fare_amount")} > 0, fare_amount / (fare_amount + 10), 0) AS p
    FROM rides)
SELECT count(*) AS n, count(*) FILTER ((p > 0.5)::INT = tipped) AS n_correct,
       n_correct / nullif(n, 0) AS accuracy,
       (SELECT auc FROM {roc_auc_sql("scored", "tipped", "p")}) AS auc
FROM scored"""
