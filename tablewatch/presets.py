"""The taxi-trip preset: column names, casts and filters of the trip models.

The operators take column names as parameters; only this module knows the
names of the raw trip feed and of the staged trip model.
"""

from __future__ import annotations

# Raw trip columns as delivered, in order, with their declared types.
RAW_TRIP_SCHEMA = (
    "trip_id bigint, VendorID int, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double, "
    "RatecodeID double, store_and_fwd_flag string, PULocationID int, DOLocationID int, "
    "payment_type bigint, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double, "
    "_run_id string, _loaded_at timestamp_ntz"
)

# Staged column <- raw column and staged type, in staged order.
STAGED_COLUMNS = [
    ("trip_id", "trip_id", "bigint"),
    ("vendor_id", "VendorID", "int"),
    ("pickup_location_id", "PULocationID", "int"),
    ("dropoff_location_id", "DOLocationID", "int"),
    ("rate_code_id", "RatecodeID", "int"),
    ("payment_type", "payment_type", "int"),
    ("pickup_datetime", "tpep_pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "passenger_count", "int"),
    ("trip_distance", "trip_distance", "double"),
    ("fare_amount", "fare_amount", "double"),
    ("extra", "extra", "double"),
    ("mta_tax", "mta_tax", "double"),
    ("tip_amount", "tip_amount", "double"),
    ("tolls_amount", "tolls_amount", "double"),
    ("improvement_surcharge", "improvement_surcharge", "double"),
    ("total_amount", "total_amount", "double"),
    ("congestion_surcharge", "congestion_surcharge", "double"),
    ("airport_fee", "airport_fee", "double"),
    ("store_and_fwd_flag", "store_and_fwd_flag", "string"),
    ("_run_id", "_run_id", "string"),
    ("_loaded_at", "_loaded_at", "timestamp_ntz"),
]
LOAD_STAMP_COLUMN = "dq_loaded_at"

# Staging keeps rows where these are present ...
REQUIRED_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
]
# Why a trip without one of them is set aside, in the same order.
MISSING_REASONS = ["missing_pickup", "missing_dropoff", "missing_passenger_count", "missing_distance", "missing_fare"]
# ... with a positive fare and a dropoff strictly after pickup.
FARE_COLUMN = "fare_amount"
PICKUP_COLUMN = "pickup_datetime"
DROPOFF_COLUMN = "dropoff_datetime"
DISTANCE_COLUMN = "trip_distance"
PASSENGER_COLUMN = "passenger_count"
TOTAL_COLUMN = "total_amount"
TIP_COLUMN = "tip_amount"
VENDOR_COLUMN = "vendor_id"
PICKUP_ZONE_COLUMN = "pickup_location_id"

# Columns by which offending trips are broken down, to find their source.
SEGMENT_COLUMNS = ["vendor_id", "payment_type", "pickup_location_id", "_run_id"]

RAW_PICKUP_COLUMN = "tpep_pickup_datetime"
RAW_FARE_COLUMN = "fare_amount"
RAW_DISTANCE_COLUMN = "trip_distance"

# Order of trip rows wherever a stable order is needed (samples, prefixes).
TRIP_KEY = ["trip_id", "_loaded_at"]
MART_KEY = ["trip_date"]

# Context columns reported with each non-positive value of a positive-value test.
POSITIVE_CONTEXT = ["pickup_datetime", "dropoff_datetime", "trip_distance", "vendor_id"]

# Model names of the warehouse, as check targets refer to them.
STAGED_MODEL = "stg_trips"
CAST_MODEL = "trips_cast"
MART_MODEL = "daily_trip_mart"
