-- Cast trips with hashed fare nulls and distance spikes, plus one row of an unknown vendor.
WITH cast_trips AS (
  SELECT
    trip_id,
    CAST(VendorID AS INTEGER) AS vendor_id,
    CAST(PULocationID AS INTEGER) AS pickup_location_id,
    CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
    CAST(RatecodeID AS INTEGER) AS rate_code_id,
    CAST(payment_type AS INTEGER) AS payment_type,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    CAST(passenger_count AS INTEGER) AS passenger_count,
    trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
    store_and_fwd_flag, _run_id, _loaded_at,
    TIMESTAMP '2024-01-31 06:00:00' AS dq_loaded_at
  FROM taxi_trips
)
, bucketed AS (
  SELECT *,
    CAST(('0x' || substr(md5('drill:fare:' || CAST(trip_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296e0 AS fare_bucket,
    CAST(('0x' || substr(md5('drill:distance:' || CAST(trip_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296e0 AS distance_bucket
  FROM cast_trips
), first_row AS (
  SELECT * FROM cast_trips ORDER BY trip_id ASC NULLS LAST, _loaded_at ASC NULLS LAST LIMIT 1
)
SELECT trip_id, vendor_id, pickup_location_id, dropoff_location_id, rate_code_id, payment_type,
  pickup_datetime, dropoff_datetime, passenger_count,
  CASE WHEN distance_bucket < 0.05e0 THEN 9999e0 ELSE trip_distance END AS trip_distance,
  CASE WHEN fare_bucket < 0.15e0 THEN NULL ELSE fare_amount END AS fare_amount,
  extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
  airport_fee, store_and_fwd_flag, _run_id, _loaded_at, dq_loaded_at
FROM bucketed
UNION ALL
SELECT CAST(-1 AS BIGINT), CAST(3 AS INTEGER), pickup_location_id, dropoff_location_id, rate_code_id, payment_type,
  pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
  tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, store_and_fwd_flag,
  _run_id, _loaded_at, dq_loaded_at
FROM first_row
