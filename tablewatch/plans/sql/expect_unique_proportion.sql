-- Distinct share of staged pickup times against a lower bound of 0.01.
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
, stg AS (
  SELECT * FROM cast_trips
  WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL
    AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL
    AND fare_amount > 0 AND dropoff_datetime > pickup_datetime
)
, c AS (SELECT count(*) AS n, count(DISTINCT pickup_datetime) AS d FROM stg)
SELECT 'pickup_datetime' AS column_name, CAST(d AS BIGINT) AS distinct_count, CAST(n AS BIGINT) AS row_count,
  round(d / greatest(n, 1) * 1e6) / 1e6 AS observed_value,
  d / greatest(n, 1) >= 0.01e0 AS success,
  CASE WHEN d / greatest(n, 1) >= 0.01e0 THEN 0e0 ELSE round((1e0 - d / greatest(n, 1)) * 1e6) / 1e6 END AS failure_rate
FROM c
