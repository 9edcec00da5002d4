-- Range check of the cast fare within 0..1000 at mostly 0.999.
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
, c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount) OR fare_amount < 0e0 OR fare_amount > 1000e0) AS bad
  FROM cast_trips
)
SELECT 'fare_amount' AS column_name, CAST(n AS BIGINT) AS row_count, CAST(bad AS BIGINT) AS bad_count,
  CASE WHEN n > 0 THEN round(bad / n * 1e6) / 1e6 END AS failure_rate,
  coalesce(bad / n <= 1e0 - 0.999e0, false) AS success
FROM c
