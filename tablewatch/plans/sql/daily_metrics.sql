-- Per pickup date of staged trips: count, means and revenue, unrounded.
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
SELECT CAST(pickup_datetime AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS total_trips,
  avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance, avg(passenger_count) AS avg_passengers,
  avg(total_amount) AS avg_total_amount, sum(total_amount) AS total_revenue
FROM stg GROUP BY 1
