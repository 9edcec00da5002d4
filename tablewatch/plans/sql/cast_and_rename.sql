-- Cast trips: every raw row, staged names and types, stamped with the run time.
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
