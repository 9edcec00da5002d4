-- Raw trips as read directly in development: load stamps replaced.
SELECT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
  tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
  'dev-direct' AS _run_id, TIMESTAMP '2024-01-31 06:00:00' AS _loaded_at
FROM taxi_trips
