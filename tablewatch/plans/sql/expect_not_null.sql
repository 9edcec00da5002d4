-- Missing share of every cast trip column at mostly 1.0.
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
  SELECT 'trip_id' AS column_name, count(*) AS n, count(*) FILTER (WHERE trip_id IS NULL) AS m FROM cast_trips
  UNION ALL
  SELECT 'vendor_id' AS column_name, count(*) AS n, count(*) FILTER (WHERE vendor_id IS NULL) AS m FROM cast_trips
  UNION ALL
  SELECT 'pickup_location_id' AS column_name, count(*) AS n, count(*) FILTER (WHERE pickup_location_id IS NULL) AS m FROM cast_trips
  UNION ALL
  SELECT 'dropoff_location_id' AS column_name, count(*) AS n, count(*) FILTER (WHERE dropoff_location_id IS NULL) AS m FROM cast_trips
  UNION ALL
  SELECT 'rate_code_id' AS column_name, count(*) AS n, count(*) FILTER (WHERE rate_code_id IS NULL) AS m FROM cast_trips
  UNION ALL
  SELECT 'payment_type' AS column_name, count(*) AS n, count(*) FILTER (WHERE payment_type IS NULL) AS m FROM cast_trips
  UNION ALL
  SELECT 'pickup_datetime' AS column_name, count(*) AS n, count(*) FILTER (WHERE pickup_datetime IS NULL) AS m FROM cast_trips
  UNION ALL
  SELECT 'dropoff_datetime' AS column_name, count(*) AS n, count(*) FILTER (WHERE dropoff_datetime IS NULL) AS m FROM cast_trips
  UNION ALL
  SELECT 'passenger_count' AS column_name, count(*) AS n, count(*) FILTER (WHERE passenger_count IS NULL) AS m FROM cast_trips
  UNION ALL
  SELECT 'trip_distance' AS column_name, count(*) AS n, count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance)) AS m FROM cast_trips
  UNION ALL
  SELECT 'fare_amount' AS column_name, count(*) AS n, count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS m FROM cast_trips
  UNION ALL
  SELECT 'extra' AS column_name, count(*) AS n, count(*) FILTER (WHERE extra IS NULL OR isnan(extra)) AS m FROM cast_trips
  UNION ALL
  SELECT 'mta_tax' AS column_name, count(*) AS n, count(*) FILTER (WHERE mta_tax IS NULL OR isnan(mta_tax)) AS m FROM cast_trips
  UNION ALL
  SELECT 'tip_amount' AS column_name, count(*) AS n, count(*) FILTER (WHERE tip_amount IS NULL OR isnan(tip_amount)) AS m FROM cast_trips
  UNION ALL
  SELECT 'tolls_amount' AS column_name, count(*) AS n, count(*) FILTER (WHERE tolls_amount IS NULL OR isnan(tolls_amount)) AS m FROM cast_trips
  UNION ALL
  SELECT 'improvement_surcharge' AS column_name, count(*) AS n, count(*) FILTER (WHERE improvement_surcharge IS NULL OR isnan(improvement_surcharge)) AS m FROM cast_trips
  UNION ALL
  SELECT 'total_amount' AS column_name, count(*) AS n, count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount)) AS m FROM cast_trips
  UNION ALL
  SELECT 'congestion_surcharge' AS column_name, count(*) AS n, count(*) FILTER (WHERE congestion_surcharge IS NULL OR isnan(congestion_surcharge)) AS m FROM cast_trips
  UNION ALL
  SELECT 'airport_fee' AS column_name, count(*) AS n, count(*) FILTER (WHERE airport_fee IS NULL OR isnan(airport_fee)) AS m FROM cast_trips
  UNION ALL
  SELECT 'store_and_fwd_flag' AS column_name, count(*) AS n, count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS m FROM cast_trips
  UNION ALL
  SELECT '_run_id' AS column_name, count(*) AS n, count(*) FILTER (WHERE _run_id IS NULL) AS m FROM cast_trips
  UNION ALL
  SELECT '_loaded_at' AS column_name, count(*) AS n, count(*) FILTER (WHERE _loaded_at IS NULL) AS m FROM cast_trips
  UNION ALL
  SELECT 'dq_loaded_at' AS column_name, count(*) AS n, count(*) FILTER (WHERE dq_loaded_at IS NULL) AS m FROM cast_trips
)
SELECT column_name, CAST(n AS BIGINT) AS row_count, CAST(m AS BIGINT) AS missing_count,
  CASE WHEN n > 0 THEN round(m / n * 1e6) / 1e6 END AS failure_rate,
  coalesce(m / n <= 1e0 - 1e0, false) AS success
FROM c
