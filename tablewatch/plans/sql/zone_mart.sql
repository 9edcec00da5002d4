-- The daily mart's measures per pickup date and pickup zone, unrounded.
WITH trips AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
    tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL
      AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL
      AND fare_amount > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime AS clean
  FROM taxi_trips
)
SELECT
  trip_date,
  PULocationID AS pickup_location_id,
  count(*) FILTER (clean) AS total_trips,
  avg(fare_amount) FILTER (clean) AS avg_fare,
  quantile_cont(fare_amount, 0.95) FILTER (clean) AS p95_fare,
  avg(trip_distance) FILTER (clean) AS avg_distance,
  quantile_cont(trip_distance, 0.95) FILTER (clean) AS p95_distance,
  avg(CAST(passenger_count AS INTEGER)) FILTER (clean) AS avg_passengers,
  sum(total_amount) FILTER (clean) AS total_revenue,
  avg(total_amount) FILTER (clean) AS avg_total_amount,
  avg(CASE WHEN tip_amount > 0 THEN 1.0e0 ELSE 0.0e0 END) FILTER (clean) AS tip_rate,
  count(*) FILTER (fare_amount IS NULL) / count(*) AS null_fare_pct,
  count(*) FILTER (trip_distance IS NULL) / count(*) AS null_distance_pct,
  TIMESTAMP '2024-01-31 06:00:00' AS updated_at
FROM trips
GROUP BY trip_date, PULocationID
HAVING count(*) FILTER (clean) > 0
