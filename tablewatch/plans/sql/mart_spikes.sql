-- Per mart date and quality signal: its value, its mean over the week before, and whether it jumped.
WITH trips AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
    tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL
      AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL
      AND fare_amount > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime AS clean
  FROM taxi_trips
), mart AS (
  SELECT
    trip_date,
    quantile_cont(fare_amount, 0.95) FILTER (clean) AS p95_fare,
    quantile_cont(trip_distance, 0.95) FILTER (clean) AS p95_distance,
    count(*) FILTER (fare_amount IS NULL) / count(*) AS null_fare_pct,
    count(*) FILTER (trip_distance IS NULL) / count(*) AS null_distance_pct
  FROM trips
  GROUP BY trip_date
  HAVING count(*) FILTER (clean) > 0
), signals AS (
  SELECT trip_date, 'p95_fare' AS signal, p95_fare AS value FROM mart
  UNION ALL SELECT trip_date, 'p95_distance', p95_distance FROM mart
  UNION ALL SELECT trip_date, 'null_fare_pct', null_fare_pct FROM mart
  UNION ALL SELECT trip_date, 'null_distance_pct', null_distance_pct FROM mart
)
SELECT s.trip_date, s.signal, s.value, avg(b.value) AS baseline, s.value > 1.5e0 * avg(b.value) AS is_spike
FROM signals s
LEFT JOIN signals b
  ON b.signal = s.signal AND b.trip_date BETWEEN s.trip_date - 7 AND s.trip_date - 1
GROUP BY s.trip_date, s.signal, s.value
