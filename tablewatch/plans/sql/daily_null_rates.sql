-- Null fare and distance fractions per non-null pickup date, to 4 places.
WITH c AS (
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
  CAST(count(*) AS BIGINT) AS raw_total,
  CAST(count(*) FILTER (WHERE fare_amount IS NULL) AS BIGINT) AS null_fare_count,
  CAST(count(*) FILTER (WHERE trip_distance IS NULL) AS BIGINT) AS null_distance_count
FROM taxi_trips GROUP BY 1
)
SELECT trip_date, round(null_fare_count / raw_total * 1e4) / 1e4 AS null_fare_pct,
  round(null_distance_count / raw_total * 1e4) / 1e4 AS null_distance_pct
FROM c WHERE trip_date IS NOT NULL
