-- Raw rows and null fares and distances per pickup date, null date included.
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
  CAST(count(*) AS BIGINT) AS raw_total,
  CAST(count(*) FILTER (WHERE fare_amount IS NULL) AS BIGINT) AS null_fare_count,
  CAST(count(*) FILTER (WHERE trip_distance IS NULL) AS BIGINT) AS null_distance_count
FROM taxi_trips GROUP BY 1
