-- The daily trip mart: one row per pickup date with a staged trip, rounded.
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
, vals AS (
  SELECT CAST(pickup_datetime AS DATE) AS d, 'fare' AS m, fare_amount AS v FROM stg WHERE fare_amount IS NOT NULL
  UNION ALL
  SELECT CAST(pickup_datetime AS DATE), 'distance', trip_distance FROM stg WHERE trip_distance IS NOT NULL
), ranked AS (
  SELECT d, m, v, row_number() OVER (PARTITION BY d, m ORDER BY v) - 1 AS r, count(*) OVER (PARTITION BY d, m) AS k
  FROM vals
), picked AS (
  SELECT d, m, 0.95e0 * (k - 1) AS p,
    max(CASE WHEN r = floor(0.95e0 * (k - 1)) THEN v END) AS lo,
    max(CASE WHEN r = ceil(0.95e0 * (k - 1)) THEN v END) AS hi
  FROM ranked GROUP BY d, m, k
), p95 AS (
  SELECT d AS trip_date,
    max(CASE WHEN m = 'fare' THEN lo + (p - floor(p)) * (hi - lo) END) AS p95_fare,
    max(CASE WHEN m = 'distance' THEN lo + (p - floor(p)) * (hi - lo) END) AS p95_distance
  FROM picked GROUP BY d
)
, daily AS (
SELECT CAST(pickup_datetime AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS total_trips,
  avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance, avg(passenger_count) AS avg_passengers,
  avg(total_amount) AS avg_total_amount, sum(total_amount) AS total_revenue
,
  avg(CASE WHEN tip_amount > 0 THEN 1e0 ELSE 0e0 END) AS tip_rate
FROM stg GROUP BY 1
), raw_counts AS (
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
  CAST(count(*) AS BIGINT) AS raw_total,
  CAST(count(*) FILTER (WHERE fare_amount IS NULL) AS BIGINT) AS null_fare_count,
  CAST(count(*) FILTER (WHERE trip_distance IS NULL) AS BIGINT) AS null_distance_count
FROM taxi_trips GROUP BY 1
)
SELECT d.trip_date, d.total_trips,
  round(d.avg_fare * 1e2) / 1e2 AS avg_fare,
  round(p.p95_fare * 1e2) / 1e2 AS p95_fare,
  round(d.avg_distance * 1e2) / 1e2 AS avg_distance,
  round(p.p95_distance * 1e2) / 1e2 AS p95_distance,
  round(d.avg_passengers * 1e2) / 1e2 AS avg_passengers,
  round(d.total_revenue * 1e2) / 1e2 AS total_revenue,
  round(d.avg_total_amount * 1e2) / 1e2 AS avg_total_amount,
  round(d.tip_rate * 1e4) / 1e4 AS tip_rate,
  round(r.null_fare_count / r.raw_total * 1e4) / 1e4 AS null_fare_pct,
  round(r.null_distance_count / r.raw_total * 1e4) / 1e4 AS null_distance_pct,
  TIMESTAMP '2024-01-31 06:00:00' AS updated_at
FROM daily d LEFT JOIN p95 p ON d.trip_date = p.trip_date LEFT JOIN raw_counts r ON d.trip_date = r.trip_date
ORDER BY d.trip_date
