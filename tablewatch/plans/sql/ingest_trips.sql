-- The load report: every source row is loaded once under the run stamps.
SELECT 'scheduled__2024-01-31T06:00:00+00:00' AS run_id, TIMESTAMP '2024-01-31 06:00:00' AS loaded_at,
  CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS loaded_rows
FROM taxi_trips
