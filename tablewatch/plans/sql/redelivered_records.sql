-- Per load run: rows, rows re-delivering a trip an earlier load brought, exact repeated rows, re-delivered share.
WITH marked AS (
  SELECT _run_id, _loaded_at, _loaded_at > min(_loaded_at) OVER (PARTITION BY trip_id) AS again FROM taxi_trips
), per_run AS (
  SELECT _run_id, count(*) AS n, count(*) FILTER (WHERE again) AS again_n, max(_loaded_at) AS loaded_at
  FROM marked GROUP BY _run_id
), grouped AS (
  SELECT COLUMNS(*), count(*) AS c FROM taxi_trips GROUP BY ALL
), copies AS (
  SELECT _run_id, sum(c - 1) AS extra FROM grouped GROUP BY _run_id
)
SELECT p._run_id AS run_id, p.loaded_at, CAST(p.n AS BIGINT) AS "rows", CAST(p.again_n AS BIGINT) AS redelivered_rows,
  CAST(coalesce(c.extra, 0) AS BIGINT) AS exact_copy_rows,
  round(p.again_n / p.n * 1e6) / 1e6 AS redelivered_share
FROM per_run p LEFT JOIN copies c ON p._run_id = c._run_id
