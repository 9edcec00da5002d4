-- Per load run: rows picked up two or more days before the load date, their share, and the mart dates they reopen.
WITH marked AS (
  SELECT _run_id, _loaded_at, CAST(tpep_pickup_datetime AS DATE) AS d,
    tpep_pickup_datetime IS NOT NULL
      AND date_diff('day', CAST(tpep_pickup_datetime AS DATE), CAST(_loaded_at AS DATE)) >= 2 AS late
  FROM taxi_trips
)
SELECT _run_id AS run_id, max(_loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS "rows",
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
  round(count(*) FILTER (WHERE late) / count(*) * 1e6) / 1e6 AS late_share,
  CAST(count(DISTINCT CASE WHEN late THEN d END) AS BIGINT) AS reopened_dates,
  min(CASE WHEN late THEN d END) AS earliest_late_date
FROM marked GROUP BY _run_id
