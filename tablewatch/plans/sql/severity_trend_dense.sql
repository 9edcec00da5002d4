-- Counts on the grid of the 30 dates to 2024-01-31 and three severities, zero-filled.
WITH loaded AS (
  SELECT incident_id, run_id, check_name, check_type, column_name, failure_rate, root_cause, confidence,
    suggested_fix, severity, needs_human_review, created_at,
    round(failure_rate * 1e2 * 1e2) / 1e2 AS failure_rate_pct
  FROM incidents
)
, filtered AS (
  SELECT * FROM loaded
  WHERE created_at >= TIMESTAMP '2024-01-01 00:00:00' AND created_at < TIMESTAMP '2024-02-01 00:00:00'
    AND severity IN ('critical', 'warning', 'info')
    AND check_type IS NOT NULL
)
, counts AS (
SELECT CAST(created_at AS DATE) AS incident_date, severity, CAST(count(*) AS BIGINT) AS incident_count
FROM filtered WHERE severity IS NOT NULL GROUP BY 1, 2
), grid AS (
  SELECT CAST(d AS DATE) AS incident_date, s AS severity
  FROM range(DATE '2024-01-02', DATE '2024-02-01', INTERVAL 1 DAY) t(d),
       (VALUES ('critical'), ('warning'), ('info')) v(s)
)
SELECT g.incident_date, g.severity, CAST(coalesce(c.incident_count, 0) AS BIGINT) AS incident_count
FROM grid g LEFT JOIN counts c ON g.incident_date = c.incident_date AND g.severity = c.severity
