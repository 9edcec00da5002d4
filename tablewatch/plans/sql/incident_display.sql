-- Display columns of the filtered incidents.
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
SELECT strftime(created_at, '%Y-%m-%d %H:%M') AS time, severity, check_type, check_name, column_name,
  CASE WHEN failure_rate_pct IS NULL THEN NULL
       WHEN isnan(failure_rate_pct) THEN 'NaN%'
       ELSE CAST(failure_rate_pct AS VARCHAR) || '%' END AS failure_pct,
  confidence,
  CASE WHEN needs_human_review THEN 'Yes' WHEN NOT needs_human_review THEN 'No' END AS needs_review
FROM filtered
