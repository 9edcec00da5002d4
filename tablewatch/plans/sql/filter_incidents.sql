-- Incidents of the 30 days to 2024-01-31 with a known severity and a check type.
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
SELECT * FROM filtered
