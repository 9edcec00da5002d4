-- Every stored incident with its rate as a percentage, placed newest first.
WITH loaded AS (
  SELECT incident_id, run_id, check_name, check_type, column_name, failure_rate, root_cause, confidence,
    suggested_fix, severity, needs_human_review, created_at,
    round(failure_rate * 1e2 * 1e2) / 1e2 AS failure_rate_pct
  FROM incidents
)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, incident_id ASC NULLS LAST) AS INTEGER) AS position, *
FROM loaded
