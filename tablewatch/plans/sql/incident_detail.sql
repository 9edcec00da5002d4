-- The most recent incident (smallest id on a tie) with its selection label.
WITH loaded AS (
  SELECT incident_id, run_id, check_name, check_type, column_name, failure_rate, root_cause, confidence,
    suggested_fix, severity, needs_human_review, created_at,
    round(failure_rate * 1e2 * 1e2) / 1e2 AS failure_rate_pct
  FROM incidents
)
, chosen AS (
  SELECT incident_id FROM loaded ORDER BY created_at DESC NULLS LAST, incident_id ASC NULLS LAST LIMIT 1
)
SELECT coalesce(strftime(created_at, '%Y-%m-%d %H:%M'), '') || '  |  ' || coalesce(upper(severity), '') || '  |  '
    || coalesce(check_name, '') || '  |  ' || coalesce('col: ' || column_name, '') AS label, l.*
FROM loaded l WHERE l.incident_id IN (SELECT incident_id FROM chosen)
