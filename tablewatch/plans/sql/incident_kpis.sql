-- Headline figures of the filtered incidents.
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
, s AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE severity = 'critical') AS crit,
    avg(CASE confidence WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1 END) AS score,
    max(created_at) AS last
  FROM filtered
)
SELECT CAST(n AS BIGINT) AS total_incidents, CAST(crit AS BIGINT) AS critical_count,
  CASE WHEN n = 0 THEN 'N/A' WHEN score >= 2.5 THEN 'high' WHEN score >= 1.5 THEN 'medium' ELSE 'low' END AS avg_confidence,
  coalesce(strftime(last, '%Y-%m-%d %H:%M') || ' UTC', 'No runs yet') AS last_run
FROM s
