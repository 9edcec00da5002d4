-- Mean failure rate per column, check and created date over the eight dates to 2024-01-31.
SELECT column_name, check_name, CAST(created_at AS DATE) AS trend_date,
  round(avg(CASE WHEN NOT isnan(failure_rate) THEN failure_rate END) * 1e6) / 1e6 AS avg_failure_rate
FROM incidents
WHERE column_name IS NOT NULL
  AND created_at >= TIMESTAMP '2024-01-24 00:00:00' AND created_at < TIMESTAMP '2024-02-01 00:00:00'
GROUP BY 1, 2, 3
