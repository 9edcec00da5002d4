-- Unbroken series of dates with an incident of one check and column.
WITH days AS (
  SELECT DISTINCT check_name, column_name, CAST(created_at AS DATE) AS day FROM incidents
), starts AS (
  SELECT d.*, row_number() OVER (PARTITION BY check_name, column_name ORDER BY day) AS n
  FROM days d
  WHERE NOT EXISTS (
    SELECT 1 FROM days b
    WHERE b.check_name = d.check_name AND b.column_name IS NOT DISTINCT FROM d.column_name AND b.day = d.day - 1
  )
), series AS (
  SELECT check_name, column_name, day AS first_date,
    lead(day) OVER (PARTITION BY check_name, column_name ORDER BY day) AS next_first
  FROM starts
)
SELECT
  s.check_name, s.column_name, s.first_date,
  max(CAST(i.created_at AS DATE)) AS last_date,
  CAST(count(DISTINCT CAST(i.created_at AS DATE)) AS INTEGER) AS days,
  count(DISTINCT i.incident_id) AS incident_count,
  max(i.failure_rate) FILTER (NOT isnan(i.failure_rate)) AS peak_failure_rate
FROM series s
JOIN incidents i
  ON i.check_name = s.check_name AND i.column_name IS NOT DISTINCT FROM s.column_name
  AND CAST(i.created_at AS DATE) >= s.first_date
  AND (s.next_first IS NULL OR CAST(i.created_at AS DATE) < s.next_first)
GROUP BY ALL
