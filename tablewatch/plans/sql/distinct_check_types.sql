-- Distinct non-null check types in code-point order.
SELECT CAST(row_number() OVER (ORDER BY CAST(check_type AS BLOB)) AS INTEGER) AS position, check_type
FROM (SELECT DISTINCT check_type FROM incidents WHERE check_type IS NOT NULL)
