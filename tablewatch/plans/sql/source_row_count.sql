-- Rows of the trip source.
SELECT CAST(count(*) AS BIGINT) AS source_rows FROM taxi_trips
