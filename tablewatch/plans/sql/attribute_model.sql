-- For each incident column, the model whose text names it most often.
WITH cols AS (
  SELECT DISTINCT column_name FROM incidents WHERE column_name IS NOT NULL
), scores AS (
  SELECT c.column_name, m.model_name,
    CAST((length(lower(m.definition)) - length(replace(lower(m.definition), lower(c.column_name), ''))) / length(c.column_name) AS BIGINT) AS occurrences
  FROM cols c, model_definitions m
), best AS (
  SELECT column_name, model_name, occurrences,
    row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, model_name) AS r
  FROM scores WHERE occurrences > 0
), chosen AS (
  SELECT c.column_name, coalesce(b.model_name, 'stg_trips') AS model_name, CAST(coalesce(b.occurrences, 0) AS BIGINT) AS occurrences
  FROM cols c LEFT JOIN best b ON c.column_name = b.column_name AND b.r = 1
)
SELECT ch.column_name, ch.model_name, ch.occurrences, coalesce(m.definition, 'Model SQL not found.') AS model_sql
FROM chosen ch LEFT JOIN model_definitions m ON ch.model_name = m.model_name
