-- A safe column name for every lake header entry.
WITH base AS (
  SELECT dataset_name, unnest(generate_series(1, len(header))) AS column_index, unnest(header) AS column_name
  FROM lake_datasets WHERE header IS NOT NULL
),
safe AS (SELECT *, translate(column_name, ' .,()/*-–’''#', '____________') AS s FROM base),
numbered AS (SELECT *, row_number() OVER (PARTITION BY dataset_name, s ORDER BY column_index) AS k FROM safe)
SELECT dataset_name, CAST(column_index AS INTEGER) AS column_index, column_name,
       CASE WHEN k = 1 THEN s ELSE s || '_' || CAST(k AS VARCHAR) END AS safe_name
FROM numbered
