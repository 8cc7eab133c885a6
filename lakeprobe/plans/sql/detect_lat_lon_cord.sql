-- Cells per lake column that are coordinate pairs or single coordinates.
WITH cols AS (
  SELECT dataset_name, unnest(generate_series(1, len(header))) AS column_index, unnest(header) AS column_name
  FROM lake_datasets WHERE header IS NOT NULL
),
counts AS (
  SELECT d.dataset_name, count(r.row_no) AS row_count
  FROM lake_datasets d LEFT JOIN lake_rows r USING (dataset_name)
  WHERE d.header IS NOT NULL GROUP BY d.dataset_name
),
cells AS (
  SELECT c.dataset_name, c.column_index, r.cells[c.column_index] AS value
  FROM cols c JOIN lake_rows r USING (dataset_name)
),
parts AS (
  SELECT dataset_name, column_index, string_split(replace(replace(value, '(', ''), ')', ''), ',') AS p FROM cells WHERE value IS NOT NULL
),
texts AS (
  SELECT dataset_name, column_index, len(p) AS n,
         regexp_replace(p[1], '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS a, regexp_replace(p[2], '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS b
  FROM parts
),
numbers AS (
  SELECT dataset_name, column_index, n,
         CASE WHEN regexp_matches(a, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(a AS DOUBLE) END AS a,
         CASE WHEN regexp_matches(b, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(b AS DOUBLE) END AS b
  FROM texts
),
flags AS (
  SELECT dataset_name, column_index,
         coalesce(CASE WHEN n = 1 THEN a BETWEEN -180 AND 180
                       ELSE a IS NOT NULL AND b IS NOT NULL AND (a BETWEEN -90 AND 90 OR b BETWEEN -180 AND 180) END, false) AS ok
  FROM numbers
),
per AS (SELECT dataset_name, column_index, count(*) FILTER (WHERE ok) AS matched FROM flags GROUP BY ALL)
SELECT c.dataset_name, CAST(c.column_index AS INTEGER) AS column_index,
       CAST(coalesce(p.matched, 0) AS BIGINT) AS matched, CAST(n.row_count - coalesce(p.matched, 0) AS BIGINT) AS unmatched
FROM cols c JOIN counts n USING (dataset_name)
LEFT JOIN per p ON p.dataset_name = c.dataset_name AND p.column_index = c.column_index
