-- Cells per lake column that look like street addresses.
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
vals AS (SELECT dataset_name, column_index, value AS v FROM cells WHERE value IS NOT NULL),
flags AS (SELECT dataset_name, column_index, coalesce(NOT regexp_matches(replace(replace(lower(regexp_replace(v, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), ' ', ''), ',', ''), '^[+-]?[0-9]+$') AND regexp_matches(replace(replace(lower(regexp_replace(v, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), ' ', ''), ',', ''), '^[0-9][\pL\p{Nd}_]'), false) AS ok FROM vals),

per AS (SELECT dataset_name, column_index, count(*) FILTER (WHERE ok) AS matched FROM flags GROUP BY ALL)
SELECT c.dataset_name, CAST(c.column_index AS INTEGER) AS column_index,
       CAST(coalesce(p.matched, 0) AS BIGINT) AS matched, CAST(n.row_count - coalesce(p.matched, 0) AS BIGINT) AS unmatched
FROM cols c JOIN counts n USING (dataset_name)
LEFT JOIN per p ON p.dataset_name = c.dataset_name AND p.column_index = c.column_index
