-- Short and long rows, repeated and empty header names, unreadable files.
WITH per_row AS (
  SELECT r.dataset_name, len(r.cells) AS ncells, len(d.header) AS width
  FROM lake_rows r JOIN lake_datasets d USING (dataset_name) WHERE d.header IS NOT NULL
),
checks AS (
  SELECT dataset_name, count(*) AS rows, count(*) FILTER (WHERE ncells < width) AS short_rows,
         count(*) FILTER (WHERE ncells > width) AS long_rows
  FROM per_row GROUP BY dataset_name
),
names AS (
  SELECT dataset_name,
         len(list_filter(generate_series(1, len(header)), lambda i: list_position(header[1:i-1], header[i]) IS NOT NULL)) AS duplicate_names,
         len(list_filter(header, lambda h: regexp_replace(h, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '')) AS empty_names
  FROM lake_datasets WHERE header IS NOT NULL
)
SELECT d.dataset_name, d.header IS NOT NULL AS readable,
       CASE WHEN d.header IS NOT NULL THEN CAST(coalesce(c.rows, 0) AS BIGINT) END AS rows,
       CASE WHEN d.header IS NOT NULL THEN CAST(coalesce(c.short_rows, 0) AS BIGINT) END AS short_rows,
       CASE WHEN d.header IS NOT NULL THEN CAST(coalesce(c.long_rows, 0) AS BIGINT) END AS long_rows,
       CAST(n.duplicate_names AS INTEGER) AS duplicate_names,
       CAST(n.empty_names AS INTEGER) AS empty_names
FROM lake_datasets d LEFT JOIN checks c USING (dataset_name) LEFT JOIN names n USING (dataset_name)
