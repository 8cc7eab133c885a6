-- Cells per borough name or alias in every lake column, with an 'other' bucket.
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
termed AS (
  SELECT dataset_name, column_index,
         CASE WHEN value IS NOT NULL AND lower(regexp_replace(value, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('bronx', 'brooklyn', 'manhattan', 'queens', 'staten island', 'b', 'bx', 'm', 'q', 's')
              THEN lower(regexp_replace(value, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) ELSE 'other' END AS term
  FROM cells
)
SELECT dataset_name, CAST(column_index AS INTEGER) AS column_index, term, CAST(count(*) AS BIGINT) AS cells FROM termed GROUP BY ALL
