-- Values filling at least 1% of their column's non-empty cells, with exact counts.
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
counted AS (SELECT dataset_name, column_index, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL),
totals AS (SELECT dataset_name, column_index, sum(n) AS total FROM counted GROUP BY ALL)
SELECT c.dataset_name, CAST(c.column_index AS INTEGER) AS column_index, c.value, CAST(c.n AS BIGINT) AS est_occurrences
FROM counted c JOIN totals t USING (dataset_name, column_index) WHERE c.n >= 0.01 * t.total
