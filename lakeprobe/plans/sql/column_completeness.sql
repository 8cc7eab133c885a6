-- Empty and non-empty cell counts of every lake column.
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
filled AS (SELECT dataset_name, column_index, count(value) AS non_empty FROM cells GROUP BY ALL)
SELECT c.dataset_name, CAST(c.column_index AS INTEGER) AS column_index, c.column_name,
       CAST(coalesce(f.non_empty, 0) AS BIGINT) AS non_empty_cells,
       CAST(n.row_count - coalesce(f.non_empty, 0) AS BIGINT) AS empty_cells
FROM cols c JOIN counts n USING (dataset_name)
LEFT JOIN filled f ON f.dataset_name = c.dataset_name AND f.column_index = c.column_index
