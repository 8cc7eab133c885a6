-- Distinct values of every lake column with whether the website rule accepts them.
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
)
SELECT dataset_name, CAST(column_index AS INTEGER) AS column_index, value,
       len(list_intersect(regexp_split_to_array(value, '[./]'), ['com', 'edu', 'gov', 'http', 'https', 'info', 'net', 'org', 'www'])) > 0 AS accepted,
       CAST(count(*) AS BIGINT) AS occurrences
FROM cells WHERE value IS NOT NULL GROUP BY ALL
