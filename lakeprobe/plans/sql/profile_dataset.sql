-- Full profile of the lake file with the most rows, one row per column.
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
chosen AS (SELECT dataset_name FROM counts ORDER BY row_count DESC, dataset_name LIMIT 1),
chosen_cells AS (SELECT c.* FROM cells c JOIN chosen USING (dataset_name)),
stripped AS (
  SELECT dataset_name, column_index, value, regexp_replace(value, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM chosen_cells WHERE value IS NOT NULL
),
parsed AS (SELECT *, COALESCE(
      CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(t, '%Y-%m-%d') END,
      CASE WHEN regexp_matches(t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(t, '%m/%d/%Y') END,
      CASE WHEN regexp_matches(t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)$') THEN try_strptime(t, '%m/%d/%Y %I:%M:%S %p') END,
      CASE WHEN regexp_matches(t, '^(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}$') THEN try_strptime(t, '%B %d, %Y') END,
      CASE WHEN regexp_matches(t, '^(January|February|March|April|May|June|July|August|September|October|November|December)-[0-9]{4}$') THEN try_strptime(t, '%B-%Y') END,
      CASE WHEN regexp_matches(t, '^[0-9]{4} / [0-9]{2}$') THEN try_strptime(t, '%Y / %m') END,
      CASE WHEN regexp_matches(t, '^(Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday), [0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(regexp_extract(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'), '%m/%d/%Y') END
    ) AS ts FROM stripped),
typed AS (
  SELECT dataset_name, column_index, value, t,
    CASE WHEN regexp_matches(t, '^[+-]?[0-9]{1,38}$') THEN 'Integer'
         WHEN regexp_matches(t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'Real'
         WHEN ts IS NOT NULL THEN 'Date/Time'
         ELSE 'Text' END AS cell_type,
    ts
  FROM parsed
),
keyed AS (
  SELECT column_index, cell_type,
         CASE cell_type WHEN 'Integer' THEN CAST(CAST(t AS DECIMAL(38,0)) AS VARCHAR)
                        WHEN 'Real' THEN CAST(CAST(t AS DOUBLE) + 0.0 AS VARCHAR)
                        WHEN 'Date/Time' THEN CAST(ts AS VARCHAR)
                        ELSE value END AS canon
  FROM typed
),
dist AS (SELECT column_index, count(DISTINCT (cell_type, canon)) AS d FROM keyed GROUP BY column_index),
filled AS (SELECT column_index, count(*) AS non_empty FROM typed GROUP BY column_index),
freq AS (
  SELECT column_index, list(value ORDER BY rk) AS frequent_values FROM (
    SELECT column_index, value, row_number() OVER (PARTITION BY column_index ORDER BY count(*) DESC, value ASC) AS rk
    FROM typed GROUP BY column_index, value
  ) WHERE rk <= 5 GROUP BY column_index
),
types AS (
  SELECT column_index,
         list(struct_pack(cell_type := cell_type, cells := CAST(n AS BIGINT))
              ORDER BY CASE cell_type WHEN 'Integer' THEN 0 WHEN 'Real' THEN 1 WHEN 'Text' THEN 2 ELSE 3 END) AS type_counts
  FROM (SELECT column_index, cell_type, count(*) AS n FROM typed GROUP BY ALL) GROUP BY column_index
),
per AS (
  SELECT c.column_index, c.column_name, n.row_count, coalesce(f.non_empty, 0) AS non_empty, coalesce(d.d, 0) AS distinct_values,
         coalesce(q.frequent_values, []) AS frequent_values, coalesce(t.type_counts, []) AS type_counts
  FROM cols c JOIN chosen USING (dataset_name) JOIN counts n USING (dataset_name)
  LEFT JOIN filled f ON f.column_index = c.column_index
  LEFT JOIN dist d ON d.column_index = c.column_index
  LEFT JOIN freq q ON q.column_index = c.column_index
  LEFT JOIN types t ON t.column_index = c.column_index
)
SELECT CAST(column_index AS INTEGER) AS column_index, column_name, CAST(non_empty AS BIGINT) AS non_empty_cells,
       CAST(row_count - non_empty AS BIGINT) AS empty_cells, CAST(distinct_values AS BIGINT) AS distinct_values,
       frequent_values, type_counts,
       (row_count - distinct_values) = min(row_count - distinct_values) OVER () AS is_key_candidate
FROM per
