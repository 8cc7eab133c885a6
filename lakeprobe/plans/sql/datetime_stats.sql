-- Count, earliest and latest Date/Time cell of every lake column.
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
stripped AS (
  SELECT dataset_name, column_index, value, regexp_replace(value, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM cells WHERE value IS NOT NULL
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
)
SELECT dataset_name, CAST(column_index AS INTEGER) AS column_index, CAST(count(*) AS BIGINT) AS count,
       min(ts) AS min_value, max(ts) AS max_value
FROM typed WHERE cell_type = 'Date/Time' GROUP BY ALL
