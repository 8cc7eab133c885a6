-- Sets of two or three cell types held together by at least a tenth of all archived columns.
WITH parsed AS (
  SELECT report_path, body::JSON AS j FROM profile_reports WHERE json_valid(body)
),
cols AS (
  SELECT report_path, unnest(generate_series(1, CAST(json_array_length(j->'columns') AS INTEGER))) AS column_pos, j
  FROM parsed WHERE json_type(j->'columns') = 'ARRAY'
),
col AS (SELECT report_path, column_pos, j->'columns'->(column_pos - 1) AS c FROM cols),
types AS (
  SELECT report_path, column_pos, unnest(generate_series(1, CAST(coalesce(json_array_length(c->'dataTypes'), 0) AS INTEGER))) AS k, c
  FROM col
),
entries AS (
  SELECT report_path, column_pos, c->'dataTypes'->(k - 1)->>'type' AS cell_type,
         CAST(c->'dataTypes'->(k - 1)->>'count' AS BIGINT) AS type_count
  FROM types
),
baskets AS (SELECT report_path, column_pos FROM col),
items AS (SELECT DISTINCT report_path, column_pos, cell_type FROM entries WHERE cell_type IS NOT NULL),
pairs AS (
  SELECT a.report_path, a.column_pos, [a.cell_type, b.cell_type] AS items
  FROM items a JOIN items b ON a.report_path = b.report_path AND a.column_pos = b.column_pos AND a.cell_type < b.cell_type
),
triples AS (
  SELECT a.report_path, a.column_pos, [a.cell_type, b.cell_type, c.cell_type] AS items
  FROM items a
  JOIN items b ON a.report_path = b.report_path AND a.column_pos = b.column_pos AND a.cell_type < b.cell_type
  JOIN items c ON a.report_path = c.report_path AND a.column_pos = c.column_pos AND b.cell_type < c.cell_type
),
counted AS (SELECT items, count(*) AS baskets FROM (SELECT items FROM pairs UNION ALL SELECT items FROM triples) GROUP BY items),
total AS (SELECT count(*) AS n FROM baskets)
SELECT items, CAST(baskets AS BIGINT) AS baskets, baskets / n AS support FROM counted, total WHERE baskets / n >= 0.1
