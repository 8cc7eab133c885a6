-- Per-column profile of the orders table read as text.
WITH cells AS (
  SELECT 'o_orderkey' AS column_name, 1 AS pos, CAST(o_orderkey AS VARCHAR) AS value FROM orders
  UNION ALL SELECT 'o_custkey', 2, CAST(o_custkey AS VARCHAR) FROM orders
  UNION ALL SELECT 'o_orderstatus', 3, o_orderstatus FROM orders
  UNION ALL SELECT 'o_totalprice', 4, CAST(o_totalprice AS VARCHAR) FROM orders
  UNION ALL SELECT 'o_orderdate', 5, strftime(o_orderdate, '%Y-%m-%d %H:%M:%S') FROM orders
  UNION ALL SELECT 'o_orderpriority', 6, o_orderpriority FROM orders
),
stripped AS (SELECT column_name, value, regexp_replace(value, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM cells WHERE value IS NOT NULL),
parsed AS (SELECT *, COALESCE(
      CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(t, '%Y-%m-%d') END,
      CASE WHEN regexp_matches(t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(t, '%m/%d/%Y') END,
      CASE WHEN regexp_matches(t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)$') THEN try_strptime(t, '%m/%d/%Y %I:%M:%S %p') END,
      CASE WHEN regexp_matches(t, '^(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}$') THEN try_strptime(t, '%B %d, %Y') END,
      CASE WHEN regexp_matches(t, '^(January|February|March|April|May|June|July|August|September|October|November|December)-[0-9]{4}$') THEN try_strptime(t, '%B-%Y') END,
      CASE WHEN regexp_matches(t, '^[0-9]{4} / [0-9]{2}$') THEN try_strptime(t, '%Y / %m') END,
      CASE WHEN regexp_matches(t, '^(Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday), [0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(regexp_extract(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'), '%m/%d/%Y') END
    ) AS ts FROM stripped),
typed AS (
  SELECT column_name, value, t, ts,
    CASE WHEN regexp_matches(t, '^[+-]?[0-9]{1,38}$') THEN 'Integer'
         WHEN regexp_matches(t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'Real'
         WHEN ts IS NOT NULL THEN 'Date/Time'
         ELSE 'Text' END AS cell_type
  FROM parsed
),
keyed AS (
  SELECT column_name, cell_type,
         CASE cell_type WHEN 'Integer' THEN CAST(CAST(t AS DECIMAL(38,0)) AS VARCHAR)
                        WHEN 'Real' THEN CAST(CAST(t AS DOUBLE) + 0.0 AS VARCHAR)
                        WHEN 'Date/Time' THEN CAST(ts AS VARCHAR)
                        ELSE value END AS canon
  FROM typed
),
total AS (SELECT count(*) AS row_count FROM orders),
names AS (SELECT DISTINCT column_name, pos FROM cells),
per AS (
  SELECT n.column_name, n.pos,
         (SELECT count(*) FROM typed x WHERE x.column_name = n.column_name) AS non_empty,
         (SELECT count(DISTINCT (cell_type, canon)) FROM keyed k WHERE k.column_name = n.column_name) AS distinct_values
  FROM names n
),
types AS (
  SELECT column_name,
         list(cell_type ORDER BY CASE cell_type WHEN 'Integer' THEN 0 WHEN 'Real' THEN 1 WHEN 'Text' THEN 2 ELSE 3 END) AS types
  FROM (SELECT DISTINCT column_name, cell_type FROM typed) GROUP BY column_name
)
SELECT p.column_name, CAST(p.non_empty AS BIGINT) AS non_empty_cells, CAST(t.row_count - p.non_empty AS BIGINT) AS empty_cells,
       CAST(p.distinct_values AS BIGINT) AS distinct_values, coalesce(ty.types, []) AS types,
       (t.row_count - p.distinct_values) = min(t.row_count - p.distinct_values) OVER () AS is_key_candidate
FROM per p CROSS JOIN total t LEFT JOIN types ty USING (column_name)
