-- The manifest parsed into (file, column) requests.
WITH inner_text AS (
  SELECT position, regexp_replace(regexp_replace(regexp_replace(regexp_replace(entry, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^' || chr(39), ''), chr(39) || '$', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS e FROM column_manifest
),
pieces AS (SELECT position, string_split(e, '.') AS p FROM inner_text)
SELECT position, p[1] || '.tsv.gz' AS dataset_name, CASE WHEN len(p) >= 2 THEN p[2] END AS column_name, len(p) < 2 AS malformed
FROM pieces
