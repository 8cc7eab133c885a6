-- Rows per opening month and season.
WITH m AS (SELECT CASE WHEN regexp_matches(regexp_replace(split_part(created_date, '/', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]{1,9}$') THEN CAST(regexp_replace(split_part(created_date, '/', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS INTEGER) END AS created_month FROM service_requests)
SELECT created_month, CASE WHEN created_month IN (12, 1, 2) THEN 'winter' WHEN created_month IN (3, 4, 5) THEN 'spring' WHEN created_month IN (6, 7, 8) THEN 'summer' WHEN created_month IN (9, 10, 11) THEN 'fall' END AS season, CAST(count(*) AS BIGINT) AS rows FROM m GROUP BY created_month
