-- Request city values that are cities of the home state.
WITH cities AS (SELECT city, count(*) AS rows FROM service_requests WHERE city IS NOT NULL GROUP BY city),
terms AS (SELECT DISTINCT lower(regexp_replace(city, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS term FROM gazetteer WHERE state_short = 'NY')
SELECT c.city, lower(regexp_replace(c.city, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN (SELECT term FROM terms) AS matched, CAST(c.rows AS BIGINT) AS rows FROM cities c
