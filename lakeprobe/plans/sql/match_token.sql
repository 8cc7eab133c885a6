-- Request street names holding a street word as a token.
WITH streets AS (SELECT street_name, count(*) AS rows FROM service_requests WHERE street_name IS NOT NULL GROUP BY street_name),
terms AS (SELECT DISTINCT lower(regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS term FROM word_lists WHERE list_name = 'street_words'),
hits AS (
  SELECT DISTINCT s.street_name FROM (SELECT street_name, unnest(string_split(lower(street_name), ' ')) AS tok FROM streets) s
  JOIN terms t ON t.term = s.tok
)
SELECT s.street_name, s.street_name IN (SELECT street_name FROM hits) AS matched, CAST(s.rows AS BIGINT) AS rows
FROM streets s
