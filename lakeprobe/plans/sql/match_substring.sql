-- Request addresses containing a neighbourhood name, with the longest such name.
WITH addresses AS (SELECT incident_address, count(*) AS rows FROM service_requests WHERE incident_address IS NOT NULL GROUP BY incident_address),
terms AS (SELECT DISTINCT lower(neighborhood) AS term FROM neighborhoods WHERE neighborhood IS NOT NULL AND neighborhood <> ''),
hits AS (
  SELECT a.incident_address, t.term,
         row_number() OVER (PARTITION BY a.incident_address ORDER BY length(t.term) DESC, t.term ASC) AS rn
  FROM addresses a JOIN terms t ON contains(lower(a.incident_address), t.term)
)
SELECT a.incident_address, h.term IS NOT NULL AS matched, h.term, CAST(a.rows AS BIGINT) AS rows
FROM addresses a LEFT JOIN (SELECT * FROM hits WHERE rn = 1) h USING (incident_address)
