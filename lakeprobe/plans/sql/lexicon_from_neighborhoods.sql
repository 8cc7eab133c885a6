-- Distinct lower-cased neighbourhood names.
SELECT DISTINCT lower(neighborhood) AS term FROM neighborhoods WHERE neighborhood IS NOT NULL
