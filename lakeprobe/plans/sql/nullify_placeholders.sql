-- Rows per raw borough beside the borough with the placeholder removed.
SELECT borough, CASE WHEN borough = 'Unspecified' THEN NULL ELSE borough END AS clean_borough, CAST(count(*) AS BIGINT) AS rows
FROM service_requests GROUP BY borough
