-- Rows per value of the main request dimensions.
SELECT 'agency' AS dimension, agency AS value, CAST(count(*) AS BIGINT) AS rows FROM service_requests GROUP BY ALL
UNION ALL SELECT 'complaint_type', complaint_type, CAST(count(*) AS BIGINT) FROM service_requests GROUP BY ALL
UNION ALL SELECT 'city', city, CAST(count(*) AS BIGINT) FROM service_requests GROUP BY ALL
UNION ALL SELECT 'status', status, CAST(count(*) AS BIGINT) FROM service_requests GROUP BY ALL
UNION ALL SELECT 'borough', borough, CAST(count(*) AS BIGINT) FROM service_requests GROUP BY ALL
