-- One current row per request: the row of its latest export.
WITH ranked AS (
  SELECT unique_key, created_date, closed_date, agency, complaint_type, borough, status, incident_zip, latitude, longitude, exported_at,
         row_number() OVER (PARTITION BY unique_key ORDER BY exported_at DESC) AS rn
  FROM service_requests
)
SELECT unique_key, created_date, closed_date, agency, complaint_type, borough, status, incident_zip, latitude, longitude, exported_at
FROM ranked WHERE rn = 1
