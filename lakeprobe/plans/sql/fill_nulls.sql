-- The export with NULL strings replaced by the marker 'null'.
SELECT unique_key, coalesce(created_date, 'null') AS created_date, coalesce(closed_date, 'null') AS closed_date,
       coalesce(agency, 'null') AS agency, coalesce(agency_name, 'null') AS agency_name,
       coalesce(complaint_type, 'null') AS complaint_type, coalesce(descriptor, 'null') AS descriptor,
       coalesce(location_type, 'null') AS location_type, coalesce(incident_zip, 'null') AS incident_zip,
       coalesce(incident_address, 'null') AS incident_address, coalesce(street_name, 'null') AS street_name,
       coalesce(city, 'null') AS city, coalesce(borough, 'null') AS borough, coalesce(status, 'null') AS status,
       coalesce(resolution_description, 'null') AS resolution_description, coalesce(latitude, 'null') AS latitude,
       coalesce(longitude, 'null') AS longitude, exported_at
FROM service_requests
