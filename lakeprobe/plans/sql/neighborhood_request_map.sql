-- Requests, mean days to close and top complaint per neighbourhood, each request at the nearest centre by haversine distance.
WITH latest AS (
  SELECT * FROM service_requests QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY exported_at DESC) = 1
),
placed AS (
  SELECT unique_key, complaint_type, try_cast(trim(latitude) AS DOUBLE) AS lat, try_cast(trim(longitude) AS DOUBLE) AS lon,
         CASE WHEN regexp_matches(split_part(created_date, ' ', 1), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(split_part(created_date, ' ', 1), '%m/%d/%Y') AS DATE) END AS opened,
         CASE WHEN regexp_matches(split_part(closed_date, ' ', 1), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(split_part(closed_date, ' ', 1), '%m/%d/%Y') AS DATE) END AS closed
  FROM latest
  WHERE regexp_matches(trim(latitude), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AND regexp_matches(trim(longitude), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
),
located AS (
  SELECT p.*, (SELECT arg_min(n.feature_id, (asin(sqrt(pow(sin(radians(n.center_lat - p.lat) / 2), 2)
                + cos(radians(p.lat)) * cos(radians(n.center_lat)) * pow(sin(radians(n.center_lon - p.lon) / 2), 2))), n.feature_id)) FROM neighborhoods n) AS feature_id
  FROM placed p WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
),
totals AS (
  SELECT feature_id, count(*) AS requests, avg(CASE WHEN closed >= opened THEN closed - opened END) AS mean_days FROM located GROUP BY feature_id
),
tops AS (
  SELECT feature_id, complaint_type FROM located WHERE complaint_type IS NOT NULL GROUP BY feature_id, complaint_type
  QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY count(*) DESC, complaint_type) = 1
)
SELECT n.feature_id, n.neighborhood, n.borough, CAST(coalesce(t.requests, 0) AS BIGINT) AS requests, t.mean_days, c.complaint_type AS top_complaint
FROM neighborhoods n LEFT JOIN totals t USING (feature_id) LEFT JOIN tops c USING (feature_id)
