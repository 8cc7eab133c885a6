-- Rows closed on or after the day they were opened.
WITH d AS (SELECT unique_key, exported_at, CASE WHEN regexp_matches(split_part(created_date, ' ', 1), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(split_part(created_date, ' ', 1), '%m/%d/%Y') AS DATE) END AS created_day, CASE WHEN regexp_matches(split_part(closed_date, ' ', 1), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(split_part(closed_date, ' ', 1), '%m/%d/%Y') AS DATE) END AS closed_day FROM service_requests)
SELECT * FROM d WHERE created_day IS NOT NULL AND closed_day IS NOT NULL AND closed_day >= created_day
