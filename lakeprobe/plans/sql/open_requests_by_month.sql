-- Backlog per agency and month, from the latest export of each request.
WITH latest AS (
  SELECT agency, created_date, closed_date FROM service_requests
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY exported_at DESC) = 1
),
days AS (
  SELECT agency, closed_date,
         CASE WHEN regexp_matches(split_part(created_date, ' ', 1), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(split_part(created_date, ' ', 1), '%m/%d/%Y') AS DATE) END AS opened,
         CASE WHEN regexp_matches(split_part(closed_date, ' ', 1), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(split_part(closed_date, ' ', 1), '%m/%d/%Y') AS DATE) END AS closed
  FROM latest
),
valid AS (SELECT * FROM days WHERE opened IS NOT NULL AND (closed_date IS NULL OR closed >= opened)),
changes AS (
  SELECT agency, CAST(date_trunc('month', opened) AS DATE) AS month, 1 AS o, 0 AS c FROM valid
  UNION ALL SELECT agency, CAST(date_trunc('month', closed) AS DATE), 0, 1 FROM valid WHERE closed IS NOT NULL
),
months AS (SELECT agency, month, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed FROM changes GROUP BY agency, month)
SELECT agency, month, opened, closed, CAST(sum(opened - closed) OVER (PARTITION BY agency ORDER BY month) AS BIGINT) AS still_open FROM months
