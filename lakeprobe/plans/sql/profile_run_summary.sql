-- Rows, column entries and elapsed seconds of each parsed archived report.
WITH parsed AS (SELECT report_path, body::JSON AS j FROM profile_reports WHERE json_valid(body)),
fields AS (
  SELECT report_path, j->>'dataset_name' AS dataset_name, CAST(j->>'row_count' AS BIGINT) AS row_count,
         CASE WHEN json_type(j->'columns') = 'ARRAY' THEN CAST(json_array_length(j->'columns') AS INTEGER) ELSE 0 END AS columns,
         j->>'start time' AS s, coalesce(j->>'end time', j->>'end_time') AS e
  FROM parsed
),
times AS (
  SELECT *,
         CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN CAST(s AS TIMESTAMP) END AS st,
         CASE WHEN regexp_matches(e, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN CAST(e AS TIMESTAMP) END AS et
  FROM fields
)
SELECT report_path, dataset_name, row_count, columns,
       CAST(epoch_us(et) - epoch_us(st) AS DOUBLE) / 1e6 AS elapsed_seconds
FROM times
