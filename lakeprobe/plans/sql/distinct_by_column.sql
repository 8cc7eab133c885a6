-- Per report and column name, the distinct count of its first entry.
WITH parsed AS (
  SELECT report_path, body::JSON AS j FROM profile_reports WHERE json_valid(body)
),
cols AS (
  SELECT report_path, unnest(generate_series(1, CAST(json_array_length(j->'columns') AS INTEGER))) AS column_pos, j
  FROM parsed WHERE json_type(j->'columns') = 'ARRAY'
),
col AS (SELECT report_path, column_pos, j->'columns'->(column_pos - 1) AS c FROM cols),
types AS (
  SELECT report_path, column_pos, unnest(generate_series(1, CAST(coalesce(json_array_length(c->'dataTypes'), 0) AS INTEGER))) AS k, c
  FROM col
),
entries AS (
  SELECT report_path, column_pos, c->'dataTypes'->(k - 1)->>'type' AS cell_type,
         CAST(c->'dataTypes'->(k - 1)->>'count' AS BIGINT) AS type_count
  FROM types
),
named AS (SELECT report_path, column_pos, c->>'column_name' AS column_name, CAST(c->>'number_distinct_values' AS BIGINT) AS v FROM col)
SELECT report_path, column_name, arg_min(v, column_pos) AS distinct_values FROM named GROUP BY ALL
