WITH r AS (SELECT DISTINCT ON (seq) * FROM request_log ORDER BY seq),
p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS is_obj FROM r)
SELECT seq, received_at, route, path_id, body IS NULL OR is_obj AS body_ok,
  CAST(CASE WHEN is_obj THEN len(json_keys(CASE WHEN is_obj THEN body END)) END AS INTEGER) AS field_count,
  CAST(CASE WHEN is_obj AND route = 'POST /faculty/attendance' THEN
         CASE WHEN json_type(body, '$.attendance') = 'ARRAY' THEN json_array_length(body, '$.attendance') END END AS INTEGER) AS marks
FROM p
