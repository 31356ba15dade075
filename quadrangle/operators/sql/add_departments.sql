WITH r AS (SELECT DISTINCT ON (seq) * FROM request_log WHERE route = 'POST /admin/departments' ORDER BY seq),
p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS obj FROM r),
q AS (SELECT *, CASE WHEN obj THEN body END AS b FROM p),
f AS (SELECT seq, received_at, obj,
    json_type(b, '$.dept_name') AS dept_name_t, json_extract_string(b, '$.dept_name') AS dept_name_s
  FROM q)
SELECT seq,
  CASE WHEN NOT obj THEN 'invalid_value' WHEN (dept_name_t IS NULL OR dept_name_t = 'NULL' OR (dept_name_t = 'BOOLEAN' AND dept_name_s = 'false') OR (dept_name_t = 'VARCHAR' AND dept_name_s = '') OR (dept_name_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(dept_name_s AS DOUBLE) = 0)) THEN 'missing_field'
       WHEN coalesce(length((CASE WHEN dept_name_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN dept_name_s END)) > 100, false) THEN 'invalid_value' ELSE 'ok' END AS outcome,
  (CASE WHEN dept_name_t = 'VARCHAR' THEN dept_name_s END) AS dept_name
FROM f
