WITH r AS (
  SELECT DISTINCT ON (seq) seq, body FROM request_log WHERE route = 'POST /notifications/mark-read' ORDER BY seq),
o AS (SELECT seq, body FROM r WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
f AS (
  SELECT seq,
    json_type(body, '$.role') AS role_t, json_extract_string(body, '$.role') AS role_s,
    json_type(body, '$.userId') AS uid_t, json_extract_string(body, '$.userId') AS uid_s,
    json_type(body, '$.deptId') AS dept_t, json_extract_string(body, '$.deptId') AS dept_s
  FROM o)
SELECT seq,
  CASE WHEN role_t IS NULL OR role_t = 'NULL' OR role_s = '' THEN NULL ELSE role_s END AS role,
  CASE WHEN uid_t IS NULL OR uid_t = 'NULL' THEN NULL
       WHEN uid_t = 'VARCHAR' AND uid_s = '' THEN NULL
       WHEN uid_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(uid_s AS DOUBLE) = 0 THEN NULL
       WHEN uid_t = 'BOOLEAN' AND uid_s = 'false' THEN NULL
       ELSE 'user_' || uid_s END AS personal_target,
  CASE WHEN dept_t IN ('BIGINT', 'UBIGINT') AND CAST(dept_s AS BIGINT) <> 0 THEN CAST(dept_s AS BIGINT)
       WHEN dept_t = 'VARCHAR' AND regexp_full_match(dept_s, '[0-9]+') AND TRY_CAST(dept_s AS BIGINT) <> 0 THEN TRY_CAST(dept_s AS BIGINT)
       END AS dept_id
FROM f
