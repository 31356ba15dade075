WITH r AS (SELECT DISTINCT ON (seq) * FROM request_log WHERE route = 'POST /notifications/mark-read' ORDER BY seq),
p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS obj FROM r),
q AS (SELECT seq, CASE WHEN obj THEN body END AS b FROM p WHERE obj),
f AS (SELECT seq, json_type(b, '$.role') AS role_t, json_extract_string(b, '$.role') AS role_s,
    json_type(b, '$.userId') AS userid_t, json_extract_string(b, '$.userId') AS userid_s,
    json_type(b, '$.deptId') AS deptid_t, json_extract_string(b, '$.deptId') AS deptid_s FROM q),
v AS (SELECT seq,
    CASE WHEN role_t IS NULL OR role_t = 'NULL' OR role_s = '' THEN NULL ELSE role_s END AS role,
    CASE WHEN (userid_t IS NULL OR userid_t = 'NULL' OR (userid_t = 'BOOLEAN' AND userid_s = 'false') OR (userid_t = 'VARCHAR' AND userid_s = '') OR (userid_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(userid_s AS DOUBLE) = 0)) THEN NULL ELSE 'user_' || userid_s END AS personal,
    nullif((CASE WHEN deptid_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(deptid_s AS BIGINT) WHEN deptid_t = 'VARCHAR' AND regexp_full_match(deptid_s, '[0-9]+') THEN TRY_CAST(deptid_s AS BIGINT) END), 0) AS dept
  FROM f)
SELECT n.id, n.is_read OR EXISTS (
    SELECT 1 FROM v WHERE v.role IS NOT NULL
      AND (n.target = v.role OR n.target = 'all' OR n.target = v.personal)
      AND (n.dept_id IS NULL OR n.dept_id = v.dept)) AS is_read
FROM notifications n
