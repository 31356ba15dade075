WITH r AS (SELECT DISTINCT ON (seq) * FROM request_log WHERE route = 'POST /admin/courses' ORDER BY seq),
p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS obj FROM r),
q AS (SELECT *, CASE WHEN obj THEN body END AS b FROM p),
f AS (SELECT seq, received_at, obj,
    json_type(b, '$.course_Id') AS course_id_t, json_extract_string(b, '$.course_Id') AS course_id_s,
    json_type(b, '$.course_name') AS course_name_t, json_extract_string(b, '$.course_name') AS course_name_s,
    json_type(b, '$.credits') AS credits_t, json_extract_string(b, '$.credits') AS credits_s,
    json_type(b, '$.dept_Id') AS dept_id_t, json_extract_string(b, '$.dept_Id') AS dept_id_s
  FROM q),
g AS (SELECT seq, (CASE WHEN course_id_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN course_id_s END) AS course_id,
    CASE WHEN NOT obj THEN 'invalid_value'
         WHEN (course_id_t IS NULL OR course_id_t = 'NULL') OR (course_name_t IS NULL OR course_name_t = 'NULL') THEN 'missing_field'
         WHEN coalesce(length((CASE WHEN course_id_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN course_id_s END)) > 10, false) OR coalesce(length((CASE WHEN course_name_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN course_name_s END)) > 100, false) OR (NOT (credits_t IS NULL OR credits_t = 'NULL') AND (CASE WHEN credits_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(credits_s AS BIGINT) WHEN credits_t = 'VARCHAR' AND regexp_full_match(credits_s, '[0-9]+') THEN TRY_CAST(credits_s AS BIGINT) END) IS NULL) THEN 'invalid_value'
         WHEN NOT (dept_id_t IS NULL OR dept_id_t = 'NULL') AND NOT coalesce((CASE WHEN dept_id_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(dept_id_s AS BIGINT) WHEN dept_id_t = 'VARCHAR' AND regexp_full_match(dept_id_s, '[0-9]+') THEN TRY_CAST(dept_id_s AS BIGINT) END) IN (SELECT dept_id FROM department), false) THEN 'missing_parent'
         WHEN (CASE WHEN course_id_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN course_id_s END) IN (SELECT course_id FROM courses) THEN 'duplicate'
         ELSE '' END AS pre
  FROM f),
m AS (SELECT course_id, min(seq) AS first_seq FROM g WHERE pre = '' GROUP BY course_id)
SELECT g.seq, CASE WHEN pre <> '' THEN pre WHEN g.seq = m.first_seq THEN 'ok' ELSE 'duplicate' END AS outcome, g.course_id
FROM g LEFT JOIN m ON m.course_id = g.course_id
