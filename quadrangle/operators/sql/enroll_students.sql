WITH r AS (SELECT DISTINCT ON (seq) * FROM request_log WHERE route = 'POST /admin/enrollments' ORDER BY seq),
p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS obj FROM r),
q AS (SELECT *, CASE WHEN obj THEN body END AS b FROM p),
f AS (SELECT seq, received_at, obj,
    json_type(b, '$.student_Id') AS student_id_t, json_extract_string(b, '$.student_Id') AS student_id_s,
    json_type(b, '$.course_Id') AS course_id_t, json_extract_string(b, '$.course_Id') AS course_id_s,
    json_type(b, '$.semester') AS semester_t, json_extract_string(b, '$.semester') AS semester_s,
    json_type(b, '$.year') AS year_t, json_extract_string(b, '$.year') AS year_s
  FROM q),
g AS (SELECT seq, (CASE WHEN student_id_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN student_id_s END) AS sid, (CASE WHEN course_id_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN course_id_s END) AS cid, (CASE WHEN semester_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(semester_s AS BIGINT) WHEN semester_t = 'VARCHAR' AND regexp_full_match(semester_s, '[0-9]+') THEN TRY_CAST(semester_s AS BIGINT) END) AS sem, (CASE WHEN year_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(year_s AS BIGINT) WHEN year_t = 'VARCHAR' AND regexp_full_match(year_s, '[0-9]+') THEN TRY_CAST(year_s AS BIGINT) END) AS yr,
    CASE WHEN NOT obj THEN 'invalid_value'
         WHEN (student_id_t IS NULL OR student_id_t = 'NULL' OR (student_id_t = 'BOOLEAN' AND student_id_s = 'false') OR (student_id_t = 'VARCHAR' AND student_id_s = '') OR (student_id_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(student_id_s AS DOUBLE) = 0)) OR (course_id_t IS NULL OR course_id_t = 'NULL' OR (course_id_t = 'BOOLEAN' AND course_id_s = 'false') OR (course_id_t = 'VARCHAR' AND course_id_s = '') OR (course_id_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(course_id_s AS DOUBLE) = 0)) OR (semester_t IS NULL OR semester_t = 'NULL' OR (semester_t = 'BOOLEAN' AND semester_s = 'false') OR (semester_t = 'VARCHAR' AND semester_s = '') OR (semester_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(semester_s AS DOUBLE) = 0)) OR (year_t IS NULL OR year_t = 'NULL' OR (year_t = 'BOOLEAN' AND year_s = 'false') OR (year_t = 'VARCHAR' AND year_s = '') OR (year_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(year_s AS DOUBLE) = 0)) THEN 'missing_field'
         WHEN (CASE WHEN semester_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(semester_s AS BIGINT) WHEN semester_t = 'VARCHAR' AND regexp_full_match(semester_s, '[0-9]+') THEN TRY_CAST(semester_s AS BIGINT) END) IS NULL OR (CASE WHEN year_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(year_s AS BIGINT) WHEN year_t = 'VARCHAR' AND regexp_full_match(year_s, '[0-9]+') THEN TRY_CAST(year_s AS BIGINT) END) IS NULL THEN 'invalid_value'
         WHEN NOT coalesce((CASE WHEN student_id_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN student_id_s END) IN (SELECT student_id FROM students), false)
           OR NOT coalesce((CASE WHEN course_id_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN course_id_s END) IN (SELECT course_id FROM courses), false) THEN 'missing_parent'
         WHEN EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = (CASE WHEN student_id_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN student_id_s END) AND e.course_id = (CASE WHEN course_id_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN course_id_s END)) THEN 'duplicate'
         ELSE '' END AS pre
  FROM f),
m AS (SELECT sid, cid, min(seq) AS first_seq FROM g WHERE pre = '' GROUP BY sid, cid),
o AS (SELECT g.*, CASE WHEN pre <> '' THEN pre WHEN g.seq = m.first_seq THEN 'ok' ELSE 'duplicate' END AS outcome
  FROM g LEFT JOIN m ON m.sid = g.sid AND m.cid = g.cid)
SELECT seq, outcome, CASE WHEN outcome = 'ok' THEN sid END AS student_id, CASE WHEN outcome = 'ok' THEN cid END AS course_id,
  CAST(CASE WHEN outcome = 'ok' THEN sem END AS INTEGER) AS semester, CAST(CASE WHEN outcome = 'ok' THEN yr END AS INTEGER) AS year
FROM o
