WITH r AS (SELECT DISTINCT ON (seq) * FROM request_log WHERE route = 'POST /faculty/attendance' ORDER BY seq),
p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS obj FROM r),
q AS (SELECT *, CASE WHEN obj THEN body END AS b FROM p),
f AS (SELECT seq, received_at, obj,
    json_type(b, '$.courseId') AS courseid_t, json_extract_string(b, '$.courseId') AS courseid_s,
    json_type(b, '$.date') AS date_t, json_extract_string(b, '$.date') AS date_s,
    json_type(b, '$.attendance') AS attendance_t, json_extract_string(b, '$.attendance') AS attendance_s
  FROM q),
g AS (SELECT seq, (CASE WHEN courseid_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN courseid_s END) AS course_id, (CASE WHEN date_t = 'VARCHAR' AND regexp_full_match(date_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_s AS DATE) END) AS attd_date,
    CASE WHEN attendance_t = 'ARRAY' THEN json_array_length(attendance_s) END AS n,
    CASE WHEN NOT obj OR attendance_t IS NULL OR attendance_t <> 'ARRAY'
              OR (NOT ((date_t IS NULL OR date_t = 'NULL') OR (date_t = 'VARCHAR' AND date_s = '')) AND (CASE WHEN date_t = 'VARCHAR' AND regexp_full_match(date_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_s AS DATE) END) IS NULL) THEN 'invalid_value'
         WHEN (courseid_t IS NULL OR courseid_t = 'NULL') OR (courseid_t = 'VARCHAR' AND courseid_s = '') OR (date_t IS NULL OR date_t = 'NULL') OR (date_t = 'VARCHAR' AND date_s = '') THEN 'missing_field'
         ELSE '' END AS pre0,
    attendance_s
  FROM f),
m AS (SELECT seq, bool_or(s.student_id IS NULL) AS unknown
      FROM (SELECT seq, unnest(from_json(attendance_s, '[{"studentId": "VARCHAR"}]')) AS mk FROM g WHERE pre0 = '') x
      LEFT JOIN students s ON s.student_id = x.mk.studentId GROUP BY seq),
h AS (SELECT g.*, CASE WHEN pre0 <> '' THEN pre0
         WHEN NOT coalesce(g.course_id IN (SELECT course_id FROM courses), false) OR coalesce(m.unknown, false) THEN 'missing_parent'
         WHEN n > 0 AND EXISTS (SELECT 1 FROM attendance a WHERE a.course_id = g.course_id AND a.attd_date = g.attd_date) THEN 'duplicate'
         ELSE '' END AS pre
  FROM g LEFT JOIN m ON m.seq = g.seq),
c AS (SELECT course_id, attd_date, min(seq) AS first_seq FROM h WHERE pre = '' AND n > 0 GROUP BY course_id, attd_date),
o AS (SELECT h.*, CASE WHEN pre <> '' THEN pre WHEN n = 0 THEN 'ok' WHEN h.seq = c.first_seq THEN 'ok' ELSE 'duplicate' END AS outcome
  FROM h LEFT JOIN c ON c.course_id = h.course_id AND c.attd_date = h.attd_date)
SELECT seq, course_id, attd_date, outcome, CAST(CASE WHEN outcome = 'ok' THEN n ELSE 0 END AS INTEGER) AS marks FROM o
