WITH r AS (SELECT DISTINCT ON (seq) seq, body FROM request_log WHERE route = 'POST /faculty/apply-leave' ORDER BY seq),
o AS (SELECT seq, body FROM r WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
k AS (SELECT seq, CASE WHEN json_type(body, '$.facultyId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(body, '$.facultyId') AS BIGINT)
                       WHEN json_type(body, '$.facultyId') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.facultyId'), '[0-9]+')
                       THEN TRY_CAST(json_extract_string(body, '$.facultyId') AS BIGINT) END AS ident FROM o)
SELECT seq, coalesce((SELECT min(faculty_id) FROM faculty f WHERE f.user_id = k.ident),
                     (SELECT min(faculty_id) FROM faculty f WHERE f.faculty_id = k.ident)) AS faculty_id
FROM k
