WITH r AS (SELECT DISTINCT ON (seq) seq, body FROM request_log WHERE route = 'POST /signup' ORDER BY seq),
o AS (SELECT seq, body FROM r WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
SELECT seq, CASE WHEN json_type(body, '$.role') = 'VARCHAR' THEN json_extract_string(body, '$.role') END AS role,
  coalesce(json_type(body, '$.role') = 'VARCHAR' AND json_extract_string(body, '$.role') IN ('student', 'faculty'), false) AS allowed
FROM o
