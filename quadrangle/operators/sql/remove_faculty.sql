WITH r AS (SELECT DISTINCT ON (seq) seq, path_id FROM request_log WHERE route = 'DELETE /admin/faculty/:id' ORDER BY seq),
k AS (SELECT seq, CASE WHEN regexp_full_match(path_id, '[0-9]+') THEN TRY_CAST(path_id AS BIGINT) END AS faculty_id FROM r),
e AS (SELECT k.*, coalesce(faculty_id IN (SELECT faculty_id FROM faculty), false) AS ex,
        coalesce(faculty_id IN (SELECT faculty_id FROM teaches WHERE faculty_id IS NOT NULL UNION SELECT faculty_id FROM faculty_leave
                                UNION SELECT hod_id FROM department WHERE hod_id IS NOT NULL), false) AS refd FROM k),
m AS (SELECT faculty_id, min(seq) AS first_seq FROM e WHERE ex AND NOT refd GROUP BY faculty_id)
SELECT e.seq, e.faculty_id,
  CASE WHEN NOT e.ex THEN 'not_found' WHEN e.refd THEN 'referenced' WHEN e.seq = m.first_seq THEN 'ok' ELSE 'not_found' END AS outcome
FROM e LEFT JOIN m ON m.faculty_id = e.faculty_id
