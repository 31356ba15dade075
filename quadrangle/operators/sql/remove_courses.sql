WITH r AS (SELECT DISTINCT ON (seq) seq, path_id AS course_id FROM request_log WHERE route = 'DELETE /admin/courses/:id' ORDER BY seq),
e AS (SELECT r.*, coalesce(course_id IN (SELECT course_id FROM courses), false) AS ex,
        coalesce(course_id IN (SELECT course_id FROM enrollments WHERE course_id IS NOT NULL UNION SELECT course_id FROM teaches WHERE course_id IS NOT NULL
                               UNION SELECT course_id FROM attendance WHERE course_id IS NOT NULL), false) AS refd FROM r),
m AS (SELECT course_id, min(seq) AS first_seq FROM e WHERE ex AND NOT refd GROUP BY course_id)
SELECT e.seq, e.course_id,
  CASE WHEN NOT e.ex THEN 'no_op' WHEN e.refd THEN 'referenced' WHEN e.seq = m.first_seq THEN 'ok' ELSE 'no_op' END AS outcome
FROM e LEFT JOIN m ON m.course_id = e.course_id
