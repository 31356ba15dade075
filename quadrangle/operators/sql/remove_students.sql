WITH r AS (SELECT DISTINCT ON (seq) seq, path_id AS student_id FROM request_log WHERE route = 'DELETE /admin/students/:id' ORDER BY seq),
e AS (SELECT r.*, coalesce(student_id IN (SELECT student_id FROM students), false) AS ex,
        coalesce(student_id IN (SELECT student_id FROM enrollments WHERE student_id IS NOT NULL UNION SELECT student_id FROM attendance WHERE student_id IS NOT NULL), false) AS refd FROM r),
m AS (SELECT student_id, min(seq) AS first_seq FROM e WHERE ex AND NOT refd GROUP BY student_id)
SELECT e.seq, e.student_id,
  CASE WHEN NOT e.ex THEN 'not_found' WHEN e.refd THEN 'referenced' WHEN e.seq = m.first_seq THEN 'ok' ELSE 'not_found' END AS outcome
FROM e LEFT JOIN m ON m.student_id = e.student_id
