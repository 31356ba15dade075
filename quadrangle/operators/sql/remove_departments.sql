WITH r AS (SELECT DISTINCT ON (seq) seq, path_id FROM request_log WHERE route = 'DELETE /admin/departments/:id' ORDER BY seq),
k AS (SELECT seq, CASE WHEN regexp_full_match(path_id, '[0-9]+') THEN TRY_CAST(path_id AS BIGINT) END AS dept_id FROM r),
e AS (SELECT k.*, coalesce(dept_id IN (SELECT dept_id FROM department), false) AS ex,
        coalesce(dept_id IN (SELECT dept_id FROM faculty WHERE dept_id IS NOT NULL UNION SELECT dept_id FROM students WHERE dept_id IS NOT NULL
                             UNION SELECT dept_id FROM courses WHERE dept_id IS NOT NULL), false) AS refd FROM k),
m AS (SELECT dept_id, min(seq) AS first_seq FROM e WHERE ex AND NOT refd GROUP BY dept_id)
SELECT e.seq, e.dept_id,
  CASE WHEN NOT e.ex THEN 'no_op' WHEN e.refd THEN 'referenced' WHEN e.seq = m.first_seq THEN 'ok' ELSE 'no_op' END AS outcome
FROM e LEFT JOIN m ON m.dept_id = e.dept_id
