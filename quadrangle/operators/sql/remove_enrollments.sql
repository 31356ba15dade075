WITH r AS (SELECT DISTINCT ON (seq) seq, path_id FROM request_log WHERE route = 'DELETE /admin/enrollments/:id' ORDER BY seq),
k AS (SELECT seq, CASE WHEN regexp_full_match(path_id, '[0-9]+') THEN TRY_CAST(path_id AS BIGINT) END AS enroll_id FROM r),
e AS (SELECT k.*, k.enroll_id IN (SELECT enroll_id FROM enrollments) AS ex FROM k),
m AS (SELECT enroll_id, min(seq) AS first_seq FROM e WHERE ex GROUP BY enroll_id)
SELECT e.seq, e.enroll_id, CASE WHEN coalesce(e.ex, false) AND e.seq = m.first_seq THEN 'ok' ELSE 'no_op' END AS outcome
FROM e LEFT JOIN m ON m.enroll_id = e.enroll_id
