WITH r AS (SELECT DISTINCT ON (seq) seq, path_id FROM request_log WHERE route = 'DELETE /admin/teaches/:id' ORDER BY seq),
k AS (SELECT seq, CASE WHEN regexp_full_match(path_id, '[0-9]+') THEN TRY_CAST(path_id AS BIGINT) END AS teach_id FROM r),
e AS (SELECT k.*, k.teach_id IN (SELECT teach_id FROM teaches) AS ex FROM k),
m AS (SELECT teach_id, min(seq) AS first_seq FROM e WHERE ex GROUP BY teach_id)
SELECT e.seq, e.teach_id, CASE WHEN coalesce(e.ex, false) AND e.seq = m.first_seq THEN 'ok' ELSE 'no_op' END AS outcome
FROM e LEFT JOIN m ON m.teach_id = e.teach_id
