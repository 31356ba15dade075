WITH r AS (SELECT DISTINCT ON (seq) * FROM request_log WHERE route = 'POST /login' ORDER BY seq),
p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS obj FROM r),
q AS (SELECT seq, CASE WHEN obj AND json_type(CASE WHEN obj THEN body END, '$.username') = 'VARCHAR'
                      THEN json_extract_string(CASE WHEN obj THEN body END, '$.username') END AS username FROM p),
a AS (SELECT lower(strip_accents(username)) AS k, min(user_id) AS uid FROM users GROUP BY 1)
SELECT q.seq, q.username, u.user_id, u.role, u.user_id IS NOT NULL AS found
FROM q LEFT JOIN a ON a.k = lower(strip_accents(q.username)) LEFT JOIN users u ON u.user_id = a.uid
