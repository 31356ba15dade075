WITH r AS (SELECT DISTINCT ON (seq) seq, route, path_id FROM request_log
           WHERE route IN ('PUT /admin/faculty-leaves/:id/approve', 'PUT /admin/faculty-leaves/:id/reject') ORDER BY seq),
k AS (SELECT seq, CASE WHEN regexp_full_match(path_id, '[0-9]+') THEN TRY_CAST(path_id AS BIGINT) END AS leave_id,
        CASE WHEN route LIKE '%approve' THEN 'Approved' ELSE 'Rejected' END AS decision FROM r)
SELECT k.seq, k.leave_id, k.decision,
  CASE WHEN l.leave_id IS NULL THEN 'no_op' ELSE 'ok' END AS outcome,
  CASE WHEN f.faculty_id IS NOT NULL THEN 'Leave Request ' || k.decision END AS title,
  CASE WHEN f.faculty_id IS NOT NULL THEN 'Hi ' || coalesce(f.first_name, 'null') || ', your leave request has been ' || lower(k.decision) || ' by the admin.' END AS message,
  CASE WHEN f.faculty_id IS NOT NULL THEN 'user_' || coalesce(CAST(f.user_id AS VARCHAR), 'null') END AS target
FROM k LEFT JOIN faculty_leave l ON l.leave_id = k.leave_id LEFT JOIN faculty f ON f.faculty_id = l.faculty_id
