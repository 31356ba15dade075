WITH sent AS (
    WITH r AS (SELECT DISTINCT ON (seq) * FROM request_log WHERE route = 'POST /notifications/send' ORDER BY seq),
    p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS obj FROM r),
    q AS (SELECT *, CASE WHEN obj THEN body END AS b FROM p),
    f AS (SELECT seq, received_at, obj,
        json_type(b, '$.title') AS title_t, json_extract_string(b, '$.title') AS title_s,
        json_type(b, '$.message') AS message_t, json_extract_string(b, '$.message') AS message_s,
        json_type(b, '$.target') AS target_t, json_extract_string(b, '$.target') AS target_s,
        json_type(b, '$.pdf_url') AS pdf_url_t, json_extract_string(b, '$.pdf_url') AS pdf_url_s,
        json_type(b, '$.dept_Id') AS dept_id_t, json_extract_string(b, '$.dept_Id') AS dept_id_s
      FROM q),
    g AS (SELECT *,
        CASE WHEN NOT obj THEN 'invalid_value'
             WHEN (title_t IS NULL OR title_t = 'NULL') OR (message_t IS NULL OR message_t = 'NULL') OR (target_t IS NULL OR target_t = 'NULL') THEN 'missing_field'
             WHEN coalesce(length((CASE WHEN target_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN target_s END)) > 50, false) OR coalesce(length((CASE WHEN title_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN title_s END)) > 255, false) OR coalesce(length((CASE WHEN pdf_url_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN pdf_url_s END)) > 500, false)
               OR (NOT ((dept_id_t IS NULL OR dept_id_t = 'NULL') OR (dept_id_t = 'VARCHAR' AND dept_id_s = '') OR (dept_id_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(dept_id_s AS DOUBLE) = 0))
                   AND (CASE WHEN dept_id_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(dept_id_s AS BIGINT) WHEN dept_id_t = 'VARCHAR' AND regexp_full_match(dept_id_s, '[0-9]+') THEN TRY_CAST(dept_id_s AS BIGINT) END) IS NULL) THEN 'invalid_value'
             ELSE 'ok' END AS outcome
      FROM f)
    SELECT seq, outcome,
      CASE WHEN outcome = 'ok' THEN (CASE WHEN title_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN title_s END) END AS title,
      CASE WHEN outcome = 'ok' THEN (CASE WHEN message_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN message_s END) END AS message,
      CASE WHEN outcome = 'ok' THEN (CASE WHEN target_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN target_s END) END AS target,
      CASE WHEN outcome = 'ok' THEN nullif((CASE WHEN pdf_url_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN pdf_url_s END), '') END AS pdf_url,
      CASE WHEN outcome = 'ok' THEN nullif((CASE WHEN dept_id_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(dept_id_s AS BIGINT) WHEN dept_id_t = 'VARCHAR' AND regexp_full_match(dept_id_s, '[0-9]+') THEN TRY_CAST(dept_id_s AS BIGINT) END), 0) END AS dept_id,
      CASE WHEN outcome = 'ok' THEN false END AS is_read,
      CASE WHEN outcome = 'ok' THEN received_at END AS created_at
    FROM g),
decided AS (
    WITH r AS (SELECT DISTINCT ON (seq) seq, route, path_id FROM request_log
               WHERE route IN ('PUT /admin/faculty-leaves/:id/approve', 'PUT /admin/faculty-leaves/:id/reject') ORDER BY seq),
    k AS (SELECT seq, CASE WHEN regexp_full_match(path_id, '[0-9]+') THEN TRY_CAST(path_id AS BIGINT) END AS leave_id,
            CASE WHEN route LIKE '%approve' THEN 'Approved' ELSE 'Rejected' END AS decision FROM r)
    SELECT k.seq, k.leave_id, k.decision,
      CASE WHEN l.leave_id IS NULL THEN 'no_op' ELSE 'ok' END AS outcome,
      CASE WHEN f.faculty_id IS NOT NULL THEN 'Leave Request ' || k.decision END AS title,
      CASE WHEN f.faculty_id IS NOT NULL THEN 'Hi ' || coalesce(f.first_name, 'null') || ', your leave request has been ' || lower(k.decision) || ' by the admin.' END AS message,
      CASE WHEN f.faculty_id IS NOT NULL THEN 'user_' || coalesce(CAST(f.user_id AS VARCHAR), 'null') END AS target
    FROM k LEFT JOIN faculty_leave l ON l.leave_id = k.leave_id LEFT JOIN faculty f ON f.faculty_id = l.faculty_id),
viewers AS (
    WITH r AS (
      SELECT DISTINCT ON (seq) seq, body FROM request_log WHERE route = 'POST /notifications/mark-read' ORDER BY seq),
    o AS (SELECT seq, body FROM r WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
    f AS (
      SELECT seq,
        json_type(body, '$.role') AS role_t, json_extract_string(body, '$.role') AS role_s,
        json_type(body, '$.userId') AS uid_t, json_extract_string(body, '$.userId') AS uid_s,
        json_type(body, '$.deptId') AS dept_t, json_extract_string(body, '$.deptId') AS dept_s
      FROM o)
    SELECT seq,
      CASE WHEN role_t IS NULL OR role_t = 'NULL' OR role_s = '' THEN NULL ELSE role_s END AS role,
      CASE WHEN uid_t IS NULL OR uid_t = 'NULL' THEN NULL
           WHEN uid_t = 'VARCHAR' AND uid_s = '' THEN NULL
           WHEN uid_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(uid_s AS DOUBLE) = 0 THEN NULL
           WHEN uid_t = 'BOOLEAN' AND uid_s = 'false' THEN NULL
           ELSE 'user_' || uid_s END AS personal_target,
      CASE WHEN dept_t IN ('BIGINT', 'UBIGINT') AND CAST(dept_s AS BIGINT) <> 0 THEN CAST(dept_s AS BIGINT)
           WHEN dept_t = 'VARCHAR' AND regexp_full_match(dept_s, '[0-9]+') AND TRY_CAST(dept_s AS BIGINT) <> 0 THEN TRY_CAST(dept_s AS BIGINT)
           END AS dept_id
    FROM f),
present AS (
    SELECT id AS stored_id, NULL::BIGINT AS seq, target, dept_id, is_read FROM notifications
    UNION ALL SELECT NULL, seq, target, dept_id, false FROM sent WHERE outcome = 'ok'
    UNION ALL SELECT NULL, seq, target, NULL, false FROM decided WHERE title IS NOT NULL),
marked AS (
    SELECT p.*, (SELECT min(v.seq) FROM viewers v WHERE v.role IS NOT NULL AND v.seq > coalesce(p.seq, -1)
        AND (p.target = v.role OR p.target = 'all' OR p.target = v.personal_target)
        AND (p.dept_id IS NULL OR p.dept_id = v.dept_id)) AS mark
    FROM present p)
SELECT stored_id, seq, target, dept_id, is_read OR mark IS NOT NULL AS is_read,
    CASE WHEN NOT is_read THEN mark END AS read_seq
FROM marked
