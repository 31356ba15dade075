WITH r AS (SELECT DISTINCT ON (seq) * FROM request_log WHERE route = 'POST /signup' ORDER BY seq),
p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS obj FROM r),
q AS (SELECT *, CASE WHEN obj THEN body END AS b FROM p),
f AS (SELECT seq, received_at, obj,
    json_type(b, '$.username') AS username_t, json_extract_string(b, '$.username') AS username_s,
    json_type(b, '$.password') AS password_t, json_extract_string(b, '$.password') AS password_s,
    json_type(b, '$.role') AS role_t, json_extract_string(b, '$.role') AS role_s
  FROM q),
g AS (SELECT seq, (CASE WHEN username_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN username_s END) AS uname, (CASE WHEN username_t = 'VARCHAR' THEN username_s END) AS username, (CASE WHEN role_t = 'VARCHAR' THEN role_s END) AS role,
    CASE WHEN NOT obj THEN 'invalid_value'
         WHEN (username_t IS NULL OR username_t = 'NULL' OR (username_t = 'BOOLEAN' AND username_s = 'false') OR (username_t = 'VARCHAR' AND username_s = '') OR (username_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(username_s AS DOUBLE) = 0)) OR (password_t IS NULL OR password_t = 'NULL' OR (password_t = 'BOOLEAN' AND password_s = 'false') OR (password_t = 'VARCHAR' AND password_s = '') OR (password_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(password_s AS DOUBLE) = 0)) OR (role_t IS NULL OR role_t = 'NULL' OR (role_t = 'BOOLEAN' AND role_s = 'false') OR (role_t = 'VARCHAR' AND role_s = '') OR (role_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(role_s AS DOUBLE) = 0)) THEN 'missing_field'
         WHEN NOT coalesce((CASE WHEN role_t = 'VARCHAR' THEN role_s END) IN ('student', 'faculty'), false) OR coalesce(length((CASE WHEN username_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN username_s END)) > 50, false) THEN 'invalid_value'
         WHEN lower(strip_accents((CASE WHEN username_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN username_s END))) IN (SELECT lower(strip_accents(username)) FROM users) THEN 'duplicate'
         ELSE '' END AS pre
  FROM f),
m AS (SELECT lower(strip_accents(uname)) AS k, min(seq) AS first_seq FROM g WHERE pre = '' GROUP BY 1)
SELECT g.seq, CASE WHEN pre <> '' THEN pre WHEN g.seq = m.first_seq THEN 'ok' ELSE 'duplicate' END AS outcome, username, role
FROM g LEFT JOIN m ON m.k = lower(strip_accents(g.uname))
