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
FROM g
