WITH r AS (SELECT DISTINCT ON (seq) * FROM request_log WHERE route = 'POST /faculty/apply-leave' ORDER BY seq),
p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS obj FROM r),
q AS (SELECT *, CASE WHEN obj THEN body END AS b FROM p),
f AS (SELECT seq, received_at, obj,
    json_type(b, '$.facultyId') AS facultyid_t, json_extract_string(b, '$.facultyId') AS facultyid_s,
    json_type(b, '$.fromDate') AS fromdate_t, json_extract_string(b, '$.fromDate') AS fromdate_s,
    json_type(b, '$.toDate') AS todate_t, json_extract_string(b, '$.toDate') AS todate_s,
    json_type(b, '$.reason') AS reason_t, json_extract_string(b, '$.reason') AS reason_s
  FROM q),
g AS (SELECT seq, (CASE WHEN facultyid_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(facultyid_s AS BIGINT) WHEN facultyid_t = 'VARCHAR' AND regexp_full_match(facultyid_s, '[0-9]+') THEN TRY_CAST(facultyid_s AS BIGINT) END) AS ident, (CASE WHEN fromdate_t = 'VARCHAR' AND regexp_full_match(fromdate_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fromdate_s AS DATE) END) AS fd, (CASE WHEN todate_t = 'VARCHAR' AND regexp_full_match(todate_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(todate_s AS DATE) END) AS td,
    regexp_replace((CASE WHEN reason_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN reason_s END), '^[\s\x{00A0}\x{FEFF}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{FEFF}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS rsn,
    CASE WHEN NOT obj THEN 'invalid_value'
         WHEN (facultyid_t IS NULL OR facultyid_t = 'NULL' OR (facultyid_t = 'BOOLEAN' AND facultyid_s = 'false') OR (facultyid_t = 'VARCHAR' AND facultyid_s = '') OR (facultyid_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(facultyid_s AS DOUBLE) = 0)) OR (fromdate_t IS NULL OR fromdate_t = 'NULL' OR (fromdate_t = 'BOOLEAN' AND fromdate_s = 'false') OR (fromdate_t = 'VARCHAR' AND fromdate_s = '') OR (fromdate_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(fromdate_s AS DOUBLE) = 0)) OR (todate_t IS NULL OR todate_t = 'NULL' OR (todate_t = 'BOOLEAN' AND todate_s = 'false') OR (todate_t = 'VARCHAR' AND todate_s = '') OR (todate_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(todate_s AS DOUBLE) = 0)) OR (reason_t IS NULL OR reason_t = 'NULL' OR (reason_t = 'BOOLEAN' AND reason_s = 'false') OR (reason_t = 'VARCHAR' AND reason_s = '') OR (reason_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(reason_s AS DOUBLE) = 0)) THEN 'missing_field'
         ELSE '' END AS pre0
  FROM f),
h AS (SELECT *, CASE WHEN pre0 <> '' THEN pre0
         WHEN fd IS NULL OR td IS NULL OR fd > td OR rsn = '' THEN 'invalid_value' ELSE '' END AS pre,
    coalesce((SELECT min(faculty_id) FROM faculty x WHERE x.user_id = g.ident),
             (SELECT min(faculty_id) FROM faculty x WHERE x.faculty_id = g.ident)) AS fid
  FROM g),
o AS (SELECT *, CASE WHEN pre <> '' THEN pre WHEN fid IS NULL THEN 'not_found' ELSE 'ok' END AS outcome FROM h)
SELECT seq, outcome, CASE WHEN outcome = 'ok' THEN fid END AS faculty_id, CASE WHEN outcome = 'ok' THEN fd END AS from_date,
  CASE WHEN outcome = 'ok' THEN td END AS to_date, CASE WHEN outcome = 'ok' THEN rsn END AS reason
FROM o
