WITH r AS (SELECT DISTINCT ON (seq) * FROM request_log WHERE route = 'PUT /admin/departments/:id/hod' ORDER BY seq),
p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS obj FROM r),
q AS (SELECT *, CASE WHEN obj THEN body END AS b FROM p),
f AS (SELECT seq, received_at, obj, path_id,
    json_type(b, '$.hod_Id') AS hod_id_t, json_extract_string(b, '$.hod_Id') AS hod_id_s
  FROM q),
g AS (SELECT seq, CASE WHEN regexp_full_match(path_id, '[0-9]+') THEN TRY_CAST(path_id AS BIGINT) END AS dept_id, obj,
    ((hod_id_t IS NULL OR hod_id_t = 'NULL') OR (hod_id_t = 'VARCHAR' AND hod_id_s = '') OR (hod_id_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(hod_id_s AS DOUBLE) = 0)
     OR coalesce((CASE WHEN hod_id_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(hod_id_s AS BIGINT) WHEN hod_id_t = 'VARCHAR' AND regexp_full_match(hod_id_s, '[0-9]+') THEN TRY_CAST(hod_id_s AS BIGINT) END) = 0, false)) AS clr,
    (CASE WHEN hod_id_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(hod_id_s AS BIGINT) WHEN hod_id_t = 'VARCHAR' AND regexp_full_match(hod_id_s, '[0-9]+') THEN TRY_CAST(hod_id_s AS BIGINT) END) AS hod
  FROM f),
a AS (SELECT * FROM g WHERE obj AND dept_id IN (SELECT dept_id FROM department)
      AND (clr OR hod IN (SELECT faculty_id FROM faculty))),
l AS (SELECT dept_id, arg_max(CASE WHEN clr THEN NULL ELSE hod END, seq) AS new_hod, true AS hit FROM a GROUP BY dept_id)
SELECT d.dept_id, d.dept_name, CASE WHEN l.hit THEN l.new_hod ELSE d.hod_id END AS hod_id
FROM department d LEFT JOIN l ON l.dept_id = d.dept_id
