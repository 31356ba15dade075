WITH r AS (SELECT DISTINCT ON (seq) * FROM request_log
  WHERE route IN ('POST /admin/enrollments', 'POST /admin/teaches', 'POST /faculty/apply-leave', 'POST /admin/departments', 'POST /signup') ORDER BY seq),
p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS obj FROM r),
f AS (SELECT seq, route, CASE WHEN obj THEN body END AS b FROM p WHERE obj),
g AS (SELECT seq, route,
    json_type(b, '$.student_Id') AS student_id_t, json_extract_string(b, '$.student_Id') AS student_id_s,
    json_type(b, '$.course_Id') AS course_id_t, json_extract_string(b, '$.course_Id') AS course_id_s,
    json_type(b, '$.semester') AS semester_t, json_extract_string(b, '$.semester') AS semester_s,
    json_type(b, '$.year') AS year_t, json_extract_string(b, '$.year') AS year_s,
    json_type(b, '$.faculty_Id') AS faculty_id_t, json_extract_string(b, '$.faculty_Id') AS faculty_id_s,
    json_type(b, '$.section') AS section_t, json_extract_string(b, '$.section') AS section_s,
    json_type(b, '$.facultyId') AS facultyid_t, json_extract_string(b, '$.facultyId') AS facultyid_s,
    json_type(b, '$.fromDate') AS fromdate_t, json_extract_string(b, '$.fromDate') AS fromdate_s,
    json_type(b, '$.toDate') AS todate_t, json_extract_string(b, '$.toDate') AS todate_s,
    json_type(b, '$.reason') AS reason_t, json_extract_string(b, '$.reason') AS reason_s,
    json_type(b, '$.dept_name') AS dept_name_t, json_extract_string(b, '$.dept_name') AS dept_name_s,
    json_type(b, '$.username') AS username_t, json_extract_string(b, '$.username') AS username_s,
    json_type(b, '$.password') AS password_t, json_extract_string(b, '$.password') AS password_s,
    json_type(b, '$.role') AS role_t, json_extract_string(b, '$.role') AS role_s
  FROM f),
h AS (SELECT seq, route, CASE
    WHEN route = 'POST /admin/enrollments' THEN CASE WHEN (student_id_t IS NULL OR student_id_t = 'NULL' OR (student_id_t = 'BOOLEAN' AND student_id_s = 'false') OR (student_id_t = 'VARCHAR' AND student_id_s = '') OR (student_id_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(student_id_s AS DOUBLE) = 0)) THEN 'student_Id' WHEN (course_id_t IS NULL OR course_id_t = 'NULL' OR (course_id_t = 'BOOLEAN' AND course_id_s = 'false') OR (course_id_t = 'VARCHAR' AND course_id_s = '') OR (course_id_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(course_id_s AS DOUBLE) = 0)) THEN 'course_Id' WHEN (semester_t IS NULL OR semester_t = 'NULL' OR (semester_t = 'BOOLEAN' AND semester_s = 'false') OR (semester_t = 'VARCHAR' AND semester_s = '') OR (semester_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(semester_s AS DOUBLE) = 0)) THEN 'semester' WHEN (year_t IS NULL OR year_t = 'NULL' OR (year_t = 'BOOLEAN' AND year_s = 'false') OR (year_t = 'VARCHAR' AND year_s = '') OR (year_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(year_s AS DOUBLE) = 0)) THEN 'year' END
    WHEN route = 'POST /admin/teaches' THEN CASE WHEN (faculty_id_t IS NULL OR faculty_id_t = 'NULL' OR (faculty_id_t = 'BOOLEAN' AND faculty_id_s = 'false') OR (faculty_id_t = 'VARCHAR' AND faculty_id_s = '') OR (faculty_id_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(faculty_id_s AS DOUBLE) = 0)) THEN 'faculty_Id' WHEN (course_id_t IS NULL OR course_id_t = 'NULL' OR (course_id_t = 'BOOLEAN' AND course_id_s = 'false') OR (course_id_t = 'VARCHAR' AND course_id_s = '') OR (course_id_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(course_id_s AS DOUBLE) = 0)) THEN 'course_Id' WHEN (section_t IS NULL OR section_t = 'NULL' OR (section_t = 'BOOLEAN' AND section_s = 'false') OR (section_t = 'VARCHAR' AND section_s = '') OR (section_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(section_s AS DOUBLE) = 0)) THEN 'section' WHEN (semester_t IS NULL OR semester_t = 'NULL' OR (semester_t = 'BOOLEAN' AND semester_s = 'false') OR (semester_t = 'VARCHAR' AND semester_s = '') OR (semester_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(semester_s AS DOUBLE) = 0)) THEN 'semester' WHEN (year_t IS NULL OR year_t = 'NULL' OR (year_t = 'BOOLEAN' AND year_s = 'false') OR (year_t = 'VARCHAR' AND year_s = '') OR (year_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(year_s AS DOUBLE) = 0)) THEN 'year' END
    WHEN route = 'POST /faculty/apply-leave' THEN CASE WHEN (facultyid_t IS NULL OR facultyid_t = 'NULL' OR (facultyid_t = 'BOOLEAN' AND facultyid_s = 'false') OR (facultyid_t = 'VARCHAR' AND facultyid_s = '') OR (facultyid_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(facultyid_s AS DOUBLE) = 0)) THEN 'facultyId' WHEN (fromdate_t IS NULL OR fromdate_t = 'NULL' OR (fromdate_t = 'BOOLEAN' AND fromdate_s = 'false') OR (fromdate_t = 'VARCHAR' AND fromdate_s = '') OR (fromdate_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(fromdate_s AS DOUBLE) = 0)) THEN 'fromDate' WHEN (todate_t IS NULL OR todate_t = 'NULL' OR (todate_t = 'BOOLEAN' AND todate_s = 'false') OR (todate_t = 'VARCHAR' AND todate_s = '') OR (todate_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(todate_s AS DOUBLE) = 0)) THEN 'toDate' WHEN (reason_t IS NULL OR reason_t = 'NULL' OR (reason_t = 'BOOLEAN' AND reason_s = 'false') OR (reason_t = 'VARCHAR' AND reason_s = '') OR (reason_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(reason_s AS DOUBLE) = 0)) THEN 'reason' END
    WHEN route = 'POST /admin/departments' THEN CASE WHEN (dept_name_t IS NULL OR dept_name_t = 'NULL' OR (dept_name_t = 'BOOLEAN' AND dept_name_s = 'false') OR (dept_name_t = 'VARCHAR' AND dept_name_s = '') OR (dept_name_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(dept_name_s AS DOUBLE) = 0)) THEN 'dept_name' END
    WHEN route = 'POST /signup' THEN CASE WHEN (username_t IS NULL OR username_t = 'NULL' OR (username_t = 'BOOLEAN' AND username_s = 'false') OR (username_t = 'VARCHAR' AND username_s = '') OR (username_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(username_s AS DOUBLE) = 0)) THEN 'username' WHEN (password_t IS NULL OR password_t = 'NULL' OR (password_t = 'BOOLEAN' AND password_s = 'false') OR (password_t = 'VARCHAR' AND password_s = '') OR (password_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(password_s AS DOUBLE) = 0)) THEN 'password' WHEN (role_t IS NULL OR role_t = 'NULL' OR (role_t = 'BOOLEAN' AND role_s = 'false') OR (role_t = 'VARCHAR' AND role_s = '') OR (role_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(role_s AS DOUBLE) = 0)) THEN 'role' END
  END AS first_missing FROM g)
SELECT seq, route, first_missing IS NOT NULL AS missing, first_missing FROM h
