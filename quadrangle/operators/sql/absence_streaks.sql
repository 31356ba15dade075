WITH d AS (
  SELECT student_id, course_id, attd_date, coalesce(bool_or(upper(status) = 'P'), false) AS attended
  FROM attendance WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND attd_date IS NOT NULL GROUP BY ALL),
n AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, course_id ORDER BY attd_date) AS day,
    row_number() OVER (PARTITION BY student_id, course_id, attended ORDER BY attd_date) AS same,
    max(attd_date) OVER (PARTITION BY student_id, course_id) AS last_day
  FROM d),
s AS (
  SELECT student_id, course_id, last_day, count(*) AS length, min(attd_date) AS from_date, max(attd_date) AS to_date
  FROM n WHERE NOT attended GROUP BY student_id, course_id, last_day, day - same)
SELECT student_id, course_id, length AS longest, from_date, to_date,
  coalesce((SELECT c.length FROM s c WHERE c.student_id = s.student_id AND c.course_id = s.course_id AND c.to_date = c.last_day), 0) AS current
FROM s
QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY length DESC, to_date DESC) = 1
