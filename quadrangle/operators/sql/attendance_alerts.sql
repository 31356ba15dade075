SELECT user_id, student_id, course_id, course_name, faculty_name, present_days, total_days, overall_percentage,
  CASE WHEN overall_percentage >= 90 THEN 'green' WHEN overall_percentage >= 75 THEN 'orange' ELSE 'red' END AS band
FROM (
WITH overall AS (
  SELECT s.user_id, e.student_id, c.course_id, c.course_name, f.first_name || ' ' || f.last_name AS faculty_name,
    CAST(count(CASE WHEN upper(a.status) = 'P' THEN 1 END) AS BIGINT) AS present_days,
    CAST(count(a.attd_id) AS BIGINT) AS total_days
  FROM students s JOIN enrollments e ON e.student_id = s.student_id
  JOIN courses c ON e.course_id = c.course_id
  LEFT JOIN teaches t ON t.course_id = c.course_id
  LEFT JOIN faculty f ON f.faculty_id = t.faculty_id
  LEFT JOIN attendance a ON a.student_id = e.student_id AND a.course_id = c.course_id
  GROUP BY s.user_id, e.student_id, c.course_id, c.course_name, f.first_name, f.last_name
), monthly AS (
  SELECT student_id, course_id, count(CASE WHEN upper(status) = 'P' THEN 1 END) AS mp, count(*) AS mt
  FROM attendance WHERE attd_date >= DATE '2025-03-01' AND attd_date < DATE '2025-04-01'
  GROUP BY student_id, course_id
)
SELECT o.user_id, o.student_id, o.course_id, o.course_name, o.faculty_name, o.present_days, o.total_days,
  CASE WHEN o.total_days > 0 THEN round(CAST(o.present_days AS DOUBLE) / o.total_days * 100 * 100) / 100 ELSE 0.0 END AS overall_percentage,
  CAST(coalesce(m.mp, 0) AS BIGINT) AS monthly_present, CAST(coalesce(m.mt, 0) AS BIGINT) AS monthly_total,
  CASE WHEN coalesce(m.mt, 0) > 0 THEN round(CAST(m.mp AS DOUBLE) / m.mt * 100 * 100) / 100 ELSE 0.0 END AS monthly_percentage
FROM overall o LEFT JOIN monthly m ON m.student_id = o.student_id AND m.course_id = o.course_id
) s
WHERE overall_percentage < 90
