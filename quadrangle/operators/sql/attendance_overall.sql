SELECT e.student_id, c.course_id, c.course_name, f.first_name || ' ' || f.last_name AS faculty_name,
  CAST(count(CASE WHEN upper(a.status) = 'P' THEN 1 END) AS BIGINT) AS present_days,
  CAST(count(a.attd_id) AS BIGINT) AS total_days
FROM enrollments e JOIN courses c ON e.course_id = c.course_id
LEFT JOIN teaches t ON t.course_id = c.course_id
LEFT JOIN faculty f ON f.faculty_id = t.faculty_id
LEFT JOIN attendance a ON a.student_id = e.student_id AND a.course_id = c.course_id
WHERE e.student_id IS NOT NULL
GROUP BY e.student_id, c.course_id, c.course_name, f.first_name, f.last_name
