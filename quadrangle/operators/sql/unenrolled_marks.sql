SELECT a.attd_id, a.student_id, a.course_id, a.attd_date, a.status FROM attendance a
WHERE a.student_id IS NOT NULL AND a.course_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = a.student_id AND e.course_id = a.course_id)
