SELECT e.enroll_id, e.student_id, s.first_name || ' ' || s.last_name AS student_name, e.course_id, c.course_name, e.semester, e.year
FROM enrollments e JOIN students s ON e.student_id = s.student_id JOIN courses c ON e.course_id = c.course_id
ORDER BY e.enroll_id DESC
