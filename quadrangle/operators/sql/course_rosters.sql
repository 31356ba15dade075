SELECT e.course_id, s.student_id, s.first_name, s.last_name
FROM enrollments e JOIN students s ON e.student_id = s.student_id
