SELECT e.student_id, c.course_id, c.course_name, f.first_name || ' ' || f.last_name AS faculty_name
FROM enrollments e JOIN courses c ON e.course_id = c.course_id
JOIN teaches t ON t.course_id = c.course_id JOIN faculty f ON f.faculty_id = t.faculty_id
