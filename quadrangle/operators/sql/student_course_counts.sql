SELECT s.student_id, CAST((SELECT count(*) FROM enrollments e JOIN courses c ON e.course_id = c.course_id
   JOIN teaches t ON t.course_id = c.course_id JOIN faculty f ON f.faculty_id = t.faculty_id
   WHERE e.student_id = s.student_id) AS BIGINT) AS course_count
FROM students s JOIN department d ON s.dept_id = d.dept_id
