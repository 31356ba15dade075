SELECT s.student_id, s.first_name || ' ' || s.last_name AS student_name, s.dob, s.email, s.phone, d.dept_name
FROM students s JOIN department d ON s.dept_id = d.dept_id ORDER BY s.student_id
