SELECT s.user_id, s.student_id, s.first_name, s.last_name, s.email, s.phone, s.dob, d.dept_name, d.dept_id
FROM students s JOIN department d ON s.dept_id = d.dept_id
