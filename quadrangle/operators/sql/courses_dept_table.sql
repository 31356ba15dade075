SELECT d.dept_id, d.dept_name, c.course_id, c.course_name FROM department d JOIN courses c ON c.dept_id = d.dept_id
