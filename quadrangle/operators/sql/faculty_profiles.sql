SELECT f.user_id, f.faculty_id, f.first_name, f.last_name, f.email, f.phone, f.designation, f.join_date, d.dept_name, d.dept_id
FROM faculty f JOIN department d ON f.dept_id = d.dept_id
