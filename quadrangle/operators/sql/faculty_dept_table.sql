SELECT f.faculty_id, f.first_name || ' ' || f.last_name AS faculty_name, d.dept_id, d.dept_name
FROM faculty f JOIN department d ON f.dept_id = d.dept_id ORDER BY f.faculty_id
