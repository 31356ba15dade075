SELECT d.dept_id, d.dept_name, d.hod_id, f.first_name || ' ' || f.last_name AS hod_name
FROM department d LEFT JOIN faculty f ON d.hod_id = f.faculty_id ORDER BY d.dept_id
