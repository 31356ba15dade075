SELECT dept_id, dept_name FROM department
