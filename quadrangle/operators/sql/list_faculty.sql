SELECT faculty_id, first_name, last_name, email, phone, designation, join_date, dept_id, user_id FROM faculty
