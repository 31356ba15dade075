SELECT student_id, first_name, last_name, email, phone, dob, admission_date, dept_id, user_id FROM students
