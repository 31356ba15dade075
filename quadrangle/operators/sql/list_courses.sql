SELECT course_id, course_name, credits, dept_id FROM courses
