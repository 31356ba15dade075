SELECT 'students' AS parent_table, p.student_id AS parent_key, 'enrollments.student_id' AS child, CAST(count(*) AS BIGINT) AS count FROM students p JOIN enrollments c ON c.student_id = p.student_id GROUP BY p.student_id
UNION ALL SELECT 'students', p.student_id, 'attendance.student_id', count(*) FROM students p JOIN attendance c ON c.student_id = p.student_id GROUP BY p.student_id
UNION ALL SELECT 'faculty', CAST(p.faculty_id AS VARCHAR), 'teaches.faculty_id', count(*) FROM faculty p JOIN teaches c ON c.faculty_id = p.faculty_id GROUP BY p.faculty_id
UNION ALL SELECT 'faculty', CAST(p.faculty_id AS VARCHAR), 'faculty_leave.faculty_id', count(*) FROM faculty p JOIN faculty_leave c ON c.faculty_id = p.faculty_id GROUP BY p.faculty_id
UNION ALL SELECT 'faculty', CAST(p.faculty_id AS VARCHAR), 'department.hod_id', count(*) FROM faculty p JOIN department c ON c.hod_id = p.faculty_id GROUP BY p.faculty_id
UNION ALL SELECT 'courses', p.course_id, 'enrollments.course_id', count(*) FROM courses p JOIN enrollments c ON c.course_id = p.course_id GROUP BY p.course_id
UNION ALL SELECT 'courses', p.course_id, 'teaches.course_id', count(*) FROM courses p JOIN teaches c ON c.course_id = p.course_id GROUP BY p.course_id
UNION ALL SELECT 'courses', p.course_id, 'attendance.course_id', count(*) FROM courses p JOIN attendance c ON c.course_id = p.course_id GROUP BY p.course_id
UNION ALL SELECT 'department', CAST(p.dept_id AS VARCHAR), 'faculty.dept_id', count(*) FROM department p JOIN faculty c ON c.dept_id = p.dept_id GROUP BY p.dept_id
UNION ALL SELECT 'department', CAST(p.dept_id AS VARCHAR), 'students.dept_id', count(*) FROM department p JOIN students c ON c.dept_id = p.dept_id GROUP BY p.dept_id
UNION ALL SELECT 'department', CAST(p.dept_id AS VARCHAR), 'courses.dept_id', count(*) FROM department p JOIN courses c ON c.dept_id = p.dept_id GROUP BY p.dept_id
