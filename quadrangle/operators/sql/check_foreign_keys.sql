SELECT 'faculty.dept_id' AS relation, CAST(faculty_id AS VARCHAR) AS child_key, CAST(dept_id AS VARCHAR) AS value FROM faculty WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM department)
UNION ALL SELECT 'students.dept_id', student_id, CAST(dept_id AS VARCHAR) FROM students WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM department)
UNION ALL SELECT 'courses.dept_id', course_id, CAST(dept_id AS VARCHAR) FROM courses WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM department)
UNION ALL SELECT 'faculty.user_id', CAST(faculty_id AS VARCHAR), CAST(user_id AS VARCHAR) FROM faculty WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
UNION ALL SELECT 'students.user_id', student_id, CAST(user_id AS VARCHAR) FROM students WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
UNION ALL SELECT 'department.hod_id', CAST(dept_id AS VARCHAR), CAST(hod_id AS VARCHAR) FROM department WHERE hod_id IS NOT NULL AND hod_id NOT IN (SELECT faculty_id FROM faculty)
UNION ALL SELECT 'teaches.faculty_id', CAST(teach_id AS VARCHAR), CAST(faculty_id AS VARCHAR) FROM teaches WHERE faculty_id IS NOT NULL AND faculty_id NOT IN (SELECT faculty_id FROM faculty)
UNION ALL SELECT 'faculty_leave.faculty_id', CAST(leave_id AS VARCHAR), CAST(faculty_id AS VARCHAR) FROM faculty_leave WHERE faculty_id IS NOT NULL AND faculty_id NOT IN (SELECT faculty_id FROM faculty)
UNION ALL SELECT 'enrollments.student_id', CAST(enroll_id AS VARCHAR), student_id FROM enrollments WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students)
UNION ALL SELECT 'attendance.student_id', CAST(attd_id AS VARCHAR), student_id FROM attendance WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students)
UNION ALL SELECT 'enrollments.course_id', CAST(enroll_id AS VARCHAR), course_id FROM enrollments WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses)
UNION ALL SELECT 'teaches.course_id', CAST(teach_id AS VARCHAR), course_id FROM teaches WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses)
UNION ALL SELECT 'attendance.course_id', CAST(attd_id AS VARCHAR), course_id FROM attendance WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses)
