WITH v AS (
  SELECT 'users' AS t, 'user_id' AS c, CAST(user_id AS VARCHAR) AS value FROM users
  UNION ALL SELECT 'department', 'dept_id', CAST(dept_id AS VARCHAR) FROM department
  UNION ALL SELECT 'faculty', 'faculty_id', CAST(faculty_id AS VARCHAR) FROM faculty
  UNION ALL SELECT 'students', 'student_id', student_id FROM students
  UNION ALL SELECT 'courses', 'course_id', course_id FROM courses
  UNION ALL SELECT 'enrollments', 'enroll_id', CAST(enroll_id AS VARCHAR) FROM enrollments
  UNION ALL SELECT 'teaches', 'teach_id', CAST(teach_id AS VARCHAR) FROM teaches
  UNION ALL SELECT 'attendance', 'attd_id', CAST(attd_id AS VARCHAR) FROM attendance
  UNION ALL SELECT 'faculty_leave', 'leave_id', CAST(leave_id AS VARCHAR) FROM faculty_leave
  UNION ALL SELECT 'notifications', 'id', CAST(id AS VARCHAR) FROM notifications
  UNION ALL SELECT 'users', 'username', lower(rtrim(username, ' ')) FROM users
  UNION ALL SELECT 'faculty', 'email', lower(rtrim(email, ' ')) FROM faculty
  UNION ALL SELECT 'faculty', 'phone', phone FROM faculty
  UNION ALL SELECT 'students', 'email', lower(rtrim(email, ' ')) FROM students
  UNION ALL SELECT 'students', 'phone', phone FROM students)
SELECT t AS table_name, c AS column_name, value, CAST(count(*) AS BIGINT) AS count
FROM v WHERE value IS NOT NULL GROUP BY t, c, value HAVING count(*) > 1
