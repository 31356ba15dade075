WITH bad AS (
SELECT 'users' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE username IS NULL OR password IS NULL OR coalesce(length(username) > 50, false) OR coalesce(length(password) > 255, false) OR coalesce(length(role) > 10, false)) AS rows_rejected FROM users
  UNION ALL SELECT 'department' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE dept_name IS NULL OR coalesce(length(dept_name) > 100, false)) AS rows_rejected FROM department
  UNION ALL SELECT 'faculty' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE coalesce(length(first_name) > 50 OR length(last_name) > 50, false) OR coalesce(length(first_name) > 50, false) OR coalesce(length(last_name) > 50, false) OR coalesce(length(email) > 100, false) OR coalesce(length(phone) > 15, false) OR coalesce(length(designation) > 50, false)) AS rows_rejected FROM faculty
  UNION ALL SELECT 'students' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE coalesce(length(student_id) > 15, false) OR coalesce(length(first_name) > 50, false) OR coalesce(length(last_name) > 50, false) OR coalesce(length(email) > 100, false) OR coalesce(length(phone) > 15, false)) AS rows_rejected FROM students
  UNION ALL SELECT 'courses' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE course_name IS NULL OR coalesce(length(course_id) > 10, false) OR coalesce(length(course_name) > 100, false)) AS rows_rejected FROM courses
  UNION ALL SELECT 'enrollments' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE coalesce(length(student_id) > 15, false) OR coalesce(length(course_id) > 10, false)) AS rows_rejected FROM enrollments
  UNION ALL SELECT 'teaches' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE coalesce(length(course_id) > 10, false) OR coalesce(length(section) > 1, false)) AS rows_rejected FROM teaches
  UNION ALL SELECT 'attendance' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE coalesce(length(student_id) > 15, false) OR coalesce(length(course_id) > 10, false) OR coalesce(length(status) > 1, false)) AS rows_rejected FROM attendance
  UNION ALL SELECT 'faculty_leave' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE faculty_id IS NULL OR from_date IS NULL OR to_date IS NULL OR reason IS NULL OR (status IS NOT NULL AND status NOT IN ('Pending', 'Approved', 'Rejected'))) AS rows_rejected FROM faculty_leave
  UNION ALL SELECT 'notifications' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE title IS NULL OR message IS NULL OR target IS NULL OR is_read IS NULL OR created_at IS NULL OR coalesce(length(title) > 255, false) OR coalesce(length(target) > 50, false) OR coalesce(length(pdf_url) > 500, false)) AS rows_rejected FROM notifications)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_read - rows_rejected AS BIGINT) AS rows_loaded,
  CAST(rows_rejected AS BIGINT) AS rows_rejected FROM bad
