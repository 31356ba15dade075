WITH r AS (
  SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'username' AS column_name, 'required' AS rule FROM users WHERE username IS NULL
  UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), 'password', 'required' FROM users WHERE password IS NULL
  UNION ALL SELECT 'department', CAST(dept_id AS VARCHAR), 'dept_name', 'required' FROM department WHERE dept_name IS NULL
  UNION ALL SELECT 'courses', course_id, 'course_name', 'required' FROM courses WHERE course_name IS NULL
  UNION ALL SELECT 'faculty_leave', CAST(leave_id AS VARCHAR), 'faculty_id', 'required' FROM faculty_leave WHERE faculty_id IS NULL
  UNION ALL SELECT 'faculty_leave', CAST(leave_id AS VARCHAR), 'from_date', 'required' FROM faculty_leave WHERE from_date IS NULL
  UNION ALL SELECT 'faculty_leave', CAST(leave_id AS VARCHAR), 'to_date', 'required' FROM faculty_leave WHERE to_date IS NULL
  UNION ALL SELECT 'faculty_leave', CAST(leave_id AS VARCHAR), 'reason', 'required' FROM faculty_leave WHERE reason IS NULL
  UNION ALL SELECT 'notifications', CAST(id AS VARCHAR), 'title', 'required' FROM notifications WHERE title IS NULL
  UNION ALL SELECT 'notifications', CAST(id AS VARCHAR), 'message', 'required' FROM notifications WHERE message IS NULL
  UNION ALL SELECT 'notifications', CAST(id AS VARCHAR), 'target', 'required' FROM notifications WHERE target IS NULL
  UNION ALL SELECT 'notifications', CAST(id AS VARCHAR), 'is_read', 'required' FROM notifications WHERE is_read IS NULL
  UNION ALL SELECT 'notifications', CAST(id AS VARCHAR), 'created_at', 'required' FROM notifications WHERE created_at IS NULL
  UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), 'username', 'too_long' FROM users WHERE length(username) > 50
  UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), 'password', 'too_long' FROM users WHERE length(password) > 255
  UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), 'role', 'too_long' FROM users WHERE length(role) > 10
  UNION ALL SELECT 'department', CAST(dept_id AS VARCHAR), 'dept_name', 'too_long' FROM department WHERE length(dept_name) > 100
  UNION ALL SELECT 'faculty', CAST(faculty_id AS VARCHAR), 'first_name', 'too_long' FROM faculty WHERE length(first_name) > 50
  UNION ALL SELECT 'faculty', CAST(faculty_id AS VARCHAR), 'last_name', 'too_long' FROM faculty WHERE length(last_name) > 50
  UNION ALL SELECT 'faculty', CAST(faculty_id AS VARCHAR), 'email', 'too_long' FROM faculty WHERE length(email) > 100
  UNION ALL SELECT 'faculty', CAST(faculty_id AS VARCHAR), 'phone', 'too_long' FROM faculty WHERE length(phone) > 15
  UNION ALL SELECT 'faculty', CAST(faculty_id AS VARCHAR), 'designation', 'too_long' FROM faculty WHERE length(designation) > 50
  UNION ALL SELECT 'courses', CAST(course_id AS VARCHAR), 'course_id', 'too_long' FROM courses WHERE length(course_id) > 10
  UNION ALL SELECT 'courses', CAST(course_id AS VARCHAR), 'course_name', 'too_long' FROM courses WHERE length(course_name) > 100
  UNION ALL SELECT 'students', CAST(student_id AS VARCHAR), 'student_id', 'too_long' FROM students WHERE length(student_id) > 15
  UNION ALL SELECT 'students', CAST(student_id AS VARCHAR), 'first_name', 'too_long' FROM students WHERE length(first_name) > 50
  UNION ALL SELECT 'students', CAST(student_id AS VARCHAR), 'last_name', 'too_long' FROM students WHERE length(last_name) > 50
  UNION ALL SELECT 'students', CAST(student_id AS VARCHAR), 'email', 'too_long' FROM students WHERE length(email) > 100
  UNION ALL SELECT 'students', CAST(student_id AS VARCHAR), 'phone', 'too_long' FROM students WHERE length(phone) > 15
  UNION ALL SELECT 'enrollments', CAST(enroll_id AS VARCHAR), 'student_id', 'too_long' FROM enrollments WHERE length(student_id) > 15
  UNION ALL SELECT 'enrollments', CAST(enroll_id AS VARCHAR), 'course_id', 'too_long' FROM enrollments WHERE length(course_id) > 10
  UNION ALL SELECT 'teaches', CAST(teach_id AS VARCHAR), 'course_id', 'too_long' FROM teaches WHERE length(course_id) > 10
  UNION ALL SELECT 'teaches', CAST(teach_id AS VARCHAR), 'section', 'too_long' FROM teaches WHERE length(section) > 1
  UNION ALL SELECT 'attendance', CAST(attd_id AS VARCHAR), 'student_id', 'too_long' FROM attendance WHERE length(student_id) > 15
  UNION ALL SELECT 'attendance', CAST(attd_id AS VARCHAR), 'course_id', 'too_long' FROM attendance WHERE length(course_id) > 10
  UNION ALL SELECT 'attendance', CAST(attd_id AS VARCHAR), 'status', 'too_long' FROM attendance WHERE length(status) > 1
  UNION ALL SELECT 'notifications', CAST(id AS VARCHAR), 'title', 'too_long' FROM notifications WHERE length(title) > 255
  UNION ALL SELECT 'notifications', CAST(id AS VARCHAR), 'target', 'too_long' FROM notifications WHERE length(target) > 50
  UNION ALL SELECT 'notifications', CAST(id AS VARCHAR), 'pdf_url', 'too_long' FROM notifications WHERE length(pdf_url) > 500
  UNION ALL SELECT 'faculty_leave', CAST(leave_id AS VARCHAR), 'status', 'bad_value' FROM faculty_leave WHERE status IS NOT NULL AND status NOT IN ('Pending', 'Approved', 'Rejected'))
SELECT table_name, row_key, column_name, rule FROM r
