SELECT 'faculty' AS kind, CAST(faculty_id AS VARCHAR) AS id, first_name || ' ' || last_name AS full_name FROM faculty
UNION ALL
SELECT 'student', student_id, first_name || ' ' || last_name FROM students
