SELECT 'faculty' AS kind, CAST(faculty_id AS VARCHAR) AS id, lower(first_name || last_name) AS username FROM faculty
UNION ALL
SELECT 'student', student_id, lower(first_name || last_name) FROM students
