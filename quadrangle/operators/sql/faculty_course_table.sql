SELECT f.faculty_id, f.first_name || ' ' || f.last_name AS faculty_name, c.course_name, t.section, t.semester, t.year
FROM teaches t JOIN faculty f ON t.faculty_id = f.faculty_id JOIN courses c ON t.course_id = c.course_id
ORDER BY f.faculty_id
